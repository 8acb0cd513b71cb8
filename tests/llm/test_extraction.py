"""Tests for wrapper induction and article extraction. All sites, notices and reader comments are synthetic."""

import html
import random
import re
from functools import reduce
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_df_with_conflicting_columns, random_text
from tests.support import assert_same_rows, collect_rows, read_table_rows
from wardlake.llm.articles import main_text
from wardlake.llm.corpus import PAGES
from wardlake.llm.extraction import extract_main_text, infer_wrappers
from wardlake.llm.markup import Node, parse_page
from wardlake.llm.queries import page_texts
from wardlake.llm.wrappers import (
    align,
    expression,
    from_json,
    align_children,
    build_initial_wrapper,
    to_json,
)

MENU = '<ul><li><a href="/">Home</a><li><a href="/all">All the other stories</a></ul>'
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <h1> <nav> <a <!-- ' = > & x y".split()
)
COOKIE_NOTICE = (
    "This made-up site stores small files in your browser, and by staying you agree to that. "
    * 3
)

# Page templates with a {title} and a {body}. Only the first two identify their boilerplate in the markup.
TEMPLATES = {
    "semantic": "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>"
    "{body}<div class='adSlot'>{other}</div><footer>{other}</footer></article><section id=comments>{replies}</section>"
    "</main><aside><p>{other}</aside><form><label>Mail</label></form><footer>{notice}</footer>",
    "framed": "<form><div class='page has-sidebar'><div class=menu>{menu}</div><div class=story><h1>{title}</h1>"
    "<div class=text>{body}</div></div><div class=sidebar>{other}</div></div></form>",
    "opaque": "<div class=qa>{menu}</div><div class=qb><p>{notice}</p></div><div class=qc><div class=qd>"
    "<h1>{title}</h1>{body}<div class=qe>Tell a friend</div></div><div class=qf>{replies}</div></div>"
    "<div class=qg>{other}</div>",
    "bare": "<div><p>{notice}</p></div><div>{menu}</div><div><h1>{title}</h1>{body}</div><div><p>{notice}</p></div>",
    "flat": "<div class=qa>{other}</div><h1>{title}</h1>{body}<div class=qf><h2>Replies</h2>{replies}</div>",
    "untitled": "<div class=qa><h1>The Site</h1>{menu}</div><div class=qd><h2>{title}</h2>{body}</div>"
    "<div class=qg><p>{other} {other} {other}</div><div class=qf>{replies}</div>",
    "table": "<table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{other}</table>",
}


def make_page(template: str, rng: random.Random) -> tuple[str, str]:
    """Return the HTML of a random page and its expected article text."""
    title = random_text(rng, 4)
    blocks = [random_text(rng, rng.randrange(8, 50)) for _ in range(rng.randint(1, 9))]
    block_templates = [
        "<p>{}</p>",
        *rng.choices(
            ["<p>{}</p>", "<p><b>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>"], k=8
        ),
    ]
    replies = (
        f"<div class=qz><h4>{random_text(rng, 2)}</h4><p>{random_text(rng, 25)}</div>"
        for _ in range(rng.randrange(7))
    )
    body = "".join(map(str.format, block_templates, blocks))
    boilerplate = {
        "menu": MENU,
        "notice": COOKIE_NOTICE,
        "other": random_text(rng, 12),
        "replies": "".join(replies),
    }
    return TEMPLATES[template].format(title=title, body=body, **boilerplate), " ".join(
        [title, *blocks]
    )


def build_wrapper(*pages: str):
    return reduce(
        align,
        (from_json(to_json(build_initial_wrapper(parse_page(page)))) for page in pages),
    )


def extract_page_text(page: str, wrapper=None) -> str:
    return main_text(build_initial_wrapper(parse_page(page)), wrapper)


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>a</h1><p>same", "<h1>b</h1><p>same"], "<h1>#SLOT</h1><p>#FIXED</p>"),
        (
            ["<h1>a</h1><p>x", "<h1>a</h1><h2>b</h2><p>x"],
            "<h1>#FIXED</h1>(<h2>#FIXED</h2>)?<p>#FIXED</p>",
        ),
        (["<div>a</div><div>b</div>"] * 2, "<div>#FIXED</div><div>#FIXED</div>"),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>b</div><div>c</div>"],
            "(<div>#SLOT</div>)+",
        ),
        (
            ["<dt>Name<dd>a", "<dt>Name<dd>b<dt>Name<dd>c"],
            "(<dt>#FIXED</dt><dd>#SLOT</dd>)+",
        ),
    ],
    ids=["slot", "optional", "columns", "repeated", "repeated pair"],
)
def test_alignment_resolves_mismatches(pages, expected):
    assert expression(build_wrapper(*pages)) == expected


@pytest.mark.parametrize("template", TEMPLATES)
def test_site_wrapper_extracts_articles_from_unseen_pages(template):
    rng = random.Random(19)
    wrapper = build_wrapper(*(make_page(template, rng)[0] for _ in range(12)))
    for page, article in (make_page(template, rng) for _ in range(40)):
        assert extract_page_text(page, wrapper) == article


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>un<b>bro</b>ken &amp;amp; &lt;p&gt; &#233;&nbsp;x<br>y\n\t z",
            "unbroken &amp; <p> é x y z",
        ),
        (
            '<script>var end = "</p>";</script><style>p {}</style><!-- <p>old --><P title="a > b">1 < 2',
            "1 < 2",
        ),
        (
            "<p>shown <span hidden>not</span> too<div style='display: none'>not</div><script>never closed",
            "shown too",
        ),
        (
            '<p>See <a href="/">this page</a>.<p><a href="/">Only a link</a>',
            "See this page. Only a link",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};&#xD800;", "A\ufffd\ufffd"),
        (
            "<h1>Title</h1><div>The long first paragraph.</div><div>End.",
            "Title The long first paragraph. End.",
        ),
        ("<nav>only a menu</nav>", ""),
        ("no markup", "no markup"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>cell</div>" * 5000, " ".join(["cell"] * 5000)),
    ],
    ids="inline opaque hidden links listing references boxes menu plain deep wide".split(),
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_page_text(page) == extract_page_text(page, build_wrapper(page)) == text
    )


@pytest.mark.parametrize("n_sections", [7, 8, 60])
def test_removes_boilerplate_from_long_article_and_other_pages_of_same_site(n_sections):
    rng = random.Random(21)
    section = [
        "<h2>{}</h2>",
        "<p>{}</p>",
        "<ul><li>{}</ul>",
        "<p>{}</p>",
        "<figure>{}</figure>",
        "<p>{}</p>",
    ]
    blocks = [random_text(rng, 20) for _ in section * n_sections]
    body = "".join(map(str.format, section * n_sections, blocks))
    reply = (
        f"<div class=qz><h4>{random_text(rng, 2)}</h4><p>{random_text(rng, 25)}</div>"
    )
    long_page = TEMPLATES["flat"].format(
        title="Title", body=body, other=random_text(rng, 12), replies=reply
    )
    cases = [
        (long_page, " ".join(["Title", *blocks])),
        *(make_page("flat", rng) for _ in range(12)),
    ]
    wrapper = build_wrapper(*(page for page, _ in cases))
    assert [
        n
        for n, (page, article) in enumerate(cases)
        if extract_page_text(page, wrapper) != article
    ] == []


@settings(deadline=None, database=None)
@given(st.text("abc"), st.text("abc"))
def test_sibling_alignment_preserves_order_and_maximizes_matches(
    left_labels, right_labels
):
    lcs_row = [0] * (len(right_labels) + 1)
    for left_label in left_labels:
        prev_row, lcs_row = lcs_row, [0]
        for end, right_label in enumerate(right_labels):
            lcs_row.append(
                max(
                    prev_row[end] + (left_label == right_label),
                    prev_row[end + 1],
                    lcs_row[end],
                )
            )
    parents = [
        Node("page", children=[Node("p", label) for label in labels])
        for labels in (left_labels, right_labels)
    ]
    pairs = list(align_children(*parents))
    assert [[pair[n] for pair in pairs if pair[n]] for n in (0, 1)] == [
        parent.children for parent in parents
    ]
    assert [left.label == right.label for left, right in pairs if left and right] == [
        True
    ] * lcs_row[-1]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<div class=ad>{n}</div><article><h1>Title</h1><p>The only story.</p></article>"
        for n in range(5)
    ]
    assert extract_page_text(pages[0], build_wrapper(*pages)) == "Title The only story."


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
def test_alignment_and_extraction_handle_malformed_html(fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    text = extract_page_text(pages[0], build_wrapper(*pages))
    assert text == " ".join(text.split())


def test_extracts_all_articles_regardless_of_partitioning(spark, cluster_like):
    rng = random.Random(20)
    long_text = random_text(rng, 60_000)
    cases = [
        (f"https://{name}.example/{n}", *make_page(name, rng))
        for name in TEMPLATES
        for n in range(20)
    ]
    cases += [
        (None, f"<p>{long_text}", long_text),
        ("no host", "<p>x", "x"),
        ("//a.example", None, ""),
        ("//a.example", "", ""),
    ]
    rows = [
        {"page_id": n or None, "url": url, "html": page, "text": text}
        for n, (url, page, text) in enumerate(cases)
    ]
    rows.append(rows[1])
    pages = make_df_with_conflicting_columns(cluster_like, rows, PAGES)
    wrappers = infer_wrappers(pages, lot_size=4)
    single_partition_wrappers = infer_wrappers(
        make_df_with_conflicting_columns(spark, rows[::-1], PAGES, parts=1), lot_size=4
    )
    assert_same_rows(collect_rows(single_partition_wrappers), collect_rows(wrappers))
    expected = [
        {column: row[column] for column in ("page_id", "url", "text")} for row in rows
    ]
    assert_same_rows(collect_rows(extract_main_text(pages, wrappers)), expected)


def make_multi_layout_pages(n_layouts: int, n_pages: int) -> list[tuple[str, str]]:
    """Return (HTML, article text) pairs. Each layout has about 150 nodes and a fixed notice inside the article."""
    rng, cases = random.Random(22), []
    for layout in ascii_lowercase[:n_layouts] * n_pages:
        menu = "".join(
            f"<div class=m{a}{b}>{a}{b}</div>" for a in "abcdefgh" for b in "abcdefghi"
        )
        title = random_text(rng, 4)
        body = random_text(rng, 120)
        article = f"<article><h1>{title}</h1><p>{body}</p><div class=qe>{COOKIE_NOTICE}</div></article>"
        cases.append(
            (
                f"<div class=x{layout}><nav>{menu}</nav>{article}</div>",
                f"{title} {body}",
            )
        )
    return cases


@pytest.mark.parametrize("lot_size", [4, 64])
def test_multi_layout_host_retains_every_template(spark, lot_size):
    cases = make_multi_layout_pages(n_layouts=20, n_pages=4)
    rows = [
        {"page_id": n, "url": f"//a.example/{n}", "html": page}
        for n, (page, _) in enumerate(cases)
    ]
    pages = make_df_with_conflicting_columns(spark, rows, PAGES)
    texts = {
        row["page_id"]: row["text"]
        for row in collect_rows(
            extract_main_text(pages, infer_wrappers(pages, lot_size))
        )
    }
    assert [n for n, (_, article) in enumerate(cases) if texts[n] != article] == []


def test_empty_input_returns_empty_result(spark):
    pages = make_df_with_conflicting_columns(spark, [], PAGES)
    assert extract_main_text(pages, infer_wrappers(pages)).isEmpty()


def test_query_returns_article_element_text_for_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_rows(sample_dir, PAGES)
    }
    result_rows = collect_rows(page_texts(spark, sample_dir))
    assert {row["page_id"]: row["text"] for row in result_rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in result_rows)
