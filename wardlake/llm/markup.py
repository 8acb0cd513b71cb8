"""Parse HTML, including malformed markup, into a tree of block elements and text.

Inline elements are flattened to their text. Scripts, styles and comments are skipped.
"""

import html
import re
import zlib
from dataclasses import dataclass, field

TEXT = "#text"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Text content elements, as opposed to layout elements.
PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    *"p ul ol li dl dt dd blockquote pre figure figcaption caption address".split(),
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form button select dialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)

_LAYOUT_TAGS = frozenset(
    "div section article main table tr td th center details summary fieldset".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_BREAK_TAGS = frozenset("br hr body".split())
_NON_CONTAINER_TAGS = frozenset(
    "html head body a area base br col embed hr img input link meta source track wbr".split()
)

# End-tag patterns for elements whose content is excluded from the page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "script style title textarea template noscript iframe svg".split()
}

# Open elements that each start tag implicitly closes. Any other block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Elements nested deeper than this are flattened into the enclosing element.
_MAX_DEPTH = 100


@dataclass(eq=False)
class Node:
    """An element or text block in a single page, or in a wrapper that represents many pages.

    `loop` is the node's 1-based position in a repeated group, or 0 if it occurs once. `constant` is the checksum of
    text that never varies, or None for a variable slot. `blocks` holds a page's own text as (position, text) pairs.
    `furniture` flags boilerplate.
    """

    tag: str
    name: str = ""
    furniture: bool = False
    optional: bool = False
    loop: int = 0
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    children: list["Node"] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str, bool]:
        """The key that must match for two nodes to be aligned."""
        return self.tag, self.name, self.furniture


def parse_page(markup: str) -> Node:
    """Parse HTML into a tree of blocks and return the root node."""
    builder, pos = _PageBuilder(), 0
    while token := _TOKEN.search(markup, pos):
        builder.add_text(markup[pos : token.start()])
        closing, tag, attributes = token.groups("")
        tag, pos = tag.lower(), token.end()
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos)
            pos = end_match.start() if end_match else len(markup)
    builder.add_text(markup[pos:])
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self._open = [Node("page")]
        self._too_deep = 0
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._n_blocks = 0

    def add_text(self, text: str) -> None:
        if text:
            self._pieces.append(
                html.unescape(
                    _LONG_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip()) + 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in _NON_CONTAINER_TAGS:
            self._in_link = (
                "href" in attributes.lower() if tag == "a" else self._in_link
            )
            self._pieces.append(" " if tag in _BREAK_TAGS else "")
            return
        # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
        name, is_boilerplate = (
            _parse_attributes(attributes)
            if attributes and self._open[-1].tag != "pre"
            else ("", False)
        )
        if tag not in _BLOCK_TAGS and not is_boilerplate:
            return
        self._end_block()
        while tag in _BLOCK_TAGS and self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, {"p"}
        ):
            self._close()
        if len(self._open) > _MAX_DEPTH:
            self._too_deep += 1
            return
        is_article_header = tag == "header" and any(
            node.tag == "article" for node in self._open
        )
        node = Node(
            tag,
            name,
            is_boilerplate or (tag in _BOILERPLATE_TAGS and not is_article_header),
        )
        self._open[-1].children.append(node)
        self._open.append(node)

    def end(self, tag: str) -> None:
        matching_tags = HEADING_TAGS if tag in HEADING_TAGS else {tag}
        depth = next(
            (
                i
                for i in range(len(self._open) - 1, 0, -1)
                if self._open[i].tag in matching_tags
            ),
            None,
        )
        if depth or tag in _BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if self._too_deep and tag in _BLOCK_TAGS:
            self._too_deep -= 1
        elif depth:
            while len(self._open) > depth:
                self._close()

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _close(self) -> None:
        node = self._open.pop()
        if not node.children:
            self._open[-1].children.pop()
        elif not node.name and node.tag in ("div", "section", "table", "tr", "td"):
            # Use the first child's tag to distinguish a container with no class or id from its siblings.
            node.name = f">{node.children[0].tag}"

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Node(
                TEXT, chars=len(text), link_chars=min(self._link_chars, len(text))
            )
            block.constant, block.blocks = zlib.crc32(text.encode()), [
                (self._n_blocks, text)
            ]
            self._open[-1].children.append(block)
            self._n_blocks += 1
        self._pieces, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the element's name (first class, id or role, without digits) and whether it is hidden or boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = any(
        word.lower() in _BOILERPLATE_WORDS for word in _NAME_PART.findall(names)
    )
    element_name = re.sub(r"\d+", "", "".join(names.split()[:1]))
    return f".{element_name[:40]}" if element_name else "", is_hidden or is_boilerplate
