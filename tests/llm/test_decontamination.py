"""Tests for benchmark contamination detection, using brute-force edit distance as the reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_df_with_conflicting_columns,
    apply_random_edits,
    edit_distance_last_row,
    make_documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    collect_rows,
    read_table_rows,
)
from wardlake.llm.corpus import BENCHMARK, DOCUMENTS
from wardlake.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    with_benchmark_matches,
)
from wardlake.llm.queries import benchmark_contamination


def benchmark(spark, texts):
    return make_df(
        spark, BENCHMARK, [{"item_id": n, "text": text} for n, text in enumerate(texts)]
    )


def brute_force_best_match(pattern, text) -> tuple[int, int]:
    return min(
        (distance, end)
        for end, distance in enumerate(
            edit_distance_last_row(pattern, text, anywhere=True)
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert find_best_match(pattern, text) == brute_force_best_match(pattern, text)


@pytest.mark.parametrize(
    "block_bytes", [10**6, 150], ids=["one block", "several blocks"]
)
def test_finds_exactly_the_matches_within_max_edit_distance(cluster_like, block_bytes):
    rng = random.Random(5)
    items = [rng.choices("abcde", k=length) for length in (3, 5, 9, 15, 24, 70)]
    texts = [
        rng.choices("abcde", k=rng.randrange(3) * 9)
        + apply_random_edits(rng, item, rng.randrange(len(item) // 2), "abz")
        + suffix
        for item in items * 10
        for suffix in ([], rng.choices("abcde", k=20))
    ]
    expected = [
        {
            "doc_id": doc_id,
            "item_id": item_id,
            "distance": best_match[0],
            "end_word": best_match[1],
        }
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := brute_force_best_match(item, text))[0] <= len(item) // 5
    ]
    docs = make_df_with_conflicting_columns(
        cluster_like, make_documents(map(" ".join, texts))
    )
    result_df = with_benchmark_matches(
        docs, benchmark(cluster_like, map(" ".join, items)), block_bytes=block_bytes
    )
    assert_same_rows(
        collect_rows(result_df.selectExpr("doc_id", "inline(matches)")), expected
    )


def test_drops_only_contaminated_rows_regardless_of_case_punctuation_and_length(spark):
    long_text = random_text(random.Random(6), 70_000)
    contaminated_texts = [
        "So: “WHAT is\nthe ÉCLAIR’s filling”",
        "他问北京是中国的首都吗。",
        f"{long_text} what is the éclair's filling",
    ]
    docs = make_df_with_conflicting_columns(
        spark,
        with_edge_case_rows(make_documents([*contaminated_texts, "what is the time"])),
    )
    items = benchmark(
        spark, ["What is the éclair's filling?", "北京是中国首都吗", None, "", "?!"]
    )
    clean_df = drop_contaminated(docs, items.union(items))
    assert_same_rows(
        collect_rows(clean_df),
        [row for row in collect_rows(docs) if row["text"] not in contaminated_texts],
    )


def test_empty_inputs_return_no_matches(spark):
    assert with_benchmark_matches(
        make_df_with_conflicting_columns(spark, []), benchmark(spark, ["a"])
    ).isEmpty()
    for items in ([], ["..."]):
        assert (
            with_benchmark_matches(
                make_df_with_conflicting_columns(spark, make_documents(["a"])),
                benchmark(spark, items),
            )
            .first()
            .matches
            == []
        )


def test_query_flags_all_verbatim_matches_without_shuffle(spark, sample_dir):
    items = [item["text"].lower() for item in read_table_rows(sample_dir, BENCHMARK)]
    texts = {
        doc["doc_id"]: doc["text"].lower()
        for doc in read_table_rows(sample_dir, DOCUMENTS)
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result_df = benchmark_contamination(spark, sample_dir)
    flagged_ids = {
        row["doc_id"] for row in collect_rows(result_df) if row["contaminated"]
    }
    assert set() < verbatim_ids <= flagged_ids and len(flagged_ids) <= 1.2 * len(
        verbatim_ids
    )
    assert "Exchange" not in final_plan(result_df)
