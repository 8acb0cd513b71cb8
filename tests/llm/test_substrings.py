"""Tests for substring deduplication against a brute-force search over all word n-grams."""

import random

import pytest

from tests.llm.support import (
    make_df_with_conflicting_columns,
    run_reference_query,
    apply_random_edits,
    make_documents,
    random_text,
    with_edge_case_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_rows
from wardlake.llm.queries import repeated_passages
from wardlake.llm.substrings import remove_duplicate_substrings


def brute_force_remove_repeats(docs: list[dict], ngram_size: int) -> list[dict]:
    def get_ngrams(doc: dict) -> list[tuple]:
        words = split_on_whitespace(doc["text"]) if doc["doc_id"] is not None else []
        return list(zip(*(words[offset:] for offset in range(ngram_size))))

    docs_descending = sorted(docs, key=lambda doc: -(doc["doc_id"] or 0))
    first_doc_ids = {
        ngram: doc["doc_id"] for doc in docs_descending for ngram in get_ngrams(doc)
    }
    results = []
    for doc in docs:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(doc))
            if first_doc_ids[ngram] < doc["doc_id"]
        ]
        removed, words = {
            pos + offset for pos in starts for offset in range(ngram_size)
        }, split_on_whitespace(doc["text"])
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                "n_removed": len(removed),
                "text": remaining_words,
            }
        )
    return results


@pytest.mark.parametrize(("min_words", "anchor_words"), [(13, 6), (8, 1)])
def test_removes_all_ngrams_seen_in_earlier_documents(
    cluster_like, min_words, anchor_words
):
    rng = random.Random(min_words)
    original = random_text(rng, 120).split()
    # With a two-word vocabulary, anchors match everywhere and the best match is rarely the first occurrence.
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    texts += [
        " ".join(apply_random_edits(rng, original, rng.randrange(9), "xy"))
        for _ in range(40)
    ] + ["la " * 50, "la " * 13]
    docs = with_edge_case_rows(make_documents(rng.sample(texts, len(texts))))
    actual = collect_rows(
        remove_duplicate_substrings(
            make_df_with_conflicting_columns(cluster_like, docs),
            min_words,
            anchor_words,
        ).drop("repeats")
    )
    assert_same_rows(
        [row | {"text": split_on_whitespace(row["text"])} for row in actual],
        brute_force_remove_repeats(docs, min_words),
    )


def test_repeat_spans_are_maximal_and_other_whitespace_is_preserved(spark):
    texts = ["a b c d", "c d e f", " x\n\na b\tc d e f  y\nb c d\n", "q r s q r s"]
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(
            remove_duplicate_substrings(
                make_df_with_conflicting_columns(spark, make_documents(texts)), 3, 2
            )
        )
    }
    assert [rows_by_id[doc_id]["text"] for doc_id in range(4)] == [
        *texts[:2],
        " x\n\ny\n",
        texts[3],
    ]
    assert rows_by_id[2]["repeats"] == [
        {"start": 1, "stop": 7},
        {"start": 8, "stop": 11},
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(
        make_df_with_conflicting_columns(spark, [])
    ).isEmpty()


def test_repeated_passages_matches_reference_query(spark, sample_dir):
    assert_same_rows(
        collect_rows(repeated_passages(spark, sample_dir)),
        run_reference_query("repeated_passages", sample_dir),
    )
