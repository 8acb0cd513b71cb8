"""Tests for text statistics against a pure Python reference, and the robust estimator against known distributions."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    make_df_with_conflicting_columns,
    make_documents,
    random_text,
    with_edge_case_rows,
    split_on_whitespace,
)
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_rows,
    make_df_from_tuples,
    read_table_rows,
)
from wardlake.llm.corpus import LABELS
from wardlake.llm.quality_rules import drop_rejected, evaluate_quality, text_statistics
from wardlake.llm.queries import quality_verdicts
from wardlake.llm.robust import chi2_quantile, fit_mcd


def reference_statistics(doc: dict) -> dict:
    text = doc["text"] or ""
    words = split_on_whitespace(doc["text"])
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def test_statistics_match_reference_without_python_udfs(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "a\n", "b# ", "é<\n", "\r\n", " \n", "😀 \t"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 8)], k=rng.randrange(80)))
        for _ in range(150)
    ]
    docs = with_edge_case_rows(make_documents([*texts, "a " * 8, "a " * 9]))
    expected = [reference_statistics(doc) for doc in docs]
    result_df = text_statistics(make_df_with_conflicting_columns(spark, docs)).select(
        *expected[0]
    )
    assert_same_rows(collect_rows(result_df), expected)
    assert "Python" not in final_plan(result_df)


def test_mcd_is_robust_to_20_percent_correlation_outliers(spark):
    rng = np.random.default_rng(8)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([5, -3], covariance, 4000)
    outliers = rng.normal([6.5, -4.5], 0.1, (1000, 2))
    rows = [("big", *point) for point in np.vstack([inliers, outliers]).tolist()] + [
        ("small", 0.0, 0.0)
    ] * 9
    points = make_df_from_tuples(
        spark, rows + [("flat", 1.0, 2.0)] * 10, cohort="string", x="double", y="double"
    )
    model = {
        row["cohort"]: row
        for row in collect_rows(fit_mcd(points, {"x": 0.01, "y": 0.01}, 0.5, 10))
    }
    assert model.keys() == {"big", "flat"}
    assert model["big"]["centre"] == pytest.approx([5, -3], abs=0.1)
    assert np.linalg.inv(model["big"]["precision"]) == pytest.approx(
        covariance, abs=0.1
    )
    assert np.array(model["flat"]["precision"]) == pytest.approx(np.eye(2) * 10_000)


def test_chi_squared_quantiles():
    assert [chi2_quantile(0.975, 1), chi2_quantile(0.5, 2)] == pytest.approx(
        [5.02389, 2 * np.log(2)], abs=1e-5
    )


def test_detects_outliers_per_source(spark):
    rng = random.Random(9)

    def make_table_text() -> str:
        return random_text(rng, 40).replace(" ", " | ")

    groups = [
        ("en", "news", [random_text(rng, 60) for _ in range(60)], True),
        ("en", None, [make_table_text() for _ in range(12)], True),
        (
            "en",
            "news",
            [
                make_table_text(),
                random_text(rng, 60).upper(),
                *[make_table_text()] * 40,
            ],
            False,
        ),
        ("en", None, [random_text(rng, 60)], False),
        ("en", "rare", [make_table_text()], False),
        ("xx", "rare", [make_table_text()], False),
    ]
    cases = [
        (lang, source, text, should_keep)
        for lang, source, texts, should_keep in groups
        for text in texts
    ]
    rows = [
        dict(zip(("lang", "source", "text"), case), doc_id=n)
        for n, case in enumerate(cases)
    ]
    docs = make_df_with_conflicting_columns(spark, with_edge_case_rows(rows))
    quality_df = evaluate_quality(docs, min_cohort=10)
    quality_rows = collect_rows(quality_df)
    rows_by_id = {row["doc_id"]: row for row in quality_rows}
    assert len(quality_rows) == docs.count()
    assert [rows_by_id[n]["kept"] for n in range(len(cases))] == [
        should_keep for *_, should_keep in cases
    ]
    assert [rows_by_id[2**62 + n]["kept"] for n in range(9)] == [False] * 7 + [True] * 2
    assert all((row["distance"] is None) == row["base_failed"] for row in quality_rows)

    filtered_df = drop_rejected(docs, quality_df)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row["doc_id"] for row in collect_rows(filtered_df)) == Counter(
        row["doc_id"] for row in quality_rows if row["kept"]
    )


@pytest.mark.parametrize("n_usual", [12, 60], ids=["small corpus", "large corpus"])
def test_rare_and_null_languages_fall_back_to_corpus_wide_model(spark, n_usual):
    rng = random.Random(10)
    cases = [
        (lang, random_text(rng, 60), True) for lang in ["en"] * n_usual + ["xx", None]
    ]
    # Add synthetic symbol-heavy text that should be rejected.
    cases += [
        (lang, random_text(rng, 60).replace(" ", "$$$ "), False)
        for lang in ("xx", None)
    ]
    rows = [
        {"doc_id": n, "lang": lang, "source": "news", "text": text}
        for n, (lang, text, _) in enumerate(cases)
    ]
    actual = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(
            evaluate_quality(make_df_with_conflicting_columns(spark, rows))
        )
    }
    assert actual == {n: should_keep for n, (*_, should_keep) in enumerate(cases)}


def test_empty_input_returns_empty_result(spark):
    assert evaluate_quality(make_df_with_conflicting_columns(spark, [])).isEmpty()


def test_query_agrees_with_quality_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: bool(row["quality"])
        for row in read_table_rows(sample_dir, LABELS)
    }
    quality_rows = collect_rows(
        quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    )
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["kept"])
        for row in quality_rows
        if row["doc_id"] in labels
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] < 0.1 * confusion_matrix[False, False]
