"""Tests for the byte-level classifier: gradients, input coverage, and accuracy on held-out documents."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    make_df_with_conflicting_columns,
    make_documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import (
    collect_column,
    collect_rows,
    make_df_from_tuples,
    read_table_rows,
)
from wardlake.llm.classifier import fit_classifier, with_scores
from wardlake.llm.convnet import (
    FILTER_BYTES,
    Network,
    split_into_chunks,
    compute_gradients,
    predict,
    train,
)
from wardlake.llm.corpus import LABELS
from wardlake.llm.queries import quality_scores


@pytest.mark.parametrize("length", [6, 128, 129, 251, 252, 1000])
def test_chunks_cover_every_filter_window(length):
    text = random.Random(length).randbytes(length)
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in chunks)
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(15)
    labels = np.array([0, 1, 1])
    texts = [split_into_chunks(rng.bytes(length)) for length in (0, 100, 500)]
    network = Network(
        *(
            rng.normal(0, 0.3, weights.shape)
            for weights in train([], labels, 0, 0, n_filters=4)
        )
    )

    def compute_loss(**overrides: np.ndarray) -> float:
        return -np.log(
            abs(1 - labels - predict(network._replace(**overrides), texts))
        ).mean()

    for name, weights, gradient in zip(
        Network._fields, network, compute_gradients(network, texts, labels)
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        central_difference = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-4)


def test_detects_learned_pattern_at_end_of_long_text(spark):
    rng = random.Random(16)
    texts = [
        random_text(rng, rng.randrange(5, 80)) + ("" if n % 2 else " $$$$$$")
        for n in range(200)
    ]
    long_text = random_text(rng, 60_000)
    rows = with_edge_case_rows(
        make_documents([*texts, long_text, f"{long_text} $$$$$$"])
    )
    labels = [
        *((n, n % 2) for n in range(160)),
        (0, 0),
        (None, 1),
        (170, None),
        (9999, 1),
    ]
    docs = make_df_with_conflicting_columns(spark, rows)
    network = fit_classifier(
        docs,
        make_df_from_tuples(spark, labels, doc_id="bigint", label="int"),
        max_examples=120,
        steps=60,
    )
    scored_rows = collect_rows(with_scores(docs, network).select("doc_id", "score"))
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert [round(scores[n]) for n in range(160, 200)] == [0, 1] * 20
    assert scores[201] < scores[200] - 0.01
    assert scores[2**62] == scores[2**62 + 2]


def test_scores_default_to_half_without_training_examples(spark):
    network = fit_classifier(
        make_df_with_conflicting_columns(spark, []),
        make_df_from_tuples(spark, [], doc_id="bigint", label="int"),
    )
    assert collect_column(
        with_scores(
            make_df_with_conflicting_columns(spark, make_documents([None, "text"])),
            network,
        ),
        "score",
    ) == [0.5, 0.5]
    assert with_scores(make_df_with_conflicting_columns(spark, []), network).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, LABELS)
    }
    scored_rows = collect_rows(quality_scores(spark, sample_dir))
    held_out = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    for label, min_recall in ((0, 0.75), (1, 0.95)):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out
                    if labels[row["doc_id"]] == label
                ]
            )
            >= min_recall
        )
