"""Tests for balanced sampling with the cube method and for mixing sources to their target sizes."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import make_df_with_conflicting_columns, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows, make_df_from_tuples
from wardlake.llm.cube import run_flight_phase, run_landing_phase
from wardlake.llm.mixing import apply_mix, cyclic_weights, plan_mix
from wardlake.llm.queries import source_mix


@pytest.mark.parametrize(
    "sizes", [[900, 50, 40, 40, 7, 3, 1, 0], [5] * 8, [99] + [5] * 7, [0] * 8]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng = np.random.default_rng(12)
    inclusion_probs = rng.random(8)
    tokens = np.array(sizes, float)
    counts = np.ones(8)
    samples = np.array(
        [run_flight_phase(inclusion_probs, tokens, counts, rng) for _ in range(600)]
    )
    assert samples @ tokens == pytest.approx(
        inclusion_probs @ tokens
    ) and samples @ counts == pytest.approx(inclusion_probs.sum())
    assert (
        (samples % 1 > 0).sum(axis=1).max() <= 2
        and samples.min() == 0
        and samples.max() == 1
    )
    assert samples.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.07)
    assert (
        abs((run_landing_phase(samples[0], tokens, counts) - inclusion_probs) @ tokens)
        <= max(sizes) / 2
    )


def make_source_documents(sizes_by_source: dict[str | None, list[int]]) -> list[dict]:
    docs = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return [
        {"doc_id": n, "source": source, "text": "w " * size}
        for n, (source, size) in enumerate(docs)
    ]


def test_sources_meet_targets_regardless_of_partitioning(spark, cluster_like):
    rng = random.Random(13)
    varied_sizes = [
        size
        for _ in range(150)
        for spread in [rng.randrange(40)]
        for size in (40 - spread, 40 + spread)
    ]
    # Of 18,000 words, "b" and "é" are capped at 300 and 4,500; the other sources split 13,200 by weight.
    rows = make_source_documents(
        {"B": varied_sizes, "b": [50, 50], "é": [30] * 50, None: [44] * 100}
    )
    targets = {"B": 6600, "b": 300, "é": 4500, None: 6600}

    def collect_mix_plan(session, parts: int) -> list[dict]:
        docs = make_df_with_conflicting_columns(session, rows, parts=parts)
        return collect_rows(plan_mix(docs, cyclic_weights(docs), lot_size=16))

    plan = collect_mix_plan(cluster_like, 4)
    assert_same_rows(collect_mix_plan(spark, 1), plan)
    assert len(plan) == len(rows) and {
        row["source"]: row["target"] for row in plan
    } == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        sampling_rate = target / source_rows[0]["source_size"]
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 2
        )
        assert all(abs(row["copies"] - sampling_rate) < 1 for row in source_rows)


def test_edge_case_rows_are_sampled_as_planned(spark):
    rows = make_source_documents(
        {"long": [9], "unweighted": [5], "wordless": [0], "short": [3, 4]}
    )
    docs = make_df_with_conflicting_columns(spark, with_edge_case_rows(rows))
    weights = make_df_from_tuples(
        spark,
        [("long", 1), ("short", 1), ("wordless", 1), (None, 1)],
        source="string",
        weight="int",
    )
    plan = plan_mix(docs, weights, share=2)
    plan_rows = collect_rows(plan)
    mixed_df = apply_mix(docs, plan)
    assert (
        sum(row["n_rows"] for row in plan_rows) == docs.count()
        and mixed_df.dtypes == docs.dtypes
    )
    sampled_counts = Counter(mixed_df.select("doc_id", "source").collect())
    assert sampled_counts == Counter(
        {
            (row["doc_id"], row["source"]): row["n_rows"] * row["copies"]
            for row in plan_rows
        }
    )
    keys = [
        (1, "unweighted"),
        (2, "wordless"),
        (3, "short"),
        (4, "short"),
        (None, None),
    ]
    assert [sampled_counts[key] for key in keys] == [0, 0, 3, 6, 3]


def test_empty_input_returns_empty_plan(spark):
    docs = make_df_with_conflicting_columns(spark, [])
    assert plan_mix(docs, cyclic_weights(docs)).isEmpty()


def test_query_meets_every_target_within_one_percent(spark, sample_dir):
    source_totals = collect_rows(
        source_mix(spark, sample_dir)
        .groupBy("source", "source_size", "target")
        .sum("size", "taken")
    )
    assert sum(row["target"] for row in source_totals) == pytest.approx(
        sum(row["sum(size)"] for row in source_totals)
    )
    for row in source_totals:
        assert (row["sum(size)"], row["sum(taken)"]) == (
            row["source_size"],
            pytest.approx(row["target"], rel=0.01),
        )
