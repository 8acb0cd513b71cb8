"""Test distributed operators against brute-force results, with size thresholds lowered to exercise every split."""

import itertools
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from tests import model
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_rows,
    make_df_from_tuples,
)
from wardlake.operators import ranking
from wardlake.operators.chains import follow_chains
from wardlake.operators.clustering import find_cluster_lower_bounds
from wardlake.operators.components import connected_components
from wardlake.operators.quantiles import (
    interpolated_percentile,
    nearest_rank_percentile,
    compute_value_ranks,
)
from wardlake.operators.staging import (
    estimate_size_bytes,
    stage_unless_broadcastable,
    get_checkpoint_dir,
    stage,
    staging_scope,
)


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (id, team, points) rows skewed toward one team, with null teams and many ties."""
    rng = random.Random(3)
    return [
        (row_id, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randint(0, 30))
        for row_id in range(900)
    ]


@pytest.fixture(scope="module")
def teams(cluster_like, skewed):
    return make_df_from_tuples(
        cluster_like, skewed, id="bigint", team="string", points="int"
    ).repartition(4)


def test_rows_are_numbered_across_partitions(teams, skewed):
    numbered_df = ranking.add_row_numbers(teams, [desc("points"), "id"])
    expected = [
        row_id for row_id, _, _ in sorted(skewed, key=lambda row: (-row[2], row[0]))
    ]
    assert {row["row_no"]: row["id"] for row in collect_rows(numbered_df)} == dict(
        enumerate(expected, 1)
    )


def test_group_row_numbers_are_contiguous_across_partitions(teams, skewed):
    numbered_df = ranking.add_row_numbers(teams, ["points", "id"], within=["team"])
    team_counts, expected = Counter(), {}
    for row_id, team, _ in sorted(skewed, key=lambda row: (row[2], row[0])):
        team_counts[team] += 1
        expected[row_id] = team_counts[team]
    assert {row["id"]: row["row_no"] for row in collect_rows(numbered_df)} == expected


def test_running_totals_accumulate_across_buckets(teams, skewed):
    totals_df = ranking.add_running_totals(
        teams, "id", "id DIV 50", {"so_far": "points"}, within=["team"]
    )
    for row in collect_rows(totals_df):
        team_rows = [
            (row_id, points) for row_id, team, points in skewed if team == row["team"]
        ]
        assert row["so_far"] == sum(
            points for row_id, points in team_rows if row_id <= row["id"]
        )
        assert row["so_far_in_all"] == sum(points for _, points in team_rows)


def test_shallow_and_deep_pagination_cover_all_rows(teams, monkeypatch):
    monkeypatch.setattr(ranking, "SHALLOW_PAGE_DEPTH", 400)
    pages = [
        collect_rows(ranking.page(teams, [desc("id")], 400, offset))
        for offset in (0, 400, 800, 1200)
    ]
    assert [(row["row_no"], row["id"]) for page in pages for row in page] == list(
        enumerate(range(899, -1, -1), 1)
    )


@pytest.mark.parametrize(
    ("rows", "first_match", "expected"),
    [(100, 2, [2, 3, 4]), (100, 50, [50, 51, 52]), (4, 2, [2, 3])],
    ids=[
        "the shortlist is enough",
        "the shortlist has no match",
        "there is nothing beyond it",
    ],
)
def test_top_n_joined_is_exact_regardless_of_match_position(
    cluster_like, rows, first_match, expected
):
    top_df = ranking.top_n_joined(
        cluster_like.range(rows), cluster_like.range(first_match, 1000), "id", ["id"], 3
    )
    assert [(row["row_no"], row["id"]) for row in collect_rows(top_df)] == list(
        enumerate(expected, 1)
    )


def test_filtered_lists_are_numbered_up_to_depth_with_full_counts(teams, skewed):
    bucketed_df = ranking.sort_into_buckets(teams, ["id"]).selectExpr(
        "*", "200 AS depth"
    )
    numbered_df, totals_df = ranking.number_filtered_lists(bucketed_df, ["team"])
    actual = {
        (row["team"], row["row_no"]): row["id"] for row in collect_rows(numbered_df)
    }
    team_counts = Counter(team for _, team, _ in skewed)
    assert {row["team"]: row["total"] for row in collect_rows(totals_df)} == team_counts
    for team in team_counts:
        expected_ids = [row_id for row_id, row_team, _ in skewed if row_team == team][
            :200
        ]
        assert [
            actual[team, row_no] for row_no in range(1, len(expected_ids) + 1)
        ] == expected_ids
    assert len(actual) < len(skewed)


def test_quantiles_are_exact_across_buckets(cluster_like):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(-(10**6), 10**6) // 50_000 * 50_001 for _ in range(size)]
        for size in (1, 2, 20, 403)
    }
    rows = [
        (size, Decimal(cents).scaleb(-2))
        for size, values in groups.items()
        for cents in values
    ]
    ranks_df = compute_value_ranks(
        make_df_from_tuples(
            cluster_like, [*rows, (1, None)], key="int", v="decimal(8,2)"
        ),
        ["key"],
        "v",
        2,
    )
    actual = (
        ranks_df.groupBy("key")
        .agg(
            expr(interpolated_percentile("v", 25)),
            expr(nearest_rank_percentile("v", 95)),
        )
        .collect()
    )
    assert len(actual) == len(groups)
    for size, quartile, percentile in actual:
        assert quartile * 100 == np.quantile(groups[size], 0.25)
        assert percentile * 100 == sorted(groups[size])[-(-95 * size // 100) - 1]


@pytest.mark.parametrize("block_bits", [3, 11])
def test_follow_chains_skips_unreachable_links_and_stops_at_gaps(
    cluster_like, block_bits
):
    rng = random.Random(5)
    chains = {
        name: {pos: pos + rng.choice([1, 2, 3, 20]) for pos in range(600)}
        for name in ("end", "gap", "no start")
    }
    chains["end"] |= dict.fromkeys(range(500, 520)) | {2**62: 2**62 + 1}
    chains["gap"] = {
        pos: target for pos, target in chains["gap"].items() if not 300 <= pos < 320
    }
    del chains["no start"][0]
    expected = []
    for name, targets in chains.items():
        pos = 0
        while pos in targets:
            expected.append({"chain": name, "position": pos, "target": targets[pos]})
            pos = targets[pos]
    rows = [
        (name, pos, target)
        for name, targets in chains.items()
        for pos, target in targets.items()
    ]
    links_df = make_df_from_tuples(
        cluster_like, rows, chain="string", position="bigint", target="bigint"
    )
    assert_same_rows(
        collect_rows(follow_chains(links_df, ["chain"], block_bits)), expected
    )


def test_connected_components_handles_path_star_and_cycle_graphs(cluster_like):
    path = random.Random(6).sample(range(300), 300)
    star = [(1500, leaf) for leaf in range(1000, 1400)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001), (3000, 3000)]
    edges_df = make_df_from_tuples(
        cluster_like, [*itertools.pairwise(path), *star, *cycle], a="int", b="int"
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1400), 1500], 1000
    )
    assert dict(connected_components(edges_df).collect()) == expected | {
        2001: 2000,
        2002: 2000,
    }


@pytest.mark.parametrize(
    "values",
    [
        [0.5] * 9,
        [0.1, 0.1, 0.7, 0.2],
        list(np.random.default_rng(1).beta(2, 5, 700)),
        [1.0, *(0.25 + 1e-9 * (n // 40) + 1e-12 * n for n in range(240))],
    ],
    ids=["one value", "fewer than five", "smooth", "tight clumps and an outlier"],
)
def test_clustering_sse_is_near_optimal(spark, values):
    lower_bounds = find_cluster_lower_bounds(
        make_df_from_tuples(spark, zip(values), v="double"), "v", 5
    )
    labels = np.searchsorted(lower_bounds, values, side="right")
    assert set(labels) == set(range(1, min(5, len(set(values))) + 1))
    sse = sum(
        np.var(np.array(values)[labels == k]) * (labels == k).sum() for k in set(labels)
    )
    assert sse <= 1.25 * model.min_within_cluster_sse(values, 5)


def test_staging_scope_removes_only_its_own_files_from_checkpoint_dir(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_path = Path(urlsplit(stage(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.exists() and scoped_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_path.exists()
    assert sorted(collect_column(unscoped_df, "id")) == [0, 1, 2]


def test_small_aggregate_of_large_input_is_staged_for_accurate_size_estimate(spark):
    def count_by_key(num_rows: int):
        return spark.range(num_rows).groupBy(expr("id % 3 AS key")).count()

    assert (
        estimate_size_bytes(count_by_key(5_000_000))
        > 10**7
        > estimate_size_bytes(stage_unless_broadcastable(count_by_key(5_000_000)))
    )
    assert not stage_unless_broadcastable(count_by_key(100)).inputFiles()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
