"""Tests for sharding invariants: balanced sizes, contiguous slots, and a single shuffle."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    make_df_with_conflicting_columns,
    make_documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, final_plan, collect_rows, read_table_rows
from wardlake.llm.corpus import DOCUMENTS
from wardlake.llm.queries import shard_layout
from wardlake.llm.sharding import assign_shards, write_shards


def shard_sizes(rows: list[dict]) -> list[int]:
    """Return the size in bytes of each non-empty shard, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return [sum(row["size"] for row in shard) for shard in shards.values()]


def test_shards_are_balanced_and_only_oversized_groups_are_split(spark, cluster_like):
    rng = random.Random(14)
    hot_text = random_text(rng, 10)
    docs = make_documents(
        [random_text(rng, rng.randrange(3, 20)) for _ in range(2000)] * 2
        + [hot_text] * 2000
    )
    actual = collect_rows(
        assign_shards(make_df_with_conflicting_columns(cluster_like, docs, parts=4), 7)
    )
    assert_same_rows(
        collect_rows(
            assign_shards(
                make_df_with_conflicting_columns(spark, docs[::-1], parts=1), 7
            )
        ),
        actual,
    )
    sizes = shard_sizes(actual)
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.01)
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in actual}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [hot_text]


@pytest.mark.parametrize("n_shards", [1, 24])
def test_edge_case_rows_get_slots_and_preserve_columns(spark, tmp_path, n_shards):
    docs_df = make_df_with_conflicting_columns(
        spark, with_edge_case_rows(make_documents(["a", "é"]))
    )
    sharded_df = assign_shards(docs_df, n_shards)
    added_columns = ["size", "shard", "slot"]
    actual = collect_rows(sharded_df)
    assert_same_rows(
        collect_rows(sharded_df.drop(*added_columns)),
        collect_rows(docs_df.drop(*added_columns)),
    )
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 8
        and 0 <= row["shard"] < n_shards
        for row in actual
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_sizes = [
        sum(pq.read_table(shard_dir)["size"].to_pylist())
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert sorted(written_sizes) == sorted(shard_sizes(actual))


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_rows(assign_shards(make_df_with_conflicting_columns(spark, []), 3))
        == []
    )


def test_shard_layout_shuffles_once(spark, sample_dir):
    layout_df = shard_layout(spark, sample_dir)
    actual = collect_rows(layout_df)
    plan = final_plan(layout_df)
    assert plan.count("Exchange ") == 1 and "Python" not in plan
    sizes = shard_sizes(actual)
    assert sizes == pytest.approx(
        [sum(sizes) / 24] * 24, abs=max(row["size"] for row in actual)
    )
    checksums = {
        doc["doc_id"]: zlib.crc32(doc["text"].encode())
        for doc in read_table_rows(sample_dir, DOCUMENTS)
    }
    assert {row["doc_id"]: row["text_crc32"] for row in actual} == checksums
