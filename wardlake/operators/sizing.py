"""Shuffle partition sizing and skew handling that keep task size bounded as tables grow.

Spark coalesces shuffle partitions but never exceeds the configured count, and it measures them by compressed
size. Rows of low-cardinality codes take twenty times as much space once they are sorted or written as text.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from wardlake.operators.staging import is_broadcastable, stage

# Target bytes of on-disk Parquet input per task.
TASK_BYTES = 8 << 20

# Keys with more rows than this are salted, with roughly this many rows per salt value.
SHARE_ROWS = 50_000
_SAMPLES_PER_SALT = 50


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Estimate a partition count from the size of the source files. Return None if they fit in one task."""
    min_partitions = math.ceil(sum(map(_source_file_bytes, dfs)) / TASK_BYTES)
    if min_partitions <= 1:
        return None
    # Round up to a multiple of the core count to fill the last wave of tasks, unless that would make them tiny.
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return min(math.ceil(min_partitions / cores) * cores, 4 * min_partitions)


def range_partition(
    rows: DataFrame, order: Sequence[str | Column], num_partitions: int | None
) -> DataFrame:
    """Range-partition the rows by `order`. Spark chooses the partition count if `num_partitions` is None."""
    return (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    always: bool = False,
) -> DataFrame:
    """Inner- or left-join a lookup with at most a few rows per key, salting hot keys to bound task size.

    Rows with a hot key are salted by a hash of `row_id`, and the matching lookup rows are replicated for each
    salt value. Salting is skipped for a broadcastable lookup unless `always` is set.
    """
    num_partitions = estimate_partition_count(rows, lookup)
    if not num_partitions or (not always and is_broadcastable(lookup)):
        return rows.join(lookup, list(keys), how)
    hot_keys = broadcast(
        _find_hot_keys(rows, keys).withColumnsRenamed(
            {key: f"_hot_{key}" for key in keys}
        )
    )
    is_hot_key = expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys, is_hot_key, "left").selectExpr(
            *df.columns, f"{salt_expr} AS _share"
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({row_id}), coalesce(_shares, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_shares, 1) - 1))"
    )
    return shuffle_hash_join(
        salted_rows, replicated_lookup, [*keys, "_share"], how, num_partitions
    ).drop("_share")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is not in `keys`. Assumes `rows` is unique by key; `keys` may contain duplicates."""
    num_partitions = estimate_partition_count(rows, keys)
    if not num_partitions:
        return rows.join(keys.distinct(), keys.columns, "left_anti")
    hot_keys = _find_hot_keys(keys, keys.columns).drop("_shares")
    deskewed_keys = keys.join(broadcast(hot_keys), keys.columns, "left_anti").union(
        hot_keys
    )
    return shuffle_hash_join(
        rows, deskewed_keys, keys.columns, "left_anti", num_partitions
    )


def shuffle_hash_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    """Join on non-skewed keys. If `num_partitions` is set, use a shuffle hash join to avoid sorting."""
    if num_partitions:
        rows = rows.repartition(num_partitions, *keys)
        lookup = lookup.repartition(num_partitions, *keys).hint("shuffle_hash")
    return rows.join(lookup, list(keys), how)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return hot keys with their salt count as `_shares`. Sampling suffices, as this only affects partitioning."""
    sampled = rows.select(*keys).sample(
        min(_SAMPLES_PER_SALT / SHARE_ROWS, 1.0), seed=0
    )
    salt_counts = sampled.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {_SAMPLES_PER_SALT}) AS _shares")
    )
    return stage(salt_counts.filter("_shares > 1"))


def _source_file_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
