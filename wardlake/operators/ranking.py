"""Scalable row numbering, running totals and pagination for groups of any size.

A window function processes each window partition in a single task. These operators split the sort order into
*buckets* (the `_band` column), contiguous ranges small enough for one task, and apply windows only within a
bucket or over one summary row per bucket. Spark warns about unpartitioned windows, but here they only ever
process those summary rows or the rows of a single page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from wardlake.functions.sql import exprs, comma_separated
from wardlake.operators.joins import join_lookup
from wardlake.operators.sizing import range_partition
from wardlake.operators.staging import (
    is_broadcastable,
    stage_unless_broadcastable,
    stage,
)

# Sort keys, as column names or sort expressions. Together they must uniquely identify a row.
SortOrder = Sequence[str | Column]

# A top-N query holds each task's top rows in memory and merges them in a single task. Pages that would
# exceed the per-task or merged row limit use a range-partitioned sort instead.
SHALLOW_PAGE_DEPTH = 5_000
_MAX_MERGED_ROWS = 10_000_000

_CANDIDATE_FACTOR = 3


def sort_into_buckets(
    df: DataFrame, order: SortOrder, bands: int | None = None
) -> DataFrame:
    """Sort rows into range buckets, adding an ordered bucket id `_band` and a consecutive `_position` within it.

    Spark samples the data to choose range boundaries, so the result is staged to keep buckets stable across reads.
    """
    sorted_df = range_partition(df, order, bands).sortWithinPartitions(*order)
    return stage(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _band",
            "monotonically_increasing_id() AS _position",
        )
    )


def number_bucketed_rows(
    bucketed: DataFrame, name: str = "row_no", within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 by `_band` and `_position`. A group's positions must be contiguous within a bucket."""
    keys = [*within, "_band"]
    sizes = bucketed.groupBy(*keys).agg(
        *exprs("count(*) AS size", "max(_position) AS last")
    )
    offsets = sizes.selectExpr(
        *keys, f"sum(size) {_cumulative_window(within, '_band')} - last AS _shift"
    )
    numbered = _join_buckets(bucketed, offsets, within).selectExpr(
        "*", f"_position + _shift AS {name}"
    )
    return numbered.drop("_band", "_position", "_shift")


def add_row_numbers(
    df: DataFrame,
    order: SortOrder,
    name: str = "row_no",
    within: Sequence[str] = (),
    bands: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers in sort order, either globally or per `within` group."""
    return number_bucketed_rows(
        sort_into_buckets(df, [*within, *order], bands), name, within
    )


def add_running_totals(
    df: DataFrame,
    order: str,
    bucket_expr: str,
    totals: dict[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total for each entry in `totals`, which maps output names to source columns.

    The total for the whole group is added as ``<name>_in_all``. The `order` column must be unique within
    a group. `bucket_expr` must be non-decreasing in `order` and produce buckets of bounded size.
    """
    keys = [*within, "_band"]
    bucketed = df.withColumn("_band", expr(bucket_expr))
    sums = bucketed.groupBy(*keys).agg(
        *exprs(*(f"sum({column}) AS {name}" for name, column in totals.items()))
    )
    offsets = sums.selectExpr(
        *keys,
        *(
            f"sum({name}) {_cumulative_window(within, '_band')} - {name} AS _before_{name}"
            for name in totals
        ),
        *(
            f"sum({name}) OVER ({_partition_by_clause(within)}) AS {name}_in_all"
            for name in totals
        ),
    )
    bucket_window = _cumulative_window(keys, order)
    return join_lookup(bucketed, offsets, keys).selectExpr(
        *df.columns,
        *(
            f"_before_{name} + sum({column}) {bucket_window} AS {name}"
            for name, column in totals.items()
        ),
        *(f"{name}_in_all" for name in totals),
    )


def top_n(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows, numbered as `row_no`. Each task emits only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_joined(
    df: DataFrame, lookup: DataFrame, key: str, order: SortOrder, limit: int
) -> DataFrame:
    """Return the `top_n` of an inner join to a lookup that has unique keys and matches nearly every row.

    A lookup too large to broadcast would shuffle both sides just to return a few rows. To avoid that, only
    the top candidates are joined, falling back to the full join if too few of them match.
    """
    if not is_broadcastable(lookup):
        candidate_limit = limit * _CANDIDATE_FACTOR
        candidates = stage(df.orderBy(*order).limit(candidate_limit))
        matched = stage(candidates.join(lookup, key))
        if matched.count() >= limit or candidates.count() < candidate_limit:
            return top_n(matched, order, limit)
    return top_n(df.join(lookup, key), order, limit)


def page(df: DataFrame, order: SortOrder, limit: int, offset: int) -> DataFrame:
    """Return up to `limit` rows after skipping `offset`, with their global row number as `row_no`."""
    end = offset + limit
    is_shallow = (
        end <= SHALLOW_PAGE_DEPTH and end * len(df.inputFiles()) <= _MAX_MERGED_ROWS
    )
    numbered = top_n(df, order, end) if is_shallow else add_row_numbers(df, order)
    page_rows = numbered.filter(f"row_no > {offset} AND row_no <= {end}").orderBy(
        "row_no"
    )
    return page_rows.withColumn("row_no", expr("CAST(row_no AS BIGINT)"))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, numbered as `row_no`.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default, Spark applies the
    limit in every task before the shuffle, so no single task receives all the rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("row_no", row_number).filter(f"row_no <= {limit}")


def number_filtered_lists(
    members: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Number the rows of multiple filtered lists that share a sort order, without re-sorting each list.

    `members` contains each `sort_into_buckets` row once per list it belongs to, along with that list's `keys`
    and `depth` (the number of rows requested). Returns the members with their `row_no`, excluding buckets
    that start beyond `depth`, and the full row count of each list as `total`.
    """
    bucket_keys = [*keys, "_band"]
    sizes = members.groupBy(*bucket_keys, "depth").count()
    buckets = stage(
        sizes.selectExpr(
            "*", f"sum(count) {_cumulative_window(keys, '_band')} - count AS _before"
        )
    )
    required_buckets = buckets.filter("_before < depth").selectExpr(
        *bucket_keys, "_before"
    )
    row_number_expr = f"_before + row_number() OVER ({_partition_by_clause(bucket_keys)} ORDER BY _position) AS row_no"
    numbered = join_lookup(members, required_buckets, bucket_keys).selectExpr(
        "*", row_number_expr
    )
    totals = buckets.groupBy(*keys).agg(expr("sum(count) AS total"))
    return numbered.drop("_band", "_position", "_before", "depth"), totals


def _join_buckets(
    bucketed: DataFrame, bands: DataFrame, within: Sequence[str]
) -> DataFrame:
    if within:
        return join_lookup(
            bucketed, stage_unless_broadcastable(bands), [*within, "_band"]
        )
    # Safe to broadcast: without groups there is one small row per partition or file, regardless of data volume.
    return bucketed.join(broadcast(bands), "_band")


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {comma_separated(keys)}" if keys else ""


def _cumulative_window(keys: Sequence[str], order: str) -> str:
    return (
        f"OVER ({_partition_by_clause(keys)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    )
