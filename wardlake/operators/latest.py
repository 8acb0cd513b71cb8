"""Deduplicate to the earliest or latest row per key.

Uses aggregations rather than window functions, so each task reduces a hot key to one row before the shuffle.
Nulls sort first, and null keys are grouped like any other value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.functions.sql import exprs, comma_separated


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key according to `order_by`, plus any named per-key aggregates."""
    return _extreme_per_key("max", df, keys, order_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key according to `order_by`."""
    return _extreme_per_key("min", df, keys, order_by, {})


def _extreme_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    struct_columns = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    row_agg = f"{agg_func}(struct({comma_separated(struct_columns)})) AS _chosen"
    extra_aggs = (f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    output_columns = (
        column if column in keys else f"_chosen.{column}" for column in df.columns
    )
    return (
        df.groupBy(*keys)
        .agg(*exprs(row_agg, *extra_aggs))
        .selectExpr(*output_columns, *aggregates)
    )
