"""Helpers for many-to-one lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table on null-safe keys. The lookup must have a small, bounded number of rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions at runtime. Skew
    join optimisation requires both sides to come directly from a shuffle, which a plain join to a ``groupBy``
    on the same key prevents by reusing its partitioning. Null-safe keys are hashed differently, so this join
    always remains eligible.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def filter_to_batch_range(df: DataFrame, batch: DataFrame, **columns: str) -> DataFrame:
    """Filter `df` to rows that could match the batch, using its min/max for each ``df_column=batch_column`` pair.

    The bounds are pushed down to the scan as literals, so Parquet statistics can skip the rest of a long history.
    """
    range_exprs = (
        f"struct(min({name}), max({name}), count({name}) < count(*))"
        for name in columns.values()
    )
    for column, (low, high, has_null) in zip(
        columns, batch.selectExpr(*range_exprs).first()
    ):
        df = df.filter(
            df[column].between(low, high) | df[column].isNull() & lit(has_null)
        )
    return df
