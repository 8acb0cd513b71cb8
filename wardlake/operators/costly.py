"""Filter on expensive projections, such as parsing, without recomputing them."""

from pyspark.sql import DataFrame

from wardlake.functions.sql import comma_separated


def filter_without_pushdown(df: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Return the equivalent of ``df.where(condition).selectExpr(*columns)`` without predicate pushdown.

    Spark would otherwise push the filter below the projection and recompute expensive derived columns for every
    reference. A generator that emits zero or one row gives the same result and is not pushed down.
    """
    return df.selectExpr(
        f"inline(CASE WHEN {condition} THEN array(struct({comma_separated(columns)})) END)"
    )
