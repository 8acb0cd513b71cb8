"""Compute exact ranks and quantiles of fixed-point values without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.operators.ranking import add_running_totals

# For a 32-bit range, this bounds both the number of bands and the number of distinct values per band.
_VALUES_PER_BAND = 65_536


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], column: str, decimals: int = 0
) -> DataFrame:
    """Return one row per group and distinct non-null value, with that value's rank range.

    `below` counts the smaller values in the group, `through` is the cumulative count including this value, and
    `size` is the group total. Equal values are pre-aggregated before the shuffle. `decimals` is the column's scale.
    """
    counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys, column)
        .agg(expr("count(*) AS ties"))
    )
    band_expr = f"floor(CAST({column} AS DOUBLE) * {10**decimals} / {_VALUES_PER_BAND})"
    running_totals = add_running_totals(
        counts, column, band_expr, {"through": "ties"}, keys
    )
    return running_totals.selectExpr(
        *keys, column, "through - ties AS below", "through", "through_in_all AS size"
    )


def value_at_rank(column: str, rank: str) -> str:
    """Build a SQL aggregate over `compute_value_ranks` output for the value at a one-based rank."""
    return f"min({column}) FILTER (WHERE through >= {rank})"


def nearest_rank_percentile(column: str, percent: int) -> str:
    """Build a SQL aggregate over `compute_value_ranks` output for the nearest-rank percentile.

    This is the smallest value greater than or equal to at least `percent` percent of the values.
    """
    return value_at_rank(column, f"({percent} * size + 99) DIV 100")


def interpolated_percentile(column: str, percent: int) -> str:
    """Build a SQL aggregate over `compute_value_ranks` output for the linearly interpolated percentile.

    Interpolation uses exact decimal arithmetic.
    """
    position = f"{percent} * (size - 1)"
    lower = value_at_rank(column, f"{position} DIV 100 + 1")
    upper = value_at_rank(column, f"({position} + 99) DIV 100 + 1")
    return f"{lower} + ({upper} - {lower}) * CAST(max({position} % 100) AS DECIMAL(2,0)) * 0.01"
