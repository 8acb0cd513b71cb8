"""Normalized views of the stored tables, shared by queries and reports.

Stored codes may have mixed case and padding, so these views normalize them in one place. If a table includes
the warehouse's layout keys, the views use those, allowing state and measure filters to be pushed down to the
file scan. Otherwise the same values are computed at query time, and those filters must scan the whole column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.functions.aggregates import rounded_rating
from wardlake.functions.sql import exprs, literal, is_in
from wardlake.functions.text import normalize_code
from wardlake.functions.times import seconds_between
from wardlake.operators.sizing import salted_join
from wardlake.schemas import HOSPITALS, VISIT_METRICS, Table

# Hospital aggregates shared by several reports.
EMERGENCY_COUNT = "count_if(emergency_services = 'Y')"
TOP_RATED_COUNT = "count_if(overall_rating = 5)"
STATE_AGGREGATES = (
    "count(*) AS total_hospitals",
    f"{EMERGENCY_COUNT} AS with_emergency",
    f"{rounded_rating()} AS avg_rating",
    f"{TOP_RATED_COUNT} AS top_rated_count",
)

RUN_DERIVED_COLUMNS = (
    "CAST(run_start AS DATE) AS run_date",
    f"{seconds_between('run_start', 'run_end')} AS duration_sec",
)

# Sort key for case-insensitive ordering by name.
SORT_NAME = "lower(facility_name) AS sort_name"


def hospital_view(hospitals: DataFrame) -> DataFrame:
    """Return hospitals with `state` trimmed and uppercased."""
    return _with_normalized_key(hospitals, HOSPITALS, "state", "state_key")


def metric_view(metrics: DataFrame) -> DataFrame:
    """Return metrics with `measure_id` uppercased."""
    return _with_normalized_key(metrics, VISIT_METRICS, "measure_id", "measure_key")


def filtered_views(
    metrics: DataFrame,
    hospitals: DataFrame,
    state: str | None,
    measure_ids: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the metric and hospital views with optional, case-insensitive measure and state filters applied."""
    metrics = metric_view(metrics)
    hospitals = hospital_view(hospitals)
    if measure_ids:
        metrics = metrics.filter(
            is_in("measure_id", [measure_id.upper() for measure_id in measure_ids])
        )
    if state is not None:
        hospitals = hospitals.filter(f"state = {normalize_code(literal(state))}")
    return metrics, hospitals


def quality_view(
    metrics: DataFrame, hospitals: DataFrame, salted: bool = False
) -> DataFrame:
    """Inner join metrics to hospitals on `facility_id`.

    The hospitals table grows with the data, so there is no broadcast hint: Spark broadcasts it while it is
    small, and otherwise splits skewed partitions at run time. Jobs that sort all the rows downstream
    should set `salted` to keep task sizes bounded.
    """
    if salted:
        return salted_join(
            metric_view(metrics),
            hospital_view(hospitals),
            ["facility_id"],
            "metric_id",
            always=True,
        )
    return metric_view(metrics).join(hospital_view(hospitals), "facility_id")


def state_view(hospitals: DataFrame) -> DataFrame:
    """Aggregate hospitals by state: total count, emergency services count, mean rating and five-star count."""
    return (
        hospital_view(hospitals)
        .filter("state IS NOT NULL")
        .groupBy("state")
        .agg(*exprs(*STATE_AGGREGATES))
    )


def run_view(runs: DataFrame) -> DataFrame:
    """Add each load run's start date and duration in seconds. The duration is null for runs in progress."""
    return runs.selectExpr("*", *RUN_DERIVED_COLUMNS)


def _with_normalized_key(
    df: DataFrame, table: Table, column: str, key: str
) -> DataFrame:
    normalized = df.withColumn(column, expr(table.key(key, df.columns)))
    return normalized.drop(*table.layout.keys) if key in df.columns else normalized
