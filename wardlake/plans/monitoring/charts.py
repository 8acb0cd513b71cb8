"""Time-window aggregations of database telemetry samples."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import exprs, is_in, case_when
from wardlake.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    whole_seconds,
)
from wardlake.plans import REPORT_TIME
from wardlake.schemas import DB_TELEMETRY
from wardlake.sources.tables import read_table

SERIES_KEY = ["resource", "metric"]

# Null, NaN and infinite readings are invalid. Spark orders NaN above infinity, so this comparison excludes it too.
IS_VALID_READING = "abs(reading) < double('inf')"

# The aggregate expression that computes a chart point for each charted metric.
CHART_AGGREGATES = {
    "cpu_percent": "avg(reading)",
    "storage": "max(reading)",
    "connection_successful": "sum(reading)",
    "connection_failed": "sum(reading)",
    "deadlock": "sum(reading)",
}

WINDOW_MINUTES = 5
ALLOWED_LATENESS_MINUTES = 10


def get_valid_samples(samples: DataFrame) -> DataFrame:
    """Return the deduplicated samples that have a finite reading."""
    return samples.filter(IS_VALID_READING).distinct()


def build_hourly_chart_points(
    samples: DataFrame, as_of: datetime, lookback_hours: int = 24
) -> DataFrame:
    """Return one point per database, charted metric and clock hour for the `lookback_hours` before `as_of`.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet, so the warehouse's `sampled_second` column is
    also filtered, when present, to enable data skipping.
    """
    start_time = as_of - timedelta(hours=lookback_hours)
    chart_filter = f"{is_in('metric', CHART_AGGREGATES)} AND sampled_at >= {timestamp_literal(start_time)} AND sampled_at < {timestamp_literal(as_of)}"
    if "sampled_second" in samples.columns:
        start_second, end_second = (
            whole_seconds(timestamp_literal(bound)) for bound in (start_time, as_of)
        )
        samples = samples.filter(
            f"sampled_second BETWEEN {start_second} AND {end_second}"
        )
    return (
        get_valid_samples(samples.filter(chart_filter))
        .groupBy(*exprs(*SERIES_KEY, f"{floor_time('sampled_at', HOUR)} AS hour_start"))
        .agg(
            *exprs(
                "count(*) AS samples",
                f"{case_when('metric', CHART_AGGREGATES)} AS chart_value",
            )
        )
    )


def aggregate_tumbling_windows(
    valid_samples: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Aggregate the output of `get_valid_samples` into tumbling windows. Late samples are counted but not aggregated.

    A sample is late if it was received more than `lateness_minutes` after its window's end. Lateness depends
    only on the sample itself, so the result is independent of processing time and batch boundaries.
    """
    windowed = valid_samples.selectExpr(
        *SERIES_KEY,
        f"{floor_time('sampled_at', window_minutes * MINUTE)} AS window_start",
        f"IF(received_at > window_start + INTERVAL {window_minutes + lateness_minutes:d} MINUTES, NULL, reading) AS on_time",
    )
    return windowed.groupBy(*SERIES_KEY, "window_start").agg(
        *exprs(
            "count(on_time) AS samples",
            "count_if(on_time IS NULL) AS late_samples",
            "avg(on_time) AS avg_reading",
            "max(on_time) AS max_reading",
            "sum(on_time) AS sum_reading",
        )
    )


def db_monitor_charts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return 24 hours of CPU, storage, connection and deadlock chart points for every database."""
    return build_hourly_chart_points(read_table(spark, data_dir, DB_TELEMETRY), as_of)
