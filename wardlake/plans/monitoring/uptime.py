"""Active (billable) periods of the auto-pausing database, and what triggered each resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.sql import exprs
from wardlake.functions.times import MINUTE, floor_time
from wardlake.plans.service.traffic import judge_requests
from wardlake.schemas import API_REQUESTS, ETL_LOG
from wardlake.sources.tables import read_tables

IDLE_MINUTES = 15


def get_activity_intervals(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the `started` and `ended` times of each load run and each request that queries the database."""
    db_requests = judge_requests(requests).filter("status NOT IN (400, 429)")
    request_end_expr = (
        "requested_at + greatest(duration_ms, 0) * INTERVAL '0.001' SECOND"
    )
    load_runs = runs.select("log_id", "run_start", "run_end").distinct()
    return db_requests.selectExpr(
        "requested_at AS started", f"{request_end_expr} AS ended", "false AS is_run"
    ).union(load_runs.selectExpr("run_start", "greatest(run_start, run_end)", "true"))


def sessionize_activity(
    intervals: DataFrame, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Group activity intervals into sessions that end after `idle_minutes` of inactivity. Return one row per session.

    Intervals that start in the same `idle_minutes` time slot always share a session, so they are pre-aggregated. The
    window function that merges the slots then processes about a hundred rows per day, regardless of traffic volume.
    """
    slots = intervals.groupBy(
        expr(f"{floor_time('started', idle_minutes * MINUTE)} AS slot")
    ).agg(
        *exprs(
            "min(started) AS resumed_at",
            f"max(ended) + INTERVAL {idle_minutes:d} MINUTES AS paused_at",
            "count_if(NOT is_run) AS requests",
            "count_if(is_run) AS runs",
            "min(started) FILTER (WHERE is_run) AS first_run",
        )
    )
    previous_pause_expr = "max(paused_at) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        slots.selectExpr(
            "*", f"coalesce({previous_pause_expr} <= resumed_at, true) AS wakes"
        )
        .selectExpr("*", "count_if(wakes) OVER (ORDER BY slot) AS period")
        .groupBy("period")
        .agg(
            *exprs(
                "min(resumed_at) AS resumed_at",
                "max(paused_at) AS paused_at",
                "sum(requests) AS requests",
                "sum(runs) AS runs",
                "IF(min(first_run) = min(resumed_at), 'load', 'request') AS woken_by",
            )
        )
        .drop("period")
    )


def db_awake_periods(
    spark: SparkSession, data_dir: str, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Return the database's active periods and whether a load or a request triggered each one."""
    return sessionize_activity(
        get_activity_intervals(*read_tables(spark, data_dir, API_REQUESTS, ETL_LOG)),
        int(idle_minutes),
    )
