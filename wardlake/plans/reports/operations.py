"""ETL operations report, built from the audit log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from wardlake.functions.aggregates import mean, percent
from wardlake.functions.sql import exprs
from wardlake.functions.times import (
    HOUR,
    floor_time,
    local_minute,
    timestamp_literal,
    to_naive_utc,
)
from wardlake.operators.ranking import SortOrder, add_row_numbers, top_n
from wardlake.plans import REPORT_TIME, LOAD_INTERVAL_HOURS
from wardlake.plans.views import run_view
from wardlake.schemas import ETL_LOG, Table
from wardlake.sources.tables import read_table

# Row limit and schema of the dashboard's run list.
DASHBOARD_RUN_LIMIT = 8
DASHBOARD_RUN_TABLE = Table(
    "shown_run",
    {
        "log_id": "bigint",
        "run_start": "string",
        "status": "string",
        "hospitals_loaded": "int",
        "metrics_loaded": "int",
        "duration_sec": "bigint",
    },
)

_IS_SUCCESS = "status = 'SUCCESS'"


def compute_run_kpis(runs: DataFrame) -> DataFrame:
    """Compute the seven operations KPIs as one row. `last_status` is null if tied latest runs differ in status."""
    # The structs select the max and min status among the runs with the latest start time.
    max_status = "max(struct(run_start, status)).status"
    min_status = f"min(struct({timestamp_literal(datetime.max)} - run_start AS age, status)).status"
    success_pct = percent(f"count_if({_IS_SUCCESS})", "count(*)")
    avg_duration = mean(f"IF({_IS_SUCCESS}, duration_sec, NULL)")
    return run_view(runs).selectExpr(
        "count(*) AS total_runs",
        f"{success_pct} AS success_pct",
        f"{avg_duration} AS avg_duration_sec",
        "sum(hospitals_loaded) AS total_hospitals_loaded",
        "sum(metrics_loaded) AS total_metrics_loaded",
        "max(run_start) AS last_run",
        f"CASE WHEN {max_status} = {min_status} THEN {max_status} END AS last_status",
    )


def list_runs(runs: DataFrame, limit: int | None = None) -> DataFrame:
    """Return all runs, or the latest `limit`, with their duration and numbered newest first."""
    columns = [
        "log_id",
        "run_start",
        "run_end",
        "duration_sec",
        "hospitals_loaded",
        "metrics_loaded",
        "status",
    ]
    runs_with_duration = run_view(runs).selectExpr(*columns)
    newest_first: SortOrder = [desc("run_start"), desc("log_id")]
    ranked = (
        add_row_numbers(runs_with_duration, newest_first)
        if limit is None
        else top_n(runs_with_duration, newest_first, limit)
    )
    return ranked.selectExpr("row_no", *columns)


def get_dashboard_runs(runs: DataFrame) -> DataFrame:
    """Return `row_no` and the `DASHBOARD_RUN_TABLE` columns for the latest runs, with `run_start` in local time."""
    latest = list_runs(runs, DASHBOARD_RUN_LIMIT).withColumn(
        "run_start", expr(local_minute("run_start"))
    )
    return latest.selectExpr("row_no", *DASHBOARD_RUN_TABLE.columns)


def aggregate_runs_by_day(runs: DataFrame) -> DataFrame:
    """Aggregate run, failure and loaded record counts by run start date."""
    agg_exprs = exprs(
        "count(*) AS runs",
        "count_if(status = 'FAILED') AS failed_runs",
        "sum(hospitals_loaded) AS hospitals_loaded",
        "sum(metrics_loaded) AS metrics_loaded",
    )
    return run_view(runs).groupBy("run_date").agg(*agg_exprs)


def count_recent_runs_by_status(
    runs: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return the count and percentage by status of runs started in the `days` before `as_of`."""
    recent = runs.filter(
        f"run_start >= {timestamp_literal(as_of - timedelta(days))} AND run_start < {timestamp_literal(as_of)}"
    )
    counts = recent.groupBy("status").agg(expr("count(*) AS runs"))
    return counts.selectExpr(
        "*", f"{percent('runs', 'sum(runs) OVER ()')} AS share_pct"
    )


def check_schedule(runs: DataFrame, as_of: datetime, days: int = 365) -> DataFrame:
    """Return run counts and the latest success so far for each schedule slot ending in the `days` before `as_of`.

    The outcome is 'ok' if the slot has a successful run, 'missed' if it has no runs, and 'unsuccessful' otherwise.
    """
    slot_duration = timedelta(hours=LOAD_INTERVAL_HOURS)
    num_slots = days * 24 // LOAD_INTERVAL_HOURS
    end = (
        datetime.min
        + (to_naive_utc(as_of) - datetime.min) // slot_duration * slot_duration
    )
    # Bucket all older runs into one extra slot, so the window below covers `num_slots` + 1 rows for any log size.
    extra_slot_start = timestamp_literal(end - (num_slots + 1) * slot_duration)
    slot_stats = (
        runs.filter(f"run_start < {timestamp_literal(end)}")
        .groupBy(
            expr(
                f"greatest({floor_time('run_start', LOAD_INTERVAL_HOURS * HOUR)}, {extra_slot_start}) AS slot_start"
            )
        )
        .agg(
            *exprs(
                "count(*) AS runs",
                f"count_if({_IS_SUCCESS}) AS successes",
                f"max(run_start) FILTER (WHERE {_IS_SUCCESS}) AS last_success",
            )
        )
    )
    calendar = runs.sparkSession.range(num_slots + 1, numPartitions=1).selectExpr(
        f"{extra_slot_start} + id * INTERVAL {LOAD_INTERVAL_HOURS} HOURS AS slot_start"
    )
    all_slots = calendar.join(slot_stats, "slot_start", "left").fillna(
        0, ["runs", "successes"]
    )
    return all_slots.selectExpr(
        "* EXCEPT (last_success)",
        "CASE WHEN successes > 0 THEN 'ok' WHEN runs = 0 THEN 'missed' ELSE 'unsuccessful' END AS outcome",
        "max(last_success) OVER (ORDER BY slot_start) AS last_success_start",
    ).filter(f"slot_start > {extra_slot_start}")


def etl_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations page KPIs: run count, success rate, duration, load volumes and the latest run."""
    return compute_run_kpis(read_table(spark, data_dir, ETL_LOG))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all load runs with their duration, numbered newest first."""
    return list_runs(read_table(spark, data_dir, ETL_LOG))


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and loaded records per day."""
    return aggregate_runs_by_day(read_table(spark, data_dir, ETL_LOG))


def run_status_last_30_days(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count the load runs of the last 30 days by status."""
    return count_recent_runs_by_status(read_table(spark, data_dir, ETL_LOG), as_of)


def schedule_adherence(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report the load outcome and data freshness for each twice-daily slot in the last year."""
    return check_schedule(read_table(spark, data_dir, ETL_LOG), as_of)
