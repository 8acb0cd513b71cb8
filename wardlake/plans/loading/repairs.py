"""Post-load maintenance: replaying orphaned metric records and closing runs that never logged an end event."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import comma_separated, literal
from wardlake.functions.times import HOUR, floor_time, timestamp_literal
from wardlake.plans import REPORT_TIME, LOAD_INTERVAL_HOURS
from wardlake.plans.loading.metrics import merge_metrics
from wardlake.plans.loading.run_log import apply_run_events
from wardlake.plans.loading.screening import (
    IS_ACCEPTED,
    QUARANTINE,
    QUARANTINE_KEY,
    RECORD_ORDER,
    LoadCounts,
    count_validated_records,
    validate_metrics,
)
from wardlake.schemas import ETL_LOG, HOSPITALS, METRIC_FIELDS
from wardlake.sources.warehouse import Transaction, Warehouse

ABANDONED_RUN_MESSAGE = "no end was logged before the next run was due"


def replay_orphans(tx: Transaction) -> LoadCounts:
    """Merge quarantined metric records whose hospital now exists, and remove them from quarantine.

    Replayed records may be stale, so rows written from newer records are preserved. Returns how many records
    were merged and how many are still orphaned.
    """
    schema_ddl = comma_separated(f"{field} string" for field in METRIC_FIELDS)
    orphans_df = tx.read(QUARANTINE).filter(
        "dataset = 'metrics' AND reject_reason = 'unknown_facility'"
    )
    parsed_df = orphans_df.selectExpr(
        *RECORD_ORDER, f"from_json(raw_record, {literal(schema_ddl)}) AS record"
    )
    validated_df = validate_metrics(
        parsed_df.selectExpr(*RECORD_ORDER, "record.*"), tx.read(HOSPITALS)
    )

    accepted_df = validated_df.filter(IS_ACCEPTED)
    merge_metrics(tx, accepted_df, keep_newer=True)
    tx.replace_keys(
        QUARANTINE, accepted_df.selectExpr(*QUARANTINE_KEY), orphans_df.limit(0)
    )
    return count_validated_records(validated_df, "replayed metrics")


def close_abandoned_runs(
    tx: Transaction, as_of: datetime, interval_hours: int = LOAD_INTERVAL_HOURS
) -> None:
    """Mark runs as FAILED if they are still RUNNING when the next run is due, e.g. after a job is killed.

    Runs are scheduled every `interval_hours` from midnight. A run's end time is set to the end of its interval.
    """
    interval_end = f"{floor_time('run_start', interval_hours * HOUR)} + INTERVAL {interval_hours:d} HOURS"
    abandoned_df = tx.read(ETL_LOG).filter(
        f"status = 'RUNNING' AND {interval_end} <= {timestamp_literal(as_of)}"
    )
    end_events_df = abandoned_df.selectExpr(
        "log_id",
        "log_id AS event_id",
        f"{interval_end} AS event_at",
        "'FAILED' AS status",
        "hospitals_loaded",
        "metrics_loaded",
        f"{literal(ABANDONED_RUN_MESSAGE)} AS error_message",
    )
    apply_run_events(tx, end_events_df)


def stale_run_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Mark runs still open at the next scheduled load as failed and return the updated audit log."""
    warehouse = Warehouse.over(spark, data_dir, [ETL_LOG], output)
    with warehouse.transaction() as tx:
        close_abandoned_runs(tx, as_of)
    return warehouse.read(ETL_LOG)
