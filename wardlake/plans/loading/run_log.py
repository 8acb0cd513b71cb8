"""The audit log of load runs, maintained from their start and end events."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import exprs
from wardlake.schemas import ETL_LOG, RUN_EVENTS, TEXT_WIDTHS
from wardlake.sources.tables import read_table
from wardlake.sources.warehouse import Transaction, Warehouse

MAX_ERROR_LENGTH = TEXT_WIDTHS["error_message"]

_END_EVENT_COLUMN_MAP = {
    "run_end": "event_at",
    "hospitals_loaded": "hospitals_loaded",
    "metrics_loaded": "metrics_loaded",
    "status": "status",
    "error_message": "error_message",
}


def aggregate_run_events(
    events_df: DataFrame, max_error_length: int = MAX_ERROR_LENGTH
) -> DataFrame:
    """Return one row per run with its earliest start time (`started_at`) and latest end event (`last_end` struct).

    Duplicate and out-of-order events do not affect the result. Events with an unrecognized status are ignored.
    """
    end_event_struct = f"""struct(event_at, event_id, status, hospitals_loaded, metrics_loaded,
                     left(error_message, {max_error_length}) AS error_message)"""
    return (
        events_df.filter("status IN ('RUNNING', 'SUCCESS', 'FAILED')")
        .groupBy("log_id")
        .agg(
            *exprs(
                "min(event_at) FILTER (WHERE status = 'RUNNING') AS started_at",
                f"max({end_event_struct}) FILTER (WHERE status <> 'RUNNING') AS last_end",
            )
        )
    )


def apply_run_events(tx: Transaction, events_df: DataFrame) -> None:
    """Insert a log row for each started run that has none, and update each run from its latest end event.

    End events with neither a log row nor a start event are dropped. This operation is idempotent.
    """
    part = tx.part_holding(ETL_LOG, events_df.select("log_id"))
    runs_df = part.rows.join(aggregate_run_events(events_df), "log_id", "full").fillna(
        {"status": "RUNNING"}
    )
    updated_df = runs_df.selectExpr(
        "log_id",
        "coalesce(run_start, started_at) AS run_start",
        *(
            f"IF(last_end IS NULL, {column}, last_end.{field}) AS {column}"
            for column, field in _END_EVENT_COLUMN_MAP.items()
        ),
    )
    tx.replace(ETL_LOG, updated_df.filter("run_start IS NOT NULL"), part)


def run_log_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all pending run events and return the updated audit log."""
    warehouse = Warehouse.over(spark, data_dir, [ETL_LOG], output)
    with warehouse.transaction() as tx:
        apply_run_events(tx, read_table(spark, data_dir, RUN_EVENTS))
    return warehouse.read(ETL_LOG)
