"""Streaming aggregation of start and end events into the status of each load run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.sql import exprs
from wardlake.functions.times import seconds_between
from wardlake.plans.loading.run_log import aggregate_run_events
from wardlake.schemas import RUN_LAYOUT, RUN_EVENTS, Table
from wardlake.sources.tables import stream_table
from wardlake.sources.warehouse import Transaction, Warehouse
from wardlake.streaming.sinks import publish_batches

# Error messages in the status table are truncated to this many characters.
MAX_ERROR_DISPLAY_LENGTH = 500

RUN_STATUS = Table(
    "run_status",
    {
        "log_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "status": "string",
        "error_message": "string",
        "duration_sec": "bigint",
    },
    RUN_LAYOUT,
)

# Store the end event's ID as a tiebreaker for later-arriving end events with the same timestamp.
_RUN_STATUS_WITH_LINEAGE = RUN_STATUS.extended(end_event_id="bigint")


def start_run_tracking(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each run's earliest start and latest end into `RUN_STATUS`.

    All state is stored in the table, so events may be out of order, duplicated or arbitrarily late.
    """
    return publish_batches(
        events, warehouse, "run_tracking", _upsert_run_status, trigger_interval
    )


def _upsert_run_status(tx: Transaction, events: DataFrame) -> None:
    affected_part = tx.part_holding(_RUN_STATUS_WITH_LINEAGE, events.select("log_id"))
    updates = aggregate_run_events(events, MAX_ERROR_DISPLAY_LENGTH).selectExpr(
        "log_id",
        "started_at",
        "last_end.event_at AS ended_at",
        "coalesce(last_end.status, 'RUNNING') AS status",
        "last_end.error_message",
        "last_end.event_id AS end_event_id",
    )
    combined = affected_part.rows.unionByName(updates, allowMissingColumns=True)
    last_end_expr = "max(struct(ended_at, end_event_id, status, error_message)) AS last"
    merged = combined.groupBy("log_id").agg(
        *exprs("min(started_at) AS started_at", last_end_expr)
    )
    duration_expr = seconds_between("started_at", "last.ended_at")
    tx.replace(
        _RUN_STATUS_WITH_LINEAGE,
        merged.selectExpr("*", "last.*", f"{duration_expr} AS duration_sec"),
        affected_part,
    )


def stream_run_tracking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new run events and return the status of every load run: succeeded, failed or still running."""
    warehouse = Warehouse(spark, output_dir)
    start_run_tracking(
        stream_table(spark, data_dir, RUN_EVENTS), warehouse
    ).awaitTermination()
    return warehouse.read(RUN_STATUS)
