"""Flag requests that exceed the rate limit in the streaming access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.rate_limit import RateLimit, apply_rate_limit
from wardlake.operators.staging import stage
from wardlake.plans.service.traffic import CLIENT, IS_LIMITED, SERVICE_LIMIT
from wardlake.schemas import API_REQUESTS, Table
from wardlake.sources.tables import stream_table
from wardlake.sources.warehouse import Transaction, Warehouse
from wardlake.streaming.sinks import publish_batches

_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "client": "string",
    "requested_at": "timestamp_ntz",
    "route": "string",
}

REJECTED_REQUESTS = Table("rejected_requests", _REQUEST_COLUMNS)

# Rows that arrived at or below the high-water mark: either duplicates or a sign that the log is out of order.
SKIPPED_REQUESTS = Table("skipped_requests", _REQUEST_COLUMNS)

# The only state kept between batches: accepted requests in the last window, and the latest request (high-water mark).
RECENT_REQUESTS = Table("recent_requests", _REQUEST_COLUMNS | {"accepted": "boolean"})

_LOG_POSITION_EXPR = "struct(requested_at, request_id)"


def start_rate_limit(
    requests_df: DataFrame,
    warehouse: Warehouse,
    limit: RateLimit = SERVICE_LIMIT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every request that exceeds the rate limit to `REJECTED_REQUESTS`.

    Batches must arrive in timestamp and ID order; rows within a batch may be in any order. A row at or below
    the previous batch's high-water mark is therefore treated as a duplicate and goes to `SKIPPED_REQUESTS`.

    Streaming state keyed by client would send all of a hot client's rows to one task. State is instead kept
    in a table and replayed before each batch, through the same operator that splits skewed clients.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        state_df = tx.read(RECENT_REQUESTS)
        in_scope_df = batch_df.filter(IS_LIMITED).selectExpr(
            "request_id", CLIENT, "requested_at", "route"
        )
        incoming_df = _with_high_water_mark(in_scope_df, state_df)
        if tx.has(RECENT_REQUESTS):
            tx.append(
                SKIPPED_REQUESTS,
                incoming_df.filter(f"{_LOG_POSITION_EXPR} <= last_place"),
            )

        new_df = incoming_df.filter(
            f"last_place IS NULL OR {_LOG_POSITION_EXPR} > last_place"
        )
        replayed_df = state_df.filter("accepted").selectExpr(
            *_REQUEST_COLUMNS, "false AS is_new"
        )
        events_df = replayed_df.union(
            new_df.selectExpr(*_REQUEST_COLUMNS, "true AS is_new")
        )
        decisions_df = stage(
            apply_rate_limit(events_df, "requested_at", "request_id", limit).filter(
                "is_new"
            )
        )
        tx.append(REJECTED_REQUESTS, decisions_df.filter("NOT accepted"))

        processed_df = state_df.union(decisions_df.selectExpr(*RECENT_REQUESTS.columns))
        in_window = f"requested_at >= last_place.requested_at - INTERVAL {limit.window_seconds} SECONDS"
        retention_filter = (
            f"accepted AND {in_window} OR {_LOG_POSITION_EXPR} = last_place"
        )
        tx.replace(
            RECENT_REQUESTS,
            _with_high_water_mark(processed_df, processed_df).filter(retention_filter),
        )

    return publish_batches(
        requests_df, warehouse, "rate_limit", process_batch, interval
    )


def _with_high_water_mark(df: DataFrame, processed_df: DataFrame) -> DataFrame:
    return df.withColumn(
        "last_place", processed_df.selectExpr(f"max({_LOG_POSITION_EXPR})").scalar()
    )


def stream_rate_limit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the rate limit to newly logged requests and return all requests rejected so far."""
    warehouse = Warehouse(spark, output)
    start_rate_limit(
        stream_table(spark, data_dir, API_REQUESTS), warehouse
    ).awaitTermination()
    return warehouse.read(REJECTED_REQUESTS)
