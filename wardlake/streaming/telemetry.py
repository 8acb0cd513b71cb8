"""Streaming rollups and alerts over database telemetry samples.

The rollup and alert tables must reflect every sample, however late, and a watermark would drop late data.
Each job therefore archives samples in hourly partitions and recomputes only the windows affected by a batch.
A batch reads only the partitions around its samples, regardless of how much history is stored.

`build_live_alerts` is the low-latency alternative for paging. It uses Spark's stateful windowing with a watermark.
"""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.sql import exprs, comma_separated, is_in
from wardlake.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    from_instant,
    to_instant,
    whole_seconds,
)
from wardlake.operators.joins import filter_to_batch_range
from wardlake.operators.staging import resolve_output_dir, stage
from wardlake.plans.monitoring.alerts import (
    ALERT_RULES,
    AlertRule,
    find_breaches,
    filter_breaching_windows,
)
from wardlake.plans.monitoring.charts import (
    IS_VALID_READING,
    ALLOWED_LATENESS_MINUTES,
    SERIES_KEY,
    WINDOW_MINUTES,
    aggregate_tumbling_windows,
    get_valid_samples,
)
from wardlake.schemas import DB_TELEMETRY, Layout, Table
from wardlake.sources.tables import stream_table
from wardlake.sources.warehouse import Transaction, Warehouse
from wardlake.streaming.sinks import publish_batches

log = logging.getLogger(__name__)

# Clock skew tolerance: if `sampled_at` exceeds `received_at` by more than this, the source clock is wrong.
CLOCK_LEAD_MINUTES = 5

_WINDOW_KEY_COLUMNS = {
    "resource": "string",
    "metric": "string",
    "window_start": "timestamp_ntz",
}
_HOURLY_LAYOUT = Layout(
    partition=floor_time("window_start", HOUR), order=list(_WINDOW_KEY_COLUMNS)
)

ROLLUP = Table(
    "db_rollup",
    _WINDOW_KEY_COLUMNS
    | {"samples": "bigint", "late_samples": "bigint"}
    | dict.fromkeys(["avg_reading", "max_reading", "sum_reading"], "double"),
    _HOURLY_LAYOUT,
)
ALERTS = Table(
    "db_alerts",
    _WINDOW_KEY_COLUMNS
    | {"alert_value": "double", "samples": "bigint", "severity": "int"},
    _HOURLY_LAYOUT,
)

# Archives of the valid samples ingested by the rollup and alert jobs.
ROLLUP_SAMPLES = replace(DB_TELEMETRY, name="db_rollup_samples")
ALERT_SAMPLES = replace(DB_TELEMETRY, name="db_alert_samples")


def start_rollup(
    samples: DataFrame,
    warehouse: Warehouse,
    window_minutes: int = WINDOW_MINUTES,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain tumbling-window aggregates per series in `ROLLUP`. Late samples are counted, but their readings are excluded."""

    def update_rollup(tx: Transaction, batch: DataFrame) -> None:
        window_samples = _archive_and_get_window_samples(
            tx, ROLLUP_SAMPLES, batch, window_minutes
        )
        affected_windows = batch.selectExpr(
            *SERIES_KEY,
            f"{floor_time('sampled_at', window_minutes * MINUTE)} AS window_start",
        )
        _replace_windows(
            tx,
            ROLLUP,
            affected_windows,
            aggregate_tumbling_windows(
                window_samples, window_minutes, lateness_minutes
            ),
        )

    return publish_batches(
        samples.filter(IS_VALID_READING),
        warehouse,
        "db_rollup",
        update_rollup,
        trigger_interval,
    )


def start_alerts(
    samples: DataFrame,
    warehouse: Warehouse,
    rules: Mapping[str, AlertRule] = ALERT_RULES,
    window_minutes: int = WINDOW_MINUTES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per breaching window in `ALERTS`. A late sample can raise, update or clear an alert."""

    def update_alerts(tx: Transaction, batch: DataFrame) -> None:
        window_samples = _archive_and_get_window_samples(
            tx, ALERT_SAMPLES, batch, window_minutes
        )
        start_expr = f"window(sampled_at, '{window_minutes:d} minutes', '1 minute').start AS window_start"
        _replace_windows(
            tx,
            ALERTS,
            batch.selectExpr(*SERIES_KEY, start_expr),
            find_breaches(window_samples, rules, window_minutes),
        )

    monitored_samples = samples.filter(
        f"{IS_VALID_READING} AND {is_in('metric', rules)}"
    )
    return publish_batches(
        monitored_samples, warehouse, "db_alerts", update_alerts, trigger_interval
    )


def build_live_alerts(
    samples: DataFrame,
    rules: Mapping[str, AlertRule] = ALERT_RULES,
    window_minutes: int = WINDOW_MINUTES,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    clock_lead_minutes: int = CLOCK_LEAD_MINUTES,
) -> DataFrame:
    """Build a stream of alerts for any append-mode sink. Each alert is emitted once, when its window closes.

    A window closes when the watermark, which lags the latest event time by `lateness_minutes`, passes its end.
    Its state is then evicted, and any further samples for it are dropped.

    A single future-dated sample would therefore close the windows of all databases. Samples dated more than
    `clock_lead_minutes` after their arrival are filtered out first and counted in the observed metric ``clocks``.
    """
    is_future_dated = (
        f"sampled_at > received_at + INTERVAL {clock_lead_minutes:d} MINUTES"
    )
    # Deduplicate with an aggregation, because dropDuplicates would shuffle all copies of a sample to one task.
    windows = (
        samples.filter(f"{IS_VALID_READING} AND {is_in('metric', rules)}")
        .observe("clocks", expr(f"count_if({is_future_dated}) AS samples_ahead"))
        .filter(f"NOT {is_future_dated}")
        .withColumn("event_time", expr(to_instant("sampled_at")))
        .withWatermark("event_time", f"{lateness_minutes} minutes")
        .groupBy(*SERIES_KEY, "sample_id", window("event_time", "1 minute"))
        .agg(expr("max(reading) AS reading"))
        .groupBy(*SERIES_KEY, window("window", f"{window_minutes} minutes", "1 minute"))
        .agg(*exprs("sum(reading) AS total", "count(*) AS samples"))
    )
    return filter_breaching_windows(
        windows.selectExpr("*", f"{from_instant('window.start')} AS window_start"),
        rules,
    )


def _archive_and_get_window_samples(
    tx: Transaction, archive: Table, batch: DataFrame, window_minutes: int
) -> DataFrame:
    """Append a batch to the archive and return all samples that could share a window with its rows, deduplicated."""
    window_samples = batch
    if tx.has(archive):
        # Generate a timestamp in every hourly partition within one window length of a sample.
        offset_exprs = comma_separated(
            f"sampled_at + INTERVAL {offset} MINUTES"
            for offset in (*range(-window_minutes, window_minutes, 60), window_minutes)
        )
        lookup_times = batch.selectExpr(f"explode(array({offset_exprs})) AS sampled_at")
        partition_rows = tx.part_holding(archive, lookup_times, keys=True).rows
        archived_samples = filter_to_batch_range(
            partition_rows, lookup_times, sampled_second=whole_seconds("sampled_at")
        )
        window_samples = batch.unionByName(
            archived_samples.selectExpr(*archive.columns)
        )
    tx.append(archive, batch)
    return get_valid_samples(window_samples)


def _replace_windows(
    tx: Transaction, table: Table, affected_windows: DataFrame, recomputed: DataFrame
) -> None:
    """Overwrite the affected windows. Other windows in `recomputed` are at the range boundary and may be incomplete."""
    if tx.has(table):
        window_keys = stage(affected_windows.distinct())
        tx.replace_keys(
            table,
            window_keys,
            recomputed.join(window_keys, window_keys.columns, "left_semi"),
        )
    else:
        tx.replace(table, recomputed)


def stream_db_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new telemetry samples and return the five-minute rollup of all samples so far."""
    warehouse = Warehouse(spark, output_dir)
    start_rollup(
        stream_table(spark, data_dir, DB_TELEMETRY), warehouse
    ).awaitTermination()
    return warehouse.read(ROLLUP)


def stream_db_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new telemetry samples and return all alerts on CPU, failed connections and deadlocks."""
    warehouse = Warehouse(spark, output_dir)
    start_alerts(
        stream_table(spark, data_dir, DB_TELEMETRY), warehouse
    ).awaitTermination()
    return warehouse.read(ALERTS)


def stream_db_live_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Process new telemetry samples and return the alerts for all closed windows.

    `state_partitions` is fixed by the first run and cannot be changed later. It defaults to the session's number of
    shuffle partitions.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    partitions_conf_key = "spark.sql.shuffle.partitions"
    writer = build_live_alerts(
        stream_table(spark, data_dir, DB_TELEMETRY)
    ).writeStream.trigger(availableNow=True)
    # A query copies the session config when it starts, so the original value can be restored right afterwards.
    original_partitions = spark.conf.get(partitions_conf_key)
    spark.conf.set(partitions_conf_key, state_partitions or original_partitions)
    try:
        query = writer.start(
            f"{base_dir}/alerts", "parquet", checkpointLocation=f"{base_dir}/checkpoint"
        )
    finally:
        spark.conf.set(partitions_conf_key, original_partitions)
    query.awaitTermination()
    clock_metrics = (
        progress.observedMetrics.get("clocks") for progress in query.recentProgress
    )
    if future_dated_count := sum(
        metrics.samples_ahead for metrics in clock_metrics if metrics
    ):
        log.warning(
            "set aside %d samples that are dated after their arrival",
            future_dated_count,
        )
    return spark.read.schema(ALERTS.ddl).parquet(f"{base_dir}/alerts")
