"""Load source data incrementally as it lands. Micro-batches use the same code as the batch loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.plans.loading.backlog import Backlog
from wardlake.plans.loading.hospitals import load_hospitals
from wardlake.plans.loading.metrics import METRICS_WITH_LINEAGE, load_metrics
from wardlake.plans.loading.runs import RUN_REPORTS, load_backlog
from wardlake.plans.views import state_view
from wardlake.schemas import (
    HOSPITALS,
    RAW_HOSPITALS,
    RAW_METRICS,
    SOURCE_PAGES,
    STORED_TABLES,
    VISIT_METRICS,
    Table,
)
from wardlake.sources.tables import read_table, stream_table
from wardlake.sources.warehouse import Transaction, Warehouse
from wardlake.streaming.sinks import for_each_batch, publish_batches

STATE_SUMMARY = Table(
    "state_summary",
    {
        "state": "string",
        "total_hospitals": "bigint",
        "with_emergency": "bigint",
        "avg_rating": "decimal(4,2)",
        "top_rated_count": "bigint",
    },
)


def start_pull_load(
    source_pages_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load each pull of saved pages exactly once, as a logged run. Pulls must land atomically and in order.

    Pulls that already have a run report are skipped, and an interrupted micro-batch resumes its own runs.
    """

    def load_new_pulls(batch_df: DataFrame, batch_id: int) -> None:
        new_pages_df = batch_df.join(
            warehouse.read(RUN_REPORTS), "pull_id", "left_anti"
        )
        if not new_pages_df.isEmpty():
            load_backlog(
                warehouse,
                Backlog.of_pages(new_pages_df),
                resume_as=f"pull_load.batch_{batch_id}",
            )

    return for_each_batch(
        source_pages_df, warehouse, "pull_load", load_new_pulls, interval
    )


def start_hospital_load(
    raw_hospitals_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert hospital records arriving in any order. A late or duplicate record never overwrites a newer one."""

    def upsert_batch(tx: Transaction, batch_df: DataFrame) -> None:
        load_hospitals(tx, batch_df, keep_newer=True)

    return publish_batches(
        raw_hospitals_df, warehouse, "hospital_load", upsert_batch, interval
    )


def start_metric_load(
    raw_metrics_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert metric records arriving in any order. No record is inserted twice, and assigned IDs never change."""

    def upsert_batch(tx: Transaction, batch_df: DataFrame) -> None:
        load_metrics(tx, batch_df, tx.read(HOSPITALS), keep_newer=True)

    return publish_batches(
        raw_metrics_df, warehouse, "metric_load", upsert_batch, interval
    )


def start_state_summary(
    raw_hospitals_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert hospital records like `start_hospital_load`, and publish the state summary in the same commit.

    A streaming aggregation cannot retract a hospital from its old state's totals when it moves. The summary
    is instead recomputed from three columns of the merged table.
    """

    def upsert_and_summarize(tx: Transaction, batch_df: DataFrame) -> None:
        load_hospitals(tx, batch_df, keep_newer=True)
        _refresh_state_summary(tx)

    with warehouse.transaction() as tx:
        if not tx.has(STATE_SUMMARY):
            _refresh_state_summary(tx)
    return publish_batches(
        raw_hospitals_df, warehouse, "state_summary", upsert_and_summarize, interval
    )


def _refresh_state_summary(tx: Transaction) -> None:
    tx.replace(STATE_SUMMARY, state_view(tx.read(HOSPITALS)))


def stream_etl_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load newly landed pulls and return the metric table with each hospital's name, rating and update time."""
    warehouse = Warehouse.over(spark, data_dir, STORED_TABLES, output)
    start_pull_load(
        stream_table(spark, data_dir, SOURCE_PAGES), warehouse
    ).awaitTermination()
    enriched_df = warehouse.read(VISIT_METRICS).join(
        warehouse.read(HOSPITALS), "facility_id", "left"
    )
    return enriched_df.selectExpr(
        *VISIT_METRICS.columns, "facility_name", "overall_rating", "updated_at"
    )


def hospital_stream_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly landed hospital records and return the hospital master table."""
    warehouse = Warehouse.over(spark, data_dir, [HOSPITALS], output)
    start_hospital_load(
        stream_table(spark, data_dir, RAW_HOSPITALS), warehouse
    ).awaitTermination()
    return warehouse.read(HOSPITALS)


def metric_stream_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly landed metric records and return the metric table with each row's origin.

    New metric IDs depend on arrival order, so `row_id` is the metric ID for a 'stored' row, and the ID of
    the source record that supplied the values for an 'inserted' row.
    """
    warehouse = Warehouse.over(spark, data_dir, [HOSPITALS, VISIT_METRICS], output)
    start_metric_load(
        stream_table(spark, data_dir, RAW_METRICS), warehouse
    ).awaitTermination()
    max_existing_id = (
        read_table(spark, data_dir, VISIT_METRICS).selectExpr("max(metric_id)").scalar()
    )
    return (
        warehouse.read(METRICS_WITH_LINEAGE)
        .withColumn("last_given_id", max_existing_id)
        .selectExpr(
            "IF(metric_id <= last_given_id, 'stored', 'inserted') AS origin",
            "IF(origin = 'stored', metric_id, source_record_id) AS row_id",
            *VISIT_METRICS.columns[1:],
        )
    )


def stream_state_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly landed hospital records and return the state summary published with them."""
    warehouse = Warehouse.over(spark, data_dir, [HOSPITALS], output)
    start_state_summary(
        stream_table(spark, data_dir, RAW_HOSPITALS), warehouse
    ).awaitTermination()
    return warehouse.read(STATE_SUMMARY)
