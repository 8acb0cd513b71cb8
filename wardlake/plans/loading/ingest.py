"""Ingestion of saved source pages into the landing zone."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.staging import resolve_output_dir
from wardlake.schemas import SOURCE_FIELDS, SOURCE_PAGES, Table
from wardlake.sources.pages import audit_downloads, read_downloads
from wardlake.sources.tables import read_table

log = logging.getLogger(__name__)

LANDED_RECORDS = Table(
    "records",
    {"pull_id": "bigint", "dataset": "string", "record_no": "bigint"}
    | dict.fromkeys(SOURCE_FIELDS, "string"),
)


def land_records(source_pages_df: DataFrame, landing_dir: str) -> DataFrame:
    """Write the records of all complete downloads to `landing_dir` and return the written records.

    Output is partitioned by dataset as ``records/feed=<dataset>``. Downloads with a missing page are
    skipped entirely; they are listed in ``failed_downloads`` and their count is logged.
    """
    spark = source_pages_df.sparkSession
    downloads = read_downloads(source_pages_df)
    downloads.records().selectExpr("*", "dataset AS feed").write.partitionBy(
        "feed"
    ).parquet(f"{landing_dir}/records")

    failed_df = downloads.outcomes().filter("outcome = 'failed'")
    failed_df.write.parquet(f"{landing_dir}/failed_downloads")
    if (
        failed_count := spark.read.schema(failed_df.schema)
        .parquet(f"{landing_dir}/failed_downloads")
        .count()
    ):
        log.warning(
            "%d downloads failed; see %s/failed_downloads", failed_count, landing_dir
        )
    return spark.read.schema(LANDED_RECORDS.ddl).parquet(
        f"{landing_dir}/records", recursiveFileLookup=True
    )


def source_page_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the saved pages and return their raw records, numbered in fetch order within each download."""
    return land_records(
        read_table(spark, data_dir, SOURCE_PAGES), resolve_output_dir(spark, output)
    )


def source_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's retries, bad responses, progress and outcome (complete, drifted or failed)."""
    return audit_downloads(read_table(spark, data_dir, SOURCE_PAGES))
