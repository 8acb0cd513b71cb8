"""The dashboard's four CSV exports.

The two large exports are sorted once and written in parallel, rather than fetched page by page.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from wardlake.functions.sql import comma_separated
from wardlake.operators.staging import resolve_output_dir
from wardlake.plans.reports.operations import DASHBOARD_RUN_TABLE, get_dashboard_runs
from wardlake.plans.service.hospitals import LIST_COLUMNS, LIST_ORDER
from wardlake.plans.service.metrics import EXPORT_COLUMNS, EXPORT_ORDER, export_rows
from wardlake.plans.views import SORT_NAME, hospital_view, state_view
from wardlake.schemas import ETL_LOG, HOSPITALS, VISIT_METRICS, column_titles
from wardlake.sources.csv_files import (
    read_csv,
    read_csv_lines,
    write_single_csv,
    write_sorted_csv,
)
from wardlake.sources.tables import read_table, read_tables

STATE_COLUMNS = [
    "state",
    "total_hospitals",
    "avg_rating",
    "with_emergency",
    "top_rated_count",
]


def write_hospitals(hospitals: DataFrame, path: str) -> None:
    """Write all hospitals to a directory of CSV files, sorted by name."""
    write_sorted_csv(
        hospital_view(hospitals).selectExpr("*", SORT_NAME),
        path,
        column_titles(LIST_COLUMNS),
        LIST_ORDER,
    )


def write_quality_metrics(
    metrics: DataFrame, hospitals: DataFrame, path: str, state: str | None = None
) -> None:
    """Write metrics joined to their hospitals to a directory of CSV files, sorted by name and measure.

    If `state` is given, only that state's metrics are written.
    """
    export_df = export_rows(metrics, hospitals, state, evenly=True)
    write_sorted_csv(export_df, path, column_titles(EXPORT_COLUMNS), EXPORT_ORDER)


def write_state_summary(hospitals: DataFrame, path: str) -> None:
    """Write the state summary to a single CSV file, sorted by descending hospital count."""
    header = {column: column for column in STATE_COLUMNS}
    write_single_csv(
        state_view(hospitals), path, header, [desc("total_hospitals"), "state"]
    )


def write_run_log(runs: DataFrame, path: str) -> None:
    """Write the runs shown on the dashboard to a single CSV file."""
    write_single_csv(
        get_dashboard_runs(runs),
        path,
        {column: column for column in DASHBOARD_RUN_TABLE.columns},
        ["row_no"],
    )


def _schema_ddl(columns: Sequence[str]) -> str:
    column_types = {**HOSPITALS.types, **VISIT_METRICS.types}
    return comma_separated(f"{column} {column_types[column]}" for column in columns)


def export_hospitals_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all hospitals as CSV sorted by name, then read back and return the records."""
    path = resolve_output_dir(spark, output)
    write_hospitals(read_table(spark, data_dir, HOSPITALS), path)
    return read_csv(spark, path, _schema_ddl(LIST_COLUMNS))


def export_quality_metrics_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Export metrics joined to their hospitals as sorted CSV, then read back and return the records."""
    path = resolve_output_dir(spark, output)
    write_quality_metrics(
        *read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS), path, state
    )
    return read_csv(spark, path, _schema_ddl(EXPORT_COLUMNS))


def export_state_summary_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the state summary as a single CSV file, and return the raw text of each record."""
    path = resolve_output_dir(spark, output)
    write_state_summary(read_table(spark, data_dir, HOSPITALS), path)
    return read_csv_lines(spark, path)


def export_run_log_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the dashboard's latest load runs as a single CSV file, then read back and return the records."""
    path = resolve_output_dir(spark, output)
    write_run_log(read_table(spark, data_dir, ETL_LOG), path)
    return read_csv(spark, path, DASHBOARD_RUN_TABLE.ddl).withColumn(
        "row_no", expr("CAST(row_no AS INT)")
    )
