"""Publish the four views queried by BI tools.

View definitions are committed alongside the tables, so they need no server and persist across sessions. Any
session with the warehouse path can query them through `Warehouse.sql` and sees all loads completed by query time.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import comma_separated, literal
from wardlake.plans.loading.hospitals import load_hospitals
from wardlake.plans.loading.metrics import load_metrics
from wardlake.plans.loading.run_log import apply_run_events
from wardlake.plans.views import RUN_DERIVED_COLUMNS, STATE_AGGREGATES
from wardlake.schemas import (
    ETL_LOG,
    HOSPITALS,
    RAW_HOSPITALS,
    RAW_METRICS,
    RUN_EVENTS,
    STORED_TABLES,
    VISIT_METRICS,
    Table,
)
from wardlake.sources.tables import read_table
from wardlake.sources.warehouse import Transaction, Warehouse


def _build_view_sql(table: Table, **layout_keys: str) -> str:
    """Build a SELECT over the table that replaces the given columns with their normalized layout keys."""
    columns = comma_separated(
        f"{layout_keys[column]} AS {column}" if column in layout_keys else column
        for column in table.columns
    )
    return f"SELECT {columns} FROM {table.name}"


VIEWS = {
    "hospital_overview": _build_view_sql(HOSPITALS, state="state_key"),
    "state_summary": f"SELECT state, {comma_separated(STATE_AGGREGATES)} FROM hospital_overview WHERE state IS NOT NULL GROUP BY 1",
    "metrics_quality": (
        f"SELECT * FROM ({_build_view_sql(VISIT_METRICS, measure_id='measure_key')}) JOIN hospital_overview USING (facility_id)"
    ),
    "etl_operations": f"SELECT *, {comma_separated(RUN_DERIVED_COLUMNS)} FROM {ETL_LOG.name}",
}

# The column summed for each view's control total, used to reconcile reports with the published data.
CONTROL_COLUMNS = {
    "hospital_overview": "overall_rating",
    "state_summary": "with_emergency",
    "metrics_quality": "score",
    "etl_operations": "duration_sec",
}


def publish_views(tx: Transaction) -> None:
    """Create or replace the four views over the warehouse's three stored tables."""
    tx.views.update(VIEWS)


def compute_view_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count and control total of each published view from the current table snapshots."""
    queries = (
        f"""SELECT {literal(view)} AS view_name, count(*) AS row_count,
                   CAST(coalesce(sum({column}), 0) AS DECIMAL(28,2)) AS control_total FROM {view}"""
        for view, column in CONTROL_COLUMNS.items()
    )
    return warehouse.sql(" UNION ALL ".join(queries))


def _ensure_views(warehouse: Warehouse) -> Warehouse:
    with warehouse.transaction() as tx:
        publish_views(tx)
    return warehouse


def bi_views_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the four report views and return a row count and a control total for each."""
    return compute_view_control_totals(
        _ensure_views(Warehouse.over(spark, data_dir, STORED_TABLES, output))
    )


def bi_views_after_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the report views' control totals, read from a separate session before and after a load."""
    warehouse = _ensure_views(Warehouse.over(spark, data_dir, STORED_TABLES, output))
    reader = Warehouse(spark.newSession(), warehouse.root)
    totals_before = compute_view_control_totals(reader).selectExpr(
        "'before' AS stage", "*"
    )
    with warehouse.transaction() as tx:
        apply_run_events(tx, read_table(spark, data_dir, RUN_EVENTS))
        load_hospitals(tx, read_table(spark, data_dir, RAW_HOSPITALS))
        load_metrics(tx, read_table(spark, data_dir, RAW_METRICS), tx.read(HOSPITALS))
    return totals_before.union(
        compute_view_control_totals(reader).selectExpr("'after' AS stage", "*")
    )
