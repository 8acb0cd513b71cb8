"""Create the stored tables with constraint checks, and compact them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.sql import comma_separated, literal, is_in
from wardlake.operators.sizing import salted_join
from wardlake.schemas import (
    COMPARISON_LABELS,
    EMERGENCY_FLAGS,
    ETL_LOG,
    HOSPITALS,
    RATINGS,
    RUN_STATUSES,
    STORED_TABLES,
    VISIT_METRICS,
    Table,
)
from wardlake.sources.tables import read_tables
from wardlake.sources.warehouse import Snapshot, Transaction, Warehouse

# Violation predicates by table and constraint name. A predicate that evaluates to null is not a violation.
CONSTRAINTS = {
    HOSPITALS.name: {
        "bad_rating": f"NOT {is_in('overall_rating', RATINGS)}",
        "bad_emergency": f"NOT {is_in('emergency_services', EMERGENCY_FLAGS)}",
    },
    VISIT_METRICS.name: {
        "unknown_facility": "NOT facility_known",
        "bad_comparison": f"NOT {is_in('compared_to_national', COMPARISON_LABELS)}",
    },
    ETL_LOG.name: {"bad_status": f"NOT {is_in('status', RUN_STATUSES)}"},
}

REJECTED_ROWS = Table(
    "refused_rows",
    {"table_name": "string", "reasons": "array<string>", "row": "string"},
)


def flag_known_facilities(
    metrics: DataFrame, hospitals: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Add `facility_known`, true if the row's facility is in `hospitals`. Pass `row_id` to salt the join against skew."""
    known_facilities = hospitals.selectExpr("facility_id", "true AS facility_known")
    join_keys = ["facility_id"]
    flagged = (
        salted_join(metrics, known_facilities, join_keys, row_id, "left")
        if row_id
        else metrics.join(known_facilities, join_keys, "left")
    )
    return flagged.fillna({"facility_known": False})


def create_tables(
    tx: Transaction, hospitals: DataFrame, metrics: DataFrame, runs: DataFrame
) -> None:
    """Create any missing stored tables using the given DataFrames, leaving existing tables unchanged.

    Rows that violate a constraint are written to `REJECTED_ROWS` instead, as are the metrics of rejected hospitals.
    """
    rejected_dfs = []
    if not tx.has(HOSPITALS):
        rejected_dfs.append(_create_table(tx, HOSPITALS, hospitals))
    if not tx.has(VISIT_METRICS):
        rejected_dfs.append(
            _create_table(
                tx,
                VISIT_METRICS,
                flag_known_facilities(metrics, tx.read(HOSPITALS), "metric_id"),
            )
        )
    if not tx.has(ETL_LOG):
        rejected_dfs.append(_create_table(tx, ETL_LOG, runs))
    if rejected_dfs:
        tx.append(REJECTED_ROWS, reduce(DataFrame.union, rejected_dfs))


def compact_tables(tx: Transaction) -> None:
    """Rewrite every table with one directory per partition, compacting appends and applying its layout to external data."""
    for table in list(tx.tables.values()):
        tx.replace(table, tx.read(table))


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return the number of declared columns present, stored rows and rejected rows for each stored table."""
    table_stats = []
    for table in STORED_TABLES:
        table_df = snapshot.read(snapshot.tables[table.name])
        column_count = len(set(table_df.columns) & set(table.columns))
        table_stats.append(
            table_df.selectExpr(
                f"{literal(table.name)} AS table_name",
                f"{column_count} AS column_count",
                "count(*) AS stored_rows",
            )
        )
    rejected_counts = (
        snapshot.read(REJECTED_ROWS)
        .groupBy("table_name")
        .agg(expr("count(*) AS refused_rows"))
    )
    return (
        reduce(DataFrame.union, table_stats)
        .join(rejected_counts, "table_name", "left")
        .fillna({"refused_rows": 0})
    )


def _create_table(tx: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Write the rows that satisfy the table's constraints, and return the rest with the `REJECTED_ROWS` schema."""
    constraints = CONSTRAINTS[table.name]
    is_rejected = f"coalesce({' OR '.join(constraints.values())}, false)"
    tx.replace(table, df.filter(f"NOT {is_rejected}"))
    reasons = comma_separated(
        f"CASE WHEN {is_violation} THEN {literal(name)} END"
        for name, is_violation in constraints.items()
    )
    return df.filter(is_rejected).selectExpr(
        f"{literal(table.name)} AS table_name",
        f"array_compact(array({reasons})) AS reasons",
        f"to_json(struct({comma_separated(table.columns)})) AS row",
    )


def warehouse_setup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the three stored tables into a warehouse, enforcing their constraints. Return one summary row per table."""
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as tx:
        create_tables(tx, *read_tables(spark, data_dir, *STORED_TABLES))
    return describe_tables(warehouse.latest())
