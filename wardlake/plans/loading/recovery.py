"""Point-in-time restore of the warehouse, and drills that verify loads can be recovered."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import comma_separated, literal
from wardlake.functions.times import timestamp_literal
from wardlake.operators.sizing import shuffle_hash_join, estimate_partition_count
from wardlake.operators.staging import resolve_output_dir
from wardlake.plans.loading.backlog import Backlog
from wardlake.plans.loading.hospitals import HOSPITALS_WITH_LINEAGE, merge_hospitals
from wardlake.plans.loading.metrics import METRICS_WITH_LINEAGE, merge_metrics
from wardlake.plans.loading.runs import load_backlog
from wardlake.plans.loading.screening import (
    IS_ACCEPTED,
    quarantine,
    validate_hospitals,
    validate_metrics,
)
from wardlake.schemas import (
    ETL_LOG,
    HOSPITALS,
    RAW_HOSPITALS,
    RAW_METRICS,
    VISIT_METRICS,
    Table,
)
from wardlake.sources.tables import read_tables
from wardlake.sources.warehouse import Snapshot, Warehouse


class LoadStopped(Exception):
    """Raised to deliberately interrupt a load before it commits a phase."""


def load_with_restore_points(
    warehouse: Warehouse,
    raw_hospitals_df: DataFrame,
    raw_metrics_df: DataFrame,
    restore_points: Sequence[datetime],
) -> None:
    """Load a backlog of raw records in batches so that the state at each restore point is recoverable.

    Incremental loads already create one version per pull. A backlog is split only at the restore points,
    and each version takes effect at the time of its last pull. Metrics are always validated against the
    hospitals stored before the backlog, so the batch boundaries do not affect the result.
    """
    hospitals_df = validate_hospitals(raw_hospitals_df)
    metrics_df = validate_metrics(raw_metrics_df, warehouse.read(HOSPITALS))
    combined_df = hospitals_df.unionByName(metrics_df, allowMissingColumns=True)
    cutoff_filters = [
        "false",
        *(f"pulled_at <= {timestamp_literal(ts)}" for ts in sorted(restore_points)),
        "true",
    ]
    for previous_filter, current_filter in pairwise(cutoff_filters):
        batch_filter = f"{current_filter} AND NOT {previous_filter}"
        if (
            last_pulled_at := combined_df.filter(batch_filter)
            .selectExpr("max(pulled_at)")
            .first()[0]
        ):
            with warehouse.transaction(effective_at=last_pulled_at) as tx:
                quarantine(tx, combined_df.filter(batch_filter))
                merge_hospitals(
                    tx, hospitals_df.filter(f"{batch_filter} AND {IS_ACCEPTED}")
                )
                merge_metrics(
                    tx, metrics_df.filter(f"{batch_filter} AND {IS_ACCEPTED}")
                )


def restore(source: Warehouse, as_of: datetime, target: Warehouse) -> None:
    """Copy the stored tables as of the given timestamp into another warehouse. The source is not modified."""
    snapshot = source.as_of(as_of)
    if not snapshot.paths:
        raise LookupError(f"{source.root} has no version as of {as_of}")
    with target.transaction() as tx:
        for table in (HOSPITALS_WITH_LINEAGE, METRICS_WITH_LINEAGE, ETL_LOG):
            if snapshot.has(table):
                tx.copy(table, snapshot)


def compare_restored(current: Snapshot, restored: Snapshot, table: Table) -> DataFrame:
    """Count the current rows that are missing, reverted or unchanged in the restored table."""
    join_key = table.columns[0]
    row_struct = f"struct({comma_separated(table.columns)})"
    current_df = current.read(table).selectExpr(join_key, f"{row_struct} AS now")
    restored_df = restored.read(table).selectExpr(join_key, f"{row_struct} AS earlier")
    return shuffle_hash_join(
        current_df,
        restored_df,
        [join_key],
        "full",
        estimate_partition_count(current_df, restored_df),
    ).selectExpr(
        f"{literal(table.name)} AS table_name",
        "count(now) AS current_rows",
        "count(earlier) AS restored_rows",
        "count_if(earlier IS NULL) AS absent_rows",
        "count_if(now <> earlier) AS reverted_rows",
        "count_if(now = earlier) AS intact_rows",
    )


def restore_verification(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    moment: datetime = datetime(2026, 7, 1, 18),
) -> DataFrame:
    """Run the restore drill: load all raw records, restore a copy as of `moment`, and compare the two.

    The loaded tables are written to ``<output>/current`` and the copy to ``<output>/restored``.
    """
    output_dir = resolve_output_dir(spark, output)
    tables = [HOSPITALS, VISIT_METRICS]
    current = Warehouse.over(spark, data_dir, tables, f"{output_dir}/current")
    load_with_restore_points(
        current, *read_tables(spark, data_dir, RAW_HOSPITALS, RAW_METRICS), [moment]
    )
    restored = Warehouse(spark, f"{output_dir}/restored")
    restore(current, moment, restored)
    return reduce(
        DataFrame.union,
        (
            compare_restored(current.latest(), restored.latest(), table)
            for table in tables
        ),
    )


def etl_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the restart drill: interrupt a load, restart it, then resubmit it. Returns one row per attempt.

    The first attempt is interrupted right after it commits the hospital phase. Each attempt reopens the
    warehouse, so it sees only persisted state. Row counts and control totals show that the restart produces
    the same tables as an uninterrupted load, and that resubmitting duplicates only the undated records.
    """
    root = Warehouse.over(spark, data_dir, [HOSPITALS, VISIT_METRICS], output).root
    backlog = Backlog.of_one_run(
        *read_tables(spark, data_dir, RAW_HOSPITALS, RAW_METRICS)
    )

    with suppress(LoadStopped):
        load_backlog(
            Warehouse(spark, root), backlog, between_phases=_simulate_interruption
        )
    summaries = [_summarize_attempt(1, Warehouse(spark, root).latest())]
    for attempt in (2, 3):
        warehouse = Warehouse(spark, root)
        load_backlog(warehouse, backlog)
        summaries.append(_summarize_attempt(attempt, warehouse.latest()))
    return reduce(DataFrame.union, summaries)


def _simulate_interruption() -> None:
    raise LoadStopped("the restart drill stops the load before its metric phase")


def _summarize_attempt(attempt: int, snapshot: Snapshot) -> DataFrame:
    """Return the latest audit log entry with the row counts and control totals of the committed tables."""
    last_run_df = snapshot.read(ETL_LOG).selectExpr(
        "max_by(status, log_id) AS status",
        "CAST(max_by(hospitals_loaded, log_id) AS BIGINT) AS hospitals_loaded",
        "CAST(max_by(metrics_loaded, log_id) AS BIGINT) AS metrics_loaded",
    )
    totals = {
        name: snapshot.read(table)
        .selectExpr(f"struct(count(*) AS size, coalesce(sum({column}), 0) AS total)")
        .scalar()
        for name, table, column in (
            ("hospitals", HOSPITALS, "overall_rating"),
            ("metrics", VISIT_METRICS, "score"),
        )
    }
    return last_run_df.withColumns(totals).selectExpr(
        f"{attempt} AS attempt",
        *last_run_df.columns,
        "hospitals.size AS hospital_rows",
        "metrics.size AS metric_rows",
        "hospitals.total AS rating_sum",
        "CAST(metrics.total AS DECIMAL(28,2)) AS score_sum",
    )
