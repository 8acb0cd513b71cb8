"""Audit-logged load runs: hospitals first, then metrics, with each phase applied atomically.

A backlog may hold thousands of runs, so they are loaded as one batch. A run depends on earlier runs in only two
ways: later records overwrite earlier ones, and a metric requires its hospital to be stored already. Both
dependencies are encoded as columns. Every record has its run's `log_id`, and every hospital has the run that first
loaded it (`known_from`). One merge per table then gives the same result as loading the runs sequentially.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wardlake.functions.sql import exprs
from wardlake.functions.times import timestamp_literal, utc_now
from wardlake.operators.ranking import add_running_totals
from wardlake.operators.staging import stage
from wardlake.plans.loading.backlog import Backlog
from wardlake.plans.loading.hospitals import merge_hospitals
from wardlake.plans.loading.metrics import merge_metrics
from wardlake.plans.loading.run_log import MAX_ERROR_LENGTH, apply_run_events
from wardlake.plans.loading.screening import (
    IS_ACCEPTED,
    quarantine,
    validate_hospitals,
    validate_metrics,
)
from wardlake.schemas import (
    DATASETS,
    ETL_LOG,
    HOSPITALS,
    RAW_HOSPITALS,
    RAW_METRICS,
    RUN_EVENTS,
    SOURCE_PAGES,
    STORED_TABLES,
    VISIT_METRICS,
    Table,
)
from wardlake.sources.tables import read_table, read_tables
from wardlake.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# One row per completed run, with the table row counts after that run.
RUN_REPORTS = Table(
    "run_reports",
    {
        "log_id": "bigint",
        "pull_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "status": "string",
        "failed_phase": "string",
        "error_message": "string",
        "hospitals_loaded": "bigint",
        "metrics_loaded": "bigint",
        "hospital_rows": "bigint",
        "metric_rows": "bigint",
    },
)

_RUNS_PER_BUCKET = 100_000

# Records without a key are skipped even in strict mode: they never reach a table, so they cannot violate its constraints.
_IS_VIOLATION = "reject_reason <> 'no_key'"


def load_backlog(
    warehouse: Warehouse,
    backlog: Backlog,
    strict: bool = False,
    resume_as: str | None = None,
    between_phases: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Load all runs in a backlog and return their `RUN_REPORTS` rows.

    Commits three versions: the runs logged as RUNNING, then the hospitals, then the metrics together
    with the final run statuses. Start and end events are also appended to the `run_events` table.

    A failed phase applies no changes and ends its run, but later runs continue. Rejected records are
    quarantined; with `strict`, a constraint violation also fails the phase.

    `between_phases` is called after the hospitals are committed, and may raise to abort the load. Any
    exception marks the runs as FAILED and is re-raised. Retrying the same backlog with the same
    `resume_as` completes those runs instead of logging new ones.
    """
    with warehouse.transaction() as tx:
        base_snapshot = warehouse.latest()
        if resume_as:
            base_snapshot = warehouse.snapshot(
                tx.notes.setdefault(resume_as, base_snapshot.version)
            )
        runs = _assign_log_ids(backlog, base_snapshot)
        _log_run_events(tx, runs.selectExpr("log_id", "'RUNNING' AS status"))

    # Run statistics collected so far: DataFrames with a `log_id` and a subset of the `_build_run_outcomes` columns.
    run_stats = [runs]
    try:
        with warehouse.transaction() as tx:
            hospital_stats, new_hospitals = _run_hospital_phase(
                tx, base_snapshot, backlog, runs, strict
            )
        run_stats += [
            hospital_stats,
            new_hospitals.selectExpr("known_from AS log_id", "1 AS hospitals_added"),
        ]
        between_phases()

        with warehouse.transaction() as tx:
            existing_hospitals = base_snapshot.read(HOSPITALS).select("facility_id")
            known_facilities = new_hospitals.unionByName(
                existing_hospitals, allowMissingColumns=True
            )
            failed_runs = hospital_stats.filter("hospitals_error IS NOT NULL")
            metric_stats = _run_metric_phase(
                tx,
                backlog,
                runs.join(failed_runs, "log_id", "left_anti"),
                known_facilities,
                strict,
            )
            outcomes = stage(_build_run_outcomes(*run_stats, *metric_stats))
            tx.append(RUN_REPORTS, _with_table_sizes(outcomes, base_snapshot))
            _log_run_events(tx, outcomes)
            tx.notes.pop(resume_as, None)
    except Exception as error:
        _close_as_failed(warehouse, _build_run_outcomes(*run_stats), error)
        raise
    return tx.last_written(RUN_REPORTS)


def _assign_log_ids(backlog: Backlog, base_snapshot: Snapshot) -> DataFrame:
    last_log_id = (
        base_snapshot.read(ETL_LOG).selectExpr("coalesce(max(log_id), 0)").scalar()
    )
    return stage(
        backlog.numbered_runs()
        .withColumn("log_id", col("place") + last_log_id)
        .drop("place")
    )


def _run_hospital_phase(
    tx: Transaction,
    base_snapshot: Snapshot,
    backlog: Backlog,
    runs: DataFrame,
    strict: bool,
) -> tuple[DataFrame, DataFrame]:
    """Merge the hospitals of all runs. Return per-run statistics and the run that first loaded each new hospital."""
    validated = validate_hospitals(
        backlog.records_of(runs.filter("hospitals_error IS NULL"), backlog.hospitals)
    )
    quarantine(tx, validated)
    accepted, phase_stats = _validate_phase(
        validated, "hospitals", _IS_VIOLATION if strict else None
    )
    merge_hospitals(tx, accepted)
    first_runs = accepted.groupBy("facility_id").agg(expr("min(log_id) AS known_from"))
    return phase_stats, stage(
        first_runs.join(base_snapshot.read(HOSPITALS), "facility_id", "left_anti")
    )


def _run_metric_phase(
    tx: Transaction,
    backlog: Backlog,
    runs: DataFrame,
    known_facilities: DataFrame,
    strict: bool,
) -> tuple[DataFrame, DataFrame]:
    """Merge the metrics of all runs. Return per-run statistics and the run that inserted each new row."""
    downloaded_runs = runs.filter("hospitals_error IS NULL AND metrics_error IS NULL")
    validated = validate_metrics(
        backlog.records_of(downloaded_runs, backlog.metrics), known_facilities
    )
    quarantine(tx, validated)
    accepted, phase_stats = _validate_phase(
        validated, "metrics", f"{_IS_VIOLATION} AND facility_known" if strict else None
    )
    return phase_stats, merge_metrics(tx, accepted).selectExpr(
        "log_id", "1 AS metrics_added"
    )


def _validate_phase(
    validated: DataFrame, phase: str, is_violation: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted records of runs with no violations, and each run's loaded count and error for the phase."""
    accepted = validated.filter(IS_ACCEPTED)
    by_run = validated.groupBy("log_id")
    if is_violation is None:
        null_error_expr = f"CAST(NULL AS STRING) AS {phase}_error"
        return accepted, by_run.agg(
            *exprs(null_error_expr, f"count_if({IS_ACCEPTED}) AS {phase}_loaded")
        )

    first_violation_id = f"min(record_id) FILTER (WHERE {is_violation})"
    error_expr = f"concat('{phase}: ', count_if({is_violation}), ' record(s) break a constraint, the first is ', {first_violation_id})"
    loaded_expr = f"IF({first_violation_id} IS NULL, count_if({IS_ACCEPTED}), 0)"
    phase_stats = stage(
        by_run.agg(
            *exprs(f"{error_expr} AS {phase}_error", f"{loaded_expr} AS {phase}_loaded")
        )
    )
    return (
        accepted.join(
            phase_stats.filter(f"{phase}_error IS NOT NULL"), "log_id", "left_anti"
        ),
        phase_stats,
    )


def _build_run_outcomes(runs: DataFrame, *run_stats: DataFrame) -> DataFrame:
    """Return one row per run with its status, first error, and per-table counts of records loaded and rows added."""
    count_columns = [
        f"{dataset}_{suffix}" for dataset in DATASETS for suffix in ("loaded", "added")
    ]
    combined = runs.selectExpr("*", *(f"0L AS {column}" for column in count_columns))
    for stats in run_stats:
        combined = combined.unionByName(stats, allowMissingColumns=True)
    metadata_exprs = (
        f"max({column}) AS {column}"
        for column in ("pull_id", "pulled_at", "hospitals_error", "metrics_error")
    )
    per_run = combined.groupBy("log_id").agg(
        *exprs(
            *metadata_exprs, *(f"sum({column}) AS {column}" for column in count_columns)
        )
    )
    return per_run.selectExpr(
        "*",
        "coalesce(hospitals_error, metrics_error) AS error_message",
        "IF(error_message IS NULL, 'SUCCESS', 'FAILED') AS status",
        """CASE WHEN hospitals_error IS NOT NULL THEN 'hospitals'
                WHEN metrics_error IS NOT NULL THEN 'metrics' END AS failed_phase""",
    )


def _with_table_sizes(outcomes: DataFrame, base_snapshot: Snapshot) -> DataFrame:
    increment_columns = {
        "hospital_rows": "hospitals_added",
        "metric_rows": "metrics_added",
    }
    row_counts = {
        column: col(column) + base_snapshot.read(table).selectExpr("count(*)").scalar()
        for column, table in (
            ("hospital_rows", HOSPITALS),
            ("metric_rows", VISIT_METRICS),
        )
    }
    return add_running_totals(
        outcomes, "log_id", f"log_id DIV {_RUNS_PER_BUCKET}", increment_columns
    ).withColumns(row_counts)


def _close_as_failed(
    warehouse: Warehouse, outcomes: DataFrame, error: Exception
) -> None:
    message = f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]
    log.error("load stopped: %s", message)
    with warehouse.transaction() as tx:
        _log_run_events(
            tx,
            outcomes.withColumns(
                {"status": lit("FAILED"), "error_message": lit(message)}
            ),
        )


def _log_run_events(tx: Transaction, runs: DataFrame) -> None:
    """Emit an event with each run's current status, and apply it to the audit log.

    Start events have no counts. A count that overflows the log's 32-bit column is logged as null but kept in the run report.
    """
    timestamped = runs.selectExpr(
        "*",
        f"{timestamp_literal(utc_now())} AS event_at",
        "xxhash64(log_id, event_at) AS event_id",
    )
    value_exprs = dict.fromkeys(RUN_EVENTS.columns, "NULL") | {
        name: name for name in timestamped.columns
    }
    cast_exprs = (
        f"try_cast({value_exprs[name]} AS {data_type}) AS {name}"
        for name, data_type in RUN_EVENTS.types.items()
    )
    events = timestamped.selectExpr(*cast_exprs)
    tx.append(RUN_EVENTS, events)
    apply_run_events(tx, events)


def etl_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load every pull of saved pages into the stored tables. Return one row per run with the resulting row counts."""
    warehouse = Warehouse.over(spark, data_dir, STORED_TABLES, output)
    reports = load_backlog(
        warehouse, Backlog.of_pages(read_table(spark, data_dir, SOURCE_PAGES))
    )
    return reports.selectExpr(
        "pull_id",
        "log_id",
        "status",
        "hospitals_loaded",
        "metrics_loaded",
        "hospital_rows",
        "metric_rows",
    )


def etl_run_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every pull of raw records, failing a phase on any constraint violation. Return one row per run."""
    warehouse = Warehouse.over(spark, data_dir, [HOSPITALS, VISIT_METRICS], output)
    backlog = Backlog.of_pulls(
        *read_tables(spark, data_dir, RAW_HOSPITALS, RAW_METRICS)
    )
    return load_backlog(warehouse, backlog, strict=True).selectExpr(
        "pulled_at",
        "status",
        "failed_phase",
        "hospitals_loaded",
        "metrics_loaded",
        "hospital_rows",
        "metric_rows",
    )
