"""Validate source records and quarantine the rejected ones.

Validated records are cleaned once and staged. Each has the target table's columns and a `reject_reason`, which is
null for accepted records. Rejected records also keep their raw fields so that they can be fixed and resubmitted.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wardlake.functions.sql import comma_separated, literal
from wardlake.operators.joins import join_lookup, filter_to_batch_range
from wardlake.operators.sizing import estimate_partition_count
from wardlake.operators.staging import is_broadcastable, stage
from wardlake.plans.loading.cleaning import (
    FACILITY_ID_EXPR,
    clean_hospital_records,
    clean_metric_records,
)
from wardlake.schemas import (
    HOSPITAL_FIELDS,
    HOSPITALS,
    METRIC_FIELDS,
    RAW_HOSPITALS,
    RAW_METRICS,
    Layout,
    Table,
)
from wardlake.sources.tables import read_tables
from wardlake.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# The order in which records are applied. `log_id` identifies the run that ingested a record, and is null outside a run.
RECORD_ORDER = ["log_id", "pulled_at", "record_id"]

IS_ACCEPTED = "reject_reason IS NULL"

QUARANTINE = Table(
    "quarantine",
    {
        "dataset": "string",
        "log_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "record_id": "bigint",
        "reject_reason": "string",
        "raw_record": "string",
    },
    Layout(partition="trunc(CAST(pulled_at AS DATE), 'MONTH')"),
)
QUARANTINE_KEY = ["dataset", *RECORD_ORDER]

# Maximum number of facility IDs (up to ten characters each) that is safe to broadcast.
_MOST_DOUBTFUL = 1_000_000


@dataclass(frozen=True)
class LoadCounts:
    """Counts of records submitted to the merge (including duplicate keys) and records quarantined."""

    submitted: int
    quarantined: int


def validate_hospitals(raw: DataFrame) -> DataFrame:
    """Clean, validate and stage hospital records."""
    return _stage_validated_records(
        clean_hospital_records(_with_original_fields(raw, HOSPITAL_FIELDS)), "hospitals"
    )


def validate_metrics(raw: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Clean, validate and stage metric records, rejecting those with no match in `hospitals` as 'unknown_facility'.

    `facility_known` is set even for records rejected for another reason. An optional `known_from` column
    in `hospitals` gives the first run in which a hospital exists; null means it exists in all runs.
    """
    known_from_expr = (
        "known_from"
        if "known_from" in hospitals.columns
        else "CAST(NULL AS BIGINT) AS known_from"
    )
    known = hospitals.selectExpr("facility_id AS known_id", known_from_expr)
    flagged = _look_up_facilities(_ensure_log_id(raw), known).selectExpr(
        "* EXCEPT (known_id, known_from)",
        "known_id IS NOT NULL AND (known_from IS NULL OR known_from <= log_id) AS facility_known",
    )
    reject_reason = expr(
        "coalesce(reject_reason, CASE WHEN NOT facility_known THEN 'unknown_facility' END)"
    )
    cleaned = clean_metric_records(_with_original_fields(flagged, METRIC_FIELDS))
    return _stage_validated_records(
        cleaned.withColumn("reject_reason", reject_reason), "metrics"
    )


def quarantine(tx: Transaction, validated: DataFrame) -> None:
    """Append rejected records to the quarantine table, deduplicating redelivered records."""
    rejected = validated.filter(f"NOT {IS_ACCEPTED}").selectExpr(*QUARANTINE.columns)
    if tx.has(QUARANTINE):
        existing = filter_to_batch_range(
            tx.part_holding(QUARANTINE, rejected).rows,
            rejected,
            log_id="log_id",
            record_id="record_id",
        )
        rejected = join_lookup(
            rejected, existing.selectExpr(*QUARANTINE_KEY), QUARANTINE_KEY, "left_anti"
        )
    tx.append(QUARANTINE, rejected.distinct())


def count_validated_records(validated: DataFrame, dataset: str) -> LoadCounts:
    """Log and return the counts of submitted and quarantined records."""
    counts = LoadCounts(
        *validated.selectExpr(
            f"count_if({IS_ACCEPTED})", "count(reject_reason)"
        ).first()
    )
    log.info(
        "%s: %d records submitted, %d quarantined",
        dataset,
        counts.submitted,
        counts.quarantined,
    )
    return counts


def _look_up_facilities(records: DataFrame, known: DataFrame) -> DataFrame:
    """Add the `known_id` and `known_from` of each record's facility. Both are null for unknown facilities.

    Typically, almost all facilities exist before the load. For large inputs, the remaining unknown or new facilities
    are therefore found by joining on the IDs alone, then broadcast to avoid shuffling the records.
    """
    if estimate_partition_count(records) and not is_broadcastable(known):
        referenced_ids = records.selectExpr(
            f"{FACILITY_ID_EXPR} AS doubtful_id"
        ).distinct()
        id_lookup = referenced_ids.join(known, expr("doubtful_id = known_id"), "left")
        unknown_or_new = stage(
            id_lookup.filter("known_id IS NULL OR known_from IS NOT NULL")
        )
        if unknown_or_new.count() <= _MOST_DOUBTFUL:
            joined = records.join(
                broadcast(unknown_or_new),
                expr(f"{FACILITY_ID_EXPR} = doubtful_id"),
                "left",
            )
            known_id = expr(f"IF(doubtful_id IS NULL, {FACILITY_ID_EXPR}, known_id)")
            return joined.withColumn("known_id", known_id).drop("doubtful_id")
    # Join the raw records before cleaning so that each field is shuffled only once.
    return records.join(known, expr(f"{FACILITY_ID_EXPR} = known_id"), "left")


def _ensure_log_id(raw: DataFrame) -> DataFrame:
    return (
        raw
        if "log_id" in raw.columns
        else raw.selectExpr("CAST(NULL AS BIGINT) AS log_id", "*")
    )


def _with_original_fields(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    return _ensure_log_id(raw).selectExpr(
        "*", f"struct({comma_separated(fields)}) AS original"
    )


def _stage_validated_records(cleaned: DataFrame, dataset: str) -> DataFrame:
    raw_record_expr = (
        f"CASE WHEN NOT {IS_ACCEPTED} THEN to_json(original) END AS raw_record"
    )
    return stage(
        cleaned.selectExpr(
            f"{literal(dataset)} AS dataset", "* EXCEPT (original)", raw_record_expr
        )
    )


def quarantined_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the raw records that a load would quarantine, with their reject reasons and original fields."""
    tables = read_tables(spark, data_dir, RAW_HOSPITALS, RAW_METRICS, HOSPITALS)
    raw_hospitals, raw_metrics, hospitals = tables
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as tx:
        quarantine(tx, validate_hospitals(raw_hospitals))
        quarantine(tx, validate_metrics(raw_metrics, hospitals))
    return warehouse.read(QUARANTINE).drop("log_id")
