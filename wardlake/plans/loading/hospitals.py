"""Upserts of hospital records into the hospital master."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.latest import latest_per_key
from wardlake.operators.staging import stage
from wardlake.plans.loading.screening import (
    IS_ACCEPTED,
    RECORD_ORDER,
    LoadCounts,
    count_validated_records,
    quarantine,
    validate_hospitals,
)
from wardlake.schemas import HOSPITALS, RAW_HOSPITALS, Table
from wardlake.sources.tables import read_table
from wardlake.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Loaded rows track their source record so that streaming loads can tell late-arriving records from newer ones.
HOSPITALS_WITH_LINEAGE = HOSPITALS.extended(source_record_id="bigint")

# The action taken for each incoming facility in the most recent changed-only merge.
MERGE_ACTIONS = Table(
    "hospital_merge_actions", {"facility_id": "string", "action": "string"}
)

_VALUE_COLUMNS = [column for column in HOSPITALS.columns if column != "updated_at"]

# The values compared between an incoming record and its stored row to detect a change.
_CHANGE_DETECTION_STRUCT = (
    "struct(lower(facility_name) AS name, overall_rating, emergency_services)"
)


def merge_hospitals(
    tx: Transaction, accepted_df: DataFrame, keep_newer: bool = False
) -> None:
    """Upsert the latest record for each facility.

    With `keep_newer`, rows written from newer records are preserved, so records may arrive out of order.
    Stored and incoming rows are unioned and deduplicated in one aggregation, which avoids a join.
    """
    part = tx.part_holding(HOSPITALS_WITH_LINEAGE, accepted_df.select("facility_id"))
    compare_by_recency = "source_record_id IS NOT NULL" if keep_newer else "false"
    stored_df = part.rows.selectExpr(
        "*", f"{compare_by_recency} AS competes", "CAST(NULL AS BIGINT) AS log_id"
    )
    incoming_df = accepted_df.selectExpr(
        *_VALUE_COLUMNS,
        "pulled_at AS updated_at",
        "record_id AS source_record_id",
        "true AS competes",
        "log_id",
    )
    order_by = ["competes", "log_id", "updated_at", "source_record_id"]
    tx.replace(
        HOSPITALS_WITH_LINEAGE,
        latest_per_key(stored_df.unionByName(incoming_df), ["facility_id"], order_by),
        part,
    )


def load_hospitals(
    tx: Transaction, raw_df: DataFrame, keep_newer: bool = False
) -> LoadCounts:
    """Clean raw hospital records, quarantine the rejected ones and merge the rest."""
    validated_df = validate_hospitals(raw_df)
    quarantine(tx, validated_df)
    merge_hospitals(tx, validated_df.filter(IS_ACCEPTED), keep_newer)
    return count_validated_records(validated_df, "hospitals")


def load_changed_hospitals(tx: Transaction, raw_df: DataFrame) -> dict[str, int]:
    """Load like `load_hospitals`, but skip rows whose name, rating and emergency services flag are unchanged.

    `updated_at` then reflects when a hospital last changed rather than when it was last seen. Returns how
    many facilities were 'inserted', 'updated', 'unchanged', or 'absent' from the incoming records.
    """
    validated_df = validate_hospitals(raw_df)
    quarantine(tx, validated_df)
    accepted_df = validated_df.filter(IS_ACCEPTED).selectExpr(
        *_VALUE_COLUMNS, *RECORD_ORDER
    )
    stored_df = tx.read(HOSPITALS).selectExpr(
        "facility_id", f"{_CHANGE_DETECTION_STRUCT} AS stored"
    )
    action_expr = f"""CASE WHEN stored IS NULL THEN 'inserted'
                      WHEN stored <=> {_CHANGE_DETECTION_STRUCT} THEN 'unchanged' ELSE 'updated' END AS action"""
    joined_df = latest_per_key(accepted_df, ["facility_id"], RECORD_ORDER).join(
        stored_df, "facility_id", "left"
    )
    actions_df = stage(joined_df.selectExpr(*accepted_df.columns, action_expr))

    merge_hospitals(tx, actions_df.filter("action <> 'unchanged'"))
    tx.replace(MERGE_ACTIONS, actions_df)
    count_exprs = (
        f"count_if(action = '{action}') AS {action}"
        for action in ("inserted", "updated", "unchanged")
    )
    counts = actions_df.selectExpr(*count_exprs).first().asDict()
    counts["absent"] = stored_df.count() - counts["updated"] - counts["unchanged"]
    log.info("hospitals: %s", counts)
    return counts


def hospital_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all raw hospital records and return the updated hospital master."""
    warehouse = Warehouse.over(spark, data_dir, [HOSPITALS], output)
    with warehouse.transaction() as tx:
        load_hospitals(tx, read_table(spark, data_dir, RAW_HOSPITALS))
    return warehouse.read(HOSPITALS)


def hospital_changed_only_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge only new or changed hospitals and return the hospital master with each row's merge action."""
    warehouse = Warehouse.over(spark, data_dir, [HOSPITALS], output)
    with warehouse.transaction() as tx:
        load_changed_hospitals(tx, read_table(spark, data_dir, RAW_HOSPITALS))
    merged_df = warehouse.read(HOSPITALS).join(
        warehouse.read(MERGE_ACTIONS), "facility_id", "left"
    )
    return merged_df.fillna({"action": "absent"})
