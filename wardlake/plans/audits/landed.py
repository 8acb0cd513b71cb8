"""Audits of raw landed records: load reconciliation, orphan detection and source field profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.sql import exprs, comma_separated, literal
from wardlake.functions.text import clean_text, strip
from wardlake.operators.staging import stage
from wardlake.plans.loading.cleaning import (
    FACILITY_ID_EXPR,
    clean_hospital_records,
    clean_metric_records,
)
from wardlake.plans.loading.metrics import MERGE_KEY
from wardlake.plans.loading.setup import flag_known_facilities
from wardlake.schemas import (
    HOSPITAL_FIELDS,
    HOSPITALS,
    METRIC_FIELDS,
    RAW_HOSPITALS,
    RAW_METRICS,
)
from wardlake.sources.tables import read_tables


def reconcile_records(
    raw_hospitals: DataFrame, raw_metrics: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Count raw records by dataset, pull and load outcome.

    A record's outcome is its reject reason, 'unknown_facility', 'superseded' (by a later record with the
    same key) or 'applied'.
    """
    hospital_records = clean_hospital_records(raw_hospitals).selectExpr(
        "'hospitals' AS dataset", "pulled_at", "facility_id", "reject_reason AS outcome"
    )
    outcome = """coalesce(reject_reason, CASE WHEN NOT facility_known THEN 'unknown_facility'
                                             WHEN period_end IS NULL THEN 'applied' END) AS outcome"""
    metric_records = flag_known_facilities(
        clean_metric_records(raw_metrics), hospitals
    ).selectExpr("'metrics' AS dataset", "pulled_at", *MERGE_KEY, outcome)
    records = stage(
        metric_records.unionByName(hospital_records, allowMissingColumns=True)
    )

    # Records with no outcome yet are subject to deduplication. To avoid ranking them, count them all as
    # superseded, then reclassify one per key as applied in that key's latest pull.
    counts = records.selectExpr(
        "dataset",
        "pulled_at",
        "coalesce(outcome, 'superseded') AS outcome",
        "1 AS records",
    )
    latest = (
        records.filter("outcome IS NULL")
        .groupBy("dataset", *MERGE_KEY)
        .agg(expr("max(pulled_at) AS pulled_at"))
    )
    adjustments = latest.selectExpr(
        "dataset", "pulled_at", "stack(2, 'applied', 1, 'superseded', -1)"
    )
    totals = (
        counts.union(adjustments)
        .groupBy("dataset", "pulled_at", "outcome")
        .agg(expr("sum(records) AS records"))
    )
    return totals.filter("records > 0")


def find_orphans(
    raw_metrics: DataFrame, raw_hospitals: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Find unknown facilities referenced by raw metrics, and flag those present in the raw hospital feed."""
    facility_id_expr = f"{FACILITY_ID_EXPR} AS facility_id"
    referenced_facilities = raw_metrics.groupBy(expr(facility_id_expr)).agg(
        *exprs(
            "count(*) AS records",
            "min(pulled_at) AS first_pulled_at",
            "max(pulled_at) AS last_pulled_at",
        )
    )
    orphans = referenced_facilities.filter("facility_id IS NOT NULL").join(
        hospitals, "facility_id", "left_anti"
    )
    feed_facilities = raw_hospitals.selectExpr(
        facility_id_expr, "true AS in_hospital_feed"
    ).distinct()
    return orphans.join(feed_facilities, "facility_id", "left").fillna(
        {"in_hospital_feed": False}
    )


def profile_fields(raw: DataFrame, dataset: str, fields: Sequence[str]) -> DataFrame:
    """Count missing, placeholder and populated values per pull and field, with the maximum populated length.

    All fields are aggregated in a single pass, and only the totals are unpivoted into rows.
    """
    stripped = raw.selectExpr(
        "pulled_at", *(f"{strip(field)} AS {field}" for field in fields)
    )
    lengths = stripped.selectExpr(
        "*", *(f"length({clean_text(field)}) AS {field}_length" for field in fields)
    )
    profiles = comma_separated(
        f"""struct({literal(field)} AS field, count(*) AS records, count(*) - count({field}) AS missing,
                   count({field}) - count({field}_length) AS placeholders,
                   count({field}_length) AS filled, max({field}_length) AS max_length)"""
        for field in fields
    )
    per_pull = lengths.groupBy("pulled_at").agg(expr(f"array({profiles}) AS profiles"))
    return per_pull.selectExpr(
        f"{literal(dataset)} AS dataset", "pulled_at", "inline(profiles)"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw record counts by load outcome: rejected, unknown facility, superseded or applied."""
    return reconcile_records(
        *read_tables(spark, data_dir, RAW_HOSPITALS, RAW_METRICS, HOSPITALS)
    )


def orphan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown facility ids whose raw metric records would be excluded from a load."""
    return find_orphans(
        *read_tables(spark, data_dir, RAW_METRICS, RAW_HOSPITALS, HOSPITALS)
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each source field per pull to reveal renamed, empty or oversized fields."""
    raw_hospitals, raw_metrics = read_tables(
        spark, data_dir, RAW_HOSPITALS, RAW_METRICS
    )
    hospital_profile = profile_fields(raw_hospitals, "hospitals", HOSPITAL_FIELDS)
    return hospital_profile.union(profile_fields(raw_metrics, "metrics", METRIC_FIELDS))
