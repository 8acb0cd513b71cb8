"""Audits of the stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.identifiers import is_facility_id, is_measure_id, is_state
from wardlake.functions.sql import exprs, comma_separated, literal
from wardlake.functions.text import strip
from wardlake.plans.loading.metrics import STORED_KEY_EXPRS
from wardlake.plans.loading.setup import CONSTRAINTS, flag_known_facilities
from wardlake.schemas import (
    ETL_LOG,
    HOSPITALS,
    REQUIRED_COLUMNS,
    STORED_TABLES,
    TEXT_WIDTHS,
    VISIT_METRICS,
    Table,
)
from wardlake.sources.tables import read_table, read_tables

# Hospital columns monitored for completeness, keyed by the output name of their null count.
COMPLETENESS_COLUMNS = {
    "null_city": "city",
    "null_rating": "overall_rating",
    "null_latitude": "latitude",
    "null_phone": "phone",
}


def count_nulls(
    hospitals: DataFrame, columns: Mapping[str, str] = COMPLETENESS_COLUMNS
) -> DataFrame:
    """Return the total hospital count and the null count of each column. Empty strings do not count as null."""
    counts = (
        f"count_if({column} IS NULL) AS {name}" for name, column in columns.items()
    )
    return hospitals.selectExpr("count(*) AS total_hospitals", *counts)


def find_invalid_identifiers(hospitals: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the ids and states that the query service would reject, exactly as stored, with their row counts."""
    checks = (
        (hospitals, "facility_id", is_facility_id),
        (hospitals, "state", is_state),
        (metrics, "measure_id", is_measure_id),
    )
    invalid = (
        df.filter(f"NOT {is_valid(strip(field))}").selectExpr(
            f"{literal(field)} AS field", f"{field} AS bad_value"
        )
        for df, field, is_valid in checks
    )
    return (
        reduce(DataFrame.union, invalid)
        .groupBy("field", "bad_value")
        .agg(expr("count(*) AS row_count"))
    )


def audit_constraints(
    hospitals: DataFrame, metrics: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the violations of each constraint, and the metrics with a missing or duplicate merge key.

    Each table is scanned once.
    """
    findings = [
        _audit_values(hospitals, HOSPITALS),
        _audit_metrics(metrics, hospitals),
        _audit_values(runs, ETL_LOG),
    ]
    return reduce(DataFrame.union, findings)


def audit_columns(df: DataFrame, table: Table) -> DataFrame:
    """Check the constraints that Parquet does not enforce: NOT NULL, maximum string length and key uniqueness.

    The rules are ``null_<column>``, ``long_<column>`` and 'repeated_id', which counts every row whose id
    is not unique.
    """
    required = REQUIRED_COLUMNS[table.name]
    widths = {
        column: width for column, width in TEXT_WIDTHS.items() if column in table.types
    }
    null_checks = {
        f"null_{column}": f"count_if({column} IS NULL)" for column in required
    }
    length_checks = {
        f"long_{column}": f"count_if(length({column}) > {width})"
        for column, width in widths.items()
    }
    key_checks = {
        "repeated_id": f"sum(count) FILTER (WHERE count > 1 AND {required[0]} IS NOT NULL)"
    }
    value_violations = _count_violations(
        df, table, "count(*)", null_checks | length_checks
    )
    return value_violations.union(
        _count_violations(
            df.groupBy(required[0]).count(), table, "sum(count)", key_checks
        )
    )


def _audit_values(df: DataFrame, table: Table) -> DataFrame:
    violations = {
        rule: f"count_if({condition})"
        for rule, condition in CONSTRAINTS[table.name].items()
    }
    return _count_violations(df, table, "count(*)", violations)


def _audit_metrics(metrics: DataFrame, hospitals: DataFrame) -> DataFrame:
    constraints = CONSTRAINTS[VISIT_METRICS.name]
    per_key = metrics.groupBy(*exprs(*STORED_KEY_EXPRS)).agg(
        *exprs(
            "count(*) AS size",
            f"count_if({constraints['bad_comparison']}) AS mislabelled",
        )
    )
    per_facility = per_key.groupBy("facility_id").agg(
        *exprs(
            "sum(size) AS size",
            "sum(mislabelled) AS mislabelled",
            "sum(size) FILTER (WHERE period_end IS NULL) AS undated",
            "sum(size) FILTER (WHERE period_end IS NOT NULL AND size > 1) AS repeated",
        )
    )
    violations = {
        "unknown_facility": f"sum(size) FILTER (WHERE {constraints['unknown_facility']})",
        "bad_comparison": "sum(mislabelled)",
        "no_period_end": "sum(undated)",
        "repeated_key": "sum(repeated)",
    }
    return _count_violations(
        flag_known_facilities(per_facility, hospitals),
        VISIT_METRICS,
        "sum(size)",
        violations,
    )


def _count_violations(
    df: DataFrame, table: Table, row_count_expr: str, violations: Mapping[str, str]
) -> DataFrame:
    """Compute all of a table's violation counts in one pass, then unpivot them into one row per rule."""
    map_entries = comma_separated(
        f"{literal(rule)}, coalesce({count}, 0)" for rule, count in violations.items()
    )
    totals = df.selectExpr(
        f"coalesce({row_count_expr}, 0) AS checked_rows",
        f"map({map_entries}) AS by_rule",
    )
    return totals.selectExpr(
        "checked_rows", "explode(by_rule) AS (rule, violations)"
    ).selectExpr(
        "rule", f"{literal(table.name)} AS table_name", "checked_rows", "violations"
    )


def hospital_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hospitals with a null city, rating, latitude or phone number."""
    return count_nulls(read_table(spark, data_dir, HOSPITALS))


def identifier_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facility ids, states and measure ids that the query service would reject."""
    return find_invalid_identifiers(
        *read_tables(spark, data_dir, HOSPITALS, VISIT_METRICS)
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables against their value, foreign key and merge key constraints."""
    return audit_constraints(*read_tables(spark, data_dir, *STORED_TABLES))


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables for nulls in required columns, oversized strings and duplicate ids."""
    findings = (
        audit_columns(read_table(spark, data_dir, table), table)
        for table in STORED_TABLES
    )
    return reduce(DataFrame.union, findings)
