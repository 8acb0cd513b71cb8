"""Type casting and validation of source records, implemented as projections of built-in functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.parsing import (
    LEGACY_COMPARISON_RULES,
    comparison_label,
    emergency_flag,
    parse_date,
    parse_number,
    star_rating,
)
from wardlake.functions.sql import comma_separated
from wardlake.functions.text import (
    clean_text,
    first_non_empty,
    format_phone,
    strip,
    title_case,
)
from wardlake.schemas import (
    HOSPITAL_FIELDS,
    HOSPITALS,
    METRIC_FIELDS,
    RAW_HOSPITALS,
    RAW_METRICS,
    TEXT_WIDTHS,
    VISIT_METRICS,
)
from wardlake.sources.tables import read_table

# The normalized facility ID used to store and join source records.
FACILITY_ID_EXPR = clean_text(strip("facility_id"), TEXT_WIDTHS["facility_id"])

_STORED_TYPES = {**HOSPITALS.types, **VISIT_METRICS.types}


def clean_hospital_records(raw_df: DataFrame) -> DataFrame:
    """Convert raw hospital fields to the target schema and add `reject_reason`; other columns pass through.

    The reason is 'no_key', 'no_name' or 'overflow' (a coordinate too large for its type), or null if the
    record is accepted.
    """
    passthrough_columns = [
        column for column in raw_df.columns if column not in HOSPITAL_FIELDS
    ]
    source_exprs = {
        "city": first_non_empty("citytown", "city"),
        "phone": first_non_empty("telephone_number", "phone"),
    }
    stripped_df = _strip_fields(raw_df, HOSPITAL_FIELDS, source_exprs)
    typed_df = _parse_numeric_fields(
        stripped_df, "hospital_overall_rating", "lat", "lng"
    ).selectExpr(
        *passthrough_columns,
        _clean_text_expr("facility_id"),
        _clean_text_expr("facility_name"),
        _clean_text_expr("address"),
        _clean_text_expr("city"),
        _clean_code_expr("state"),
        _clean_text_expr("zip_code"),
        _clean_text_expr("phone"),
        _clean_text_expr("hospital_type"),
        f"{emergency_flag('emergency_services')} AS emergency_services",
        f"{star_rating('_hospital_overall_rating')} AS overall_rating",
        *_numeric_cast_exprs(latitude="lat", longitude="lng"),
    )
    reject_reason_expr = """CASE WHEN facility_id IS NULL THEN 'no_key'
                     WHEN facility_name IS NULL THEN 'no_name'
                     WHEN _overflow THEN 'overflow' END AS reject_reason"""
    return typed_df.selectExpr("* EXCEPT (_overflow)", reject_reason_expr)


def clean_metric_records(raw_df: DataFrame) -> DataFrame:
    """Convert raw metric fields to the target schema and add `reject_reason`; other columns pass through.

    The reason is 'no_key' or 'overflow' (a number too large for its type), or null if the record is accepted.
    """
    passthrough_columns = [
        column for column in raw_df.columns if column not in METRIC_FIELDS
    ]
    source_exprs = {
        "number_returned": "coalesce(number_returned, number_of_patients_returned)"
    }
    stripped_df = _strip_fields(raw_df, METRIC_FIELDS, source_exprs)
    typed_df = _parse_numeric_fields(
        stripped_df, "score", "number_of_patients", "number_returned"
    ).selectExpr(
        *passthrough_columns,
        _clean_text_expr("facility_id"),
        _clean_code_expr("measure_id"),
        _clean_text_expr("measure_name"),
        *_numeric_cast_exprs(
            score="score",
            number_of_patients="number_of_patients",
            number_returned="number_returned",
        ),
        f"{comparison_label('compared_to_national')} AS compared_to_national",
        f"{parse_date('start_date')} AS period_start",
        f"{parse_date('end_date')} AS period_end",
    )
    reject_reason_expr = """CASE WHEN facility_id IS NULL OR measure_id IS NULL THEN 'no_key'
                     WHEN _overflow THEN 'overflow' END AS reject_reason"""
    return typed_df.selectExpr("* EXCEPT (_overflow)", reject_reason_expr)


def compare_with_legacy_rules(raw_df: DataFrame) -> DataFrame:
    """Return the legacy loader's counts and comparison label, flagging rows where the current rules differ.

    The legacy loader parsed counts as star ratings, so it kept only 1 to 5. It also recognized only one
    source field for the return count, and mapped "more than average" to Same.
    """
    count_fields = ["number_of_patients", "number_returned"]
    legacy_df = _parse_numeric_fields(
        _strip_fields(raw_df, count_fields, {}), *count_fields
    ).selectExpr(
        *raw_df.columns,
        f"{star_rating('_number_of_patients')} AS old_patients",
        f"{star_rating('_number_returned')} AS old_returned",
        f"{comparison_label('compared_to_national', LEGACY_COMPARISON_RULES)} AS old_label",
    )
    return clean_metric_records(legacy_df).selectExpr(
        "record_id",
        "old_patients AS number_of_patients",
        "old_returned AS number_returned",
        "old_label AS compared_to_national",
        """NOT (old_patients <=> number_of_patients AND old_returned <=> number_returned
                AND old_label <=> compared_to_national) AS differs""",
    )


def format_for_display(hospitals_df: DataFrame) -> DataFrame:
    """Convert names and cities to title case and standardize phone numbers."""
    return hospitals_df.selectExpr(
        "facility_id",
        f"{title_case(strip('facility_name'))} AS facility_name",
        f"{title_case(strip('city'))} AS city",
        f"{format_phone('phone')} AS phone",
    )


def _strip_fields(
    df: DataFrame, fields: Sequence[str], source_exprs: Mapping[str, str]
) -> DataFrame:
    """Trim `fields`, reading from `source_exprs` where given. A separate projection trims each value only once."""
    return df.selectExpr(
        *(
            (
                f"{strip(source_exprs.get(name, name))} AS {name}"
                if name in fields
                else name
            )
            for name in df.columns
        )
    )


def _parse_numeric_fields(stripped_df: DataFrame, *fields: str) -> DataFrame:
    """Parse each field into a numeric ``_<field>`` column.

    All fields share one lambda. Inlining the parser per field would make Spark generate a method that is
    too large for the JVM to compile, which more than doubles the cost per record.
    """
    array_expr = f"transform(array({comma_separated(fields)}), text -> {parse_number('text')}) AS _numbers"
    element_exprs = (
        f"_numbers[{index}] AS _{field}" for index, field in enumerate(fields)
    )
    return stripped_df.selectExpr("*", array_expr).selectExpr("*", *element_exprs)


def _clean_text_expr(column: str) -> str:
    return f"{clean_text(column, TEXT_WIDTHS[column])} AS {column}"


def _clean_code_expr(column: str) -> str:
    return f"upper({clean_text(column, TEXT_WIDTHS[column])}) AS {column}"


def _numeric_cast_exprs(**fields: str) -> list[str]:
    """Build expressions that cast parsed fields to their target types and set `_overflow` if any does not fit."""
    select_exprs, overflow_conditions = [], []
    for column, field in fields.items():
        cast_expr = f"try_cast(_{field} AS {_STORED_TYPES[column]})"
        select_exprs.append(f"{cast_expr} AS {column}")
        overflow_conditions.append(f"_{field} IS NOT NULL AND {cast_expr} IS NULL")
    return [*select_exprs, f"{' OR '.join(overflow_conditions)} AS _overflow"]


def clean_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all raw hospital records, marking invalid ones with a reject reason."""
    return clean_hospital_records(read_table(spark, data_dir, RAW_HOSPITALS))


def clean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all raw metric records, marking invalid ones with a reject reason."""
    return clean_metric_records(read_table(spark, data_dir, RAW_METRICS))


def clean_metrics_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the legacy loader's rules to all raw metric records for migration reconciliation."""
    return compare_with_legacy_rules(read_table(spark, data_dir, RAW_METRICS))


def hospital_display_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's name, city and phone number formatted for display."""
    return format_for_display(read_table(spark, data_dir, HOSPITALS))
