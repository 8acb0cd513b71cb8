"""Read and write CSV files that round-trip exactly.

Fields are quoted only if they contain a comma, quote or line break, and embedded quotes are doubled. Surrounding
whitespace and backslashes are preserved. Nulls and empty strings are both written as empty fields and read as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.operators.ranking import SortOrder, number_bucketed_rows
from wardlake.operators.sizing import range_partition, estimate_partition_count

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a first field that starts with the comment character ('#' by default).
    "comment": "\n",
}

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in order.
_MAX_FILES = 100_000

_RECORD_PATTERN = r"""r'((?:[^"\n]++|"[^"]*+")*+)\n'"""


def write_sorted_csv(
    df: DataFrame, path: str, header: dict[str, str], sort_order: SortOrder
) -> None:
    """Write CSV files to a new directory, globally sorted when read in file name order.

    `header` maps each exported column to its title. Every file starts with a header row. The files are not
    splittable, so larger tables produce more files rather than larger ones.
    """
    num_files = estimate_partition_count(df)
    exceeds_limit = (
        num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ) > _MAX_FILES
    _write_csv(
        range_partition(df, sort_order, _MAX_FILES if exceeds_limit else num_files),
        path,
        header,
        sort_order,
    )


def write_single_csv(
    df: DataFrame, path: str, header: dict[str, str], sort_order: SortOrder
) -> None:
    """Write a small result, such as a summary, as a single CSV file in a new directory."""
    _write_csv(df.repartition(1), path, header, sort_order)


def _write_csv(
    df: DataFrame, path: str, header: dict[str, str], sort_order: SortOrder
) -> None:
    export_df = (
        df.sortWithinPartitions(*sort_order).selectExpr(*header).toDF(*header.values())
    )
    export_df.write.options(**_DIALECT, **_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export and add `row_no`, the row number across all files.

    The read fails on any record that does not match the schema.
    """
    records_df = (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    # Multiline CSV files are never split, so the records in each file get consecutive positions.
    # One scan counts records per file without converting fields; the resulting offsets are joined to a second scan.
    indexed_df = records_df.selectExpr(
        "*",
        "_metadata.file_name AS _band",
        "monotonically_increasing_id() AS _position",
    )
    return number_bucketed_rows(indexed_df).selectExpr("row_no", *records_df.columns)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw text and `line_no` of each record in a single-file export, including the header."""
    text_df = spark.read.text(path, wholetext=True)
    lines_df = text_df.selectExpr(
        f"posexplode(regexp_extract_all(value, {_RECORD_PATTERN})) AS (index, line)"
    )
    return lines_df.selectExpr("index + 1 AS line_no", "line")
