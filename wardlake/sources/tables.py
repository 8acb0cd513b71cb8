"""Batch and streaming readers for the tables in a data directory.

Each table is stored as ``<name>.parquet``, which may be a single file, a directory of files, or a directory
partitioned by some of the table's columns.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.schemas import SOURCE_PAGES, Table
from wardlake.sources.files import FileSystem


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path within a data directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet data at `path` using the table's declared schema."""
    return _select_in_schema_order(spark.read.schema(table.ddl).parquet(path), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a data directory and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_files(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under `path`, oldest first.

    Without `files_per_batch`, each micro-batch reads all files that have landed since the previous one. A
    partitioned directory must contain at least one partition when the stream starts.
    """
    reader = spark.readStream.schema(table.ddl)
    # By default, Spark would skip a file that is moved in more than a week after it was written.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return _select_in_schema_order(reader.parquet(path), table)


def stream_pulls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream saved pages from a landing directory with one file or subdirectory per pull. Skips hidden temp paths."""
    return stream_files(spark, f"{landing_dir}/[^_.]*", SOURCE_PAGES)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory as a stream."""
    return stream_files(spark, table_path(data_dir, table), table)


def _select_in_schema_order(df: DataFrame, table: Table) -> DataFrame:
    """Restore the declared column order, since Spark puts partition columns last."""
    return df if df.columns == table.columns else df.selectExpr(*table.columns)
