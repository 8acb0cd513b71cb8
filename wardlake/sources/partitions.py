"""Write a table as sorted partition directories, and read any subset of them as one DataFrame.

Each directory is labeled with the value of the layout's partition expression. Its files contain all columns, so it
can be read on its own. Any other path is treated as the root of an external Parquet table: Spark discovers its
partition columns, and it may contain rows from any partition.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from wardlake.functions.sql import comma_separated
from wardlake.operators.sizing import range_partition, estimate_partition_count
from wardlake.schemas import Table
from wardlake.sources.files import FileSystem
from wardlake.sources.tables import read_parquet

_PARTITION_LABEL_COLUMN = "wardlake_part"


def write_partitions(table: Table, df: DataFrame, output_dir: str) -> list[str]:
    """Write `df` to a new directory using the table's schema and layout, and return the partition paths."""
    layout = table.layout
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    )
    df = _with_layout_keys(table, df.selectExpr(*cast_exprs))
    partition_cols = [_PARTITION_LABEL_COLUMN] if layout.partition else []
    if layout.order:
        # Range partitioning scans the input twice, so use the raw partition value rather than the costlier label.
        sort_order = (
            [expr(layout.partition), *layout.order] if partition_cols else layout.order
        )
        df = range_partition(df, sort_order, estimate_partition_count(df))
    if partition_cols:
        df = df.selectExpr("*", _partition_label_expr(table, df))
    if layout.order:
        df = df.sortWithinPartitions(*partition_cols, *layout.order)
    _build_writer(table, df).parquet(
        output_dir if partition_cols else f"{output_dir}/{_PARTITION_LABEL_COLUMN}=all",
        partitionBy=partition_cols,
    )
    names = FileSystem(df.sparkSession, output_dir).names_in(output_dir)
    return [f"{output_dir}/{name}" for name in names if _parse_partition_label(name)]


def copy_partition(
    spark: SparkSession, table: Table, path: str, output_dir: str
) -> list[str]:
    """Copy a partition's rows to a new directory. Existing sorted runs are preserved, so no shuffle is needed."""
    target_path = (
        f"{output_dir}/{_PARTITION_LABEL_COLUMN}={_parse_partition_label(path)}"
    )
    _build_writer(table, read_partitions(spark, table, [path], keys=True)).parquet(
        target_path
    )
    return [target_path]


def is_compact(paths: Sequence[str]) -> bool:
    """Return whether the paths are all partition directories, with exactly one per partition."""
    labels = set(map(_parse_partition_label, paths))
    return None not in labels and len(labels) == len(paths) > 0


def read_partitions(
    spark: SparkSession, table: Table, paths: Sequence[str], keys: bool = False
) -> DataFrame:
    """Read the paths as one DataFrame. If `keys` is set, include the layout keys, computing them where not stored."""

    def add_keys_if_requested(df: DataFrame) -> DataFrame:
        return _with_layout_keys(table, df) if keys else df

    def create_empty_df() -> DataFrame:
        null_columns = comma_separated(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        )
        return add_keys_if_requested(spark.sql(f"SELECT {null_columns} LIMIT 0"))

    dfs = [
        add_keys_if_requested(read_parquet(spark, path, table))
        for path in paths
        if not _parse_partition_label(path)
    ]
    if partition_paths := [path for path in paths if _parse_partition_label(path)]:
        dfs.append(
            spark.read.schema(create_empty_df().schema if keys else table.ddl).parquet(
                *partition_paths, recursiveFileLookup=True
            )
        )
    return reduce(DataFrame.union, dfs) if dfs else create_empty_df()


def prune_partition_paths(
    table: Table, paths: Sequence[str], df: DataFrame
) -> list[str]:
    """Return the paths that may contain data for the partitions present in `df`."""
    if not table.layout.partition or not any(map(_parse_partition_label, paths)):
        return list(paths)
    # Collects only one label per partition, no more than writing these rows would list on the driver.
    labels = {
        label
        for (label,) in df.selectExpr(_partition_label_expr(table, df))
        .distinct()
        .collect()
    }
    return [
        path
        for path in paths
        if _parse_partition_label(path) in labels or not _parse_partition_label(path)
    ]


def _build_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    writer = df.write.option("parquet.bloom.filter.adaptive.enabled", True)
    return writer.options(
        **{
            f"parquet.bloom.filter.enabled#{column}": True
            for column in table.layout.lookups
        }
    )


def _with_layout_keys(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{key_expr} AS {name}" for name, key_expr in table.layout.keys.items())
    )


def _partition_label_expr(table: Table, df: DataFrame) -> str:
    """Return SQL for a partition label that is safe on any file system. Values with equal labels share a directory."""
    if df.selectExpr(table.layout.partition).dtypes[0][1] == "date":
        # Only the '+' sign of years above 9999 needs replacing, which avoids a per-row regex.
        return f"coalesce(replace(CAST({table.layout.partition} AS STRING), '+', '-'), 'none') AS {_PARTITION_LABEL_COLUMN}"
    sanitized_expr = f"regexp_replace(lower(CAST({table.layout.partition} AS STRING)), '[^0-9a-z]', '-')"
    return (
        f"coalesce(nullif({sanitized_expr}, ''), 'none') AS {_PARTITION_LABEL_COLUMN}"
    )


def _parse_partition_label(path: str) -> str | None:
    column, _, label = path.rpartition("/")[2].partition("=")
    return label if column == _PARTITION_LABEL_COLUMN else None
