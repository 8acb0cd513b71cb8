"""Test helpers for writing small tables and comparing query results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlake.schemas import INPUT_TABLES, Table
from wardlake.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table`. Columns missing from a row are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[Sequence], **types: str
) -> DataFrame:
    return make_df(spark, Table("rows", types), (dict(zip(types, row)) for row in rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, [])),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def write_landing_file(
    landing_dir: Path, table: Table, rows: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a landing directory, so a running stream never reads a partial file."""
    landing_dir.mkdir(exist_ok=True)
    name = f"landed-{len(list(landing_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(table, rows), landing_dir / f"_{name}")
    (landing_dir / f"_{name}").rename(landing_dir / name)


def read_table_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in collect_rows(df)]


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(table_path(data_dir, table)).create_view(table.name)
        return conn.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: Iterable[Mapping], expected: Iterable[Mapping], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by `tolerance`; other values must be equal."""

    def sort_key(row: Mapping) -> list[str]:
        return [
            repr(row[column])
            for column in sorted(row)
            if not isinstance(row[column], float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        assert all(
            values_match(row[column], expected_row[column]) for column in row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def rows_scanned(df: DataFrame, table: Table) -> int:
    """Run a query and count the rows scanned from a warehouse table. Adaptive execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if f"/{table.name}/" in scan.relation().location().rootPaths().toString()
    )


def rows_shuffled(df: DataFrame) -> int:
    """Run a query and count the shuffle records written. Adaptive execution must be disabled."""

    def count_shuffle_records(node) -> int:
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())
