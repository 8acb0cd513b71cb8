"""Run caller-supplied SQL against the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.json_values import to_json_compatible
from wardlake.schemas import STORED_TABLES
from wardlake.sources.tables import read_table

# Aggregate results by measure, filtered by a hospital name substring and a national comparison label.
# Results are pre-aggregated by facility to reduce skew in the join.
RESULTS_BY_HOSPITAL_NAME = """
    WITH named AS (
        SELECT facility_id FROM hospitals WHERE contains(lower(facility_name), ?)
    ), results AS (
        SELECT facility_id, upper(measure_id) AS measure_id,
               count(*) AS records, max(score) AS score, max(period_end) AS period_end
        FROM visit_metrics
        WHERE compared_to_national = ?
        GROUP BY ALL
    )
    SELECT measure_id, sum(records) AS record_count, max(score) AS max_score,
           max(period_end) AS last_period_end
    FROM results JOIN named USING (facility_id)
    GROUP BY measure_id
"""


def run_statement(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    values: Sequence[object] = (),
) -> DataFrame:
    """Run Spark SQL against the named tables and return a DataFrame with JSON-compatible values.

    `values` are bound to the ``?`` placeholders in order. Spark treats them as literals, even if they contain SQL.
    The tables are registered as temporary views in the session.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return to_json_compatible(spark.sql(statement, args=list(values) or None))


def sql_with_parameters(
    spark: SparkSession,
    data_dir: str,
    statement: str = RESULTS_BY_HOSPITAL_NAME,
    values: Sequence[object] = ("children's", "Worse"),
) -> DataFrame:
    """Run SQL with positional parameters; by default, summarize worse-than-national results at children's hospitals."""
    tables = {table.name: read_table(spark, data_dir, table) for table in STORED_TABLES}
    return run_statement(spark, tables, statement, values)
