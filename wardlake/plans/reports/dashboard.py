"""Dashboard data: a JSON snapshot that a static page can render without querying the tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull

from wardlake.functions.aggregates import ratio, rounded_rating
from wardlake.functions.sql import exprs, comma_separated, literal
from wardlake.functions.text import normalize_code
from wardlake.functions.times import local_minute, timestamp_literal, utc_now
from wardlake.operators.ranking import top_n_per_key
from wardlake.operators.staging import resolve_output_dir
from wardlake.plans.reports.operations import DASHBOARD_RUN_TABLE, get_dashboard_runs
from wardlake.plans.views import TOP_RATED_COUNT, EMERGENCY_COUNT, hospital_view
from wardlake.schemas import HOSPITALS, STORED_TABLES, Table
from wardlake.sources.tables import read_table, read_tables

TOP_STATES = 20

SNAPSHOT = Table(
    "dashboard",
    {
        "generated_at": "string",
        "kpi": "struct<total_hospitals bigint, avg_rating double, with_emergency bigint, top_rated bigint>",
        "metrics_count": "bigint",
        "rating_dist": "array<struct<rating int, count bigint>>",
        "emergency_dist": "array<struct<emergency string, count bigint>>",
        "top_states": "array<struct<state string, hospitals bigint, avg_rating double>>",
        "hospital_types": "array<struct<type string, count bigint>>",
        "national_comparison": "array<struct<result string, count bigint>>",
        "etl_log": f"array<struct<{DASHBOARD_RUN_TABLE.ddl}>>",
    },
)

_HOSPITAL_AGGREGATES = (
    "count(*) AS n",
    f"{EMERGENCY_COUNT} AS with_emergency",
    f"{TOP_RATED_COUNT} AS top_rated",
    "sum(overall_rating) AS stars",
    "count(overall_rating) AS rated",
)


def build_snapshot(
    hospitals: DataFrame, metrics: DataFrame, runs: DataFrame, generated_at: datetime
) -> DataFrame:
    """Build the snapshot as a single row with the `SNAPSHOT` schema. Each table is scanned once."""
    comparison_counts = metrics.groupBy(F.expr("compared_to_national AS result")).agg(
        F.expr("count(*) AS results")
    )
    dashboard_runs = get_dashboard_runs(runs).selectExpr(
        "row_no", f"struct({comma_separated(DASHBOARD_RUN_TABLE.columns)}) AS run"
    )
    entries = _aggregate_hospitals(hospitals)
    for section_df in (comparison_counts, dashboard_runs):
        entries = entries.unionByName(section_df, allowMissingColumns=True)

    def sum_over_states(column: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE has_state), 0)"

    national_rating = rounded_rating(sum_over_states("stars"), sum_over_states("rated"))
    top_states_expr = _section_array_expr(
        "state", f"struct(state, n, {rounded_rating('stars', 'rated')})", "-n, state"
    )
    section_exprs = {
        "generated_at": f"concat({local_minute(timestamp_literal(generated_at))}, ' PST')",
        "kpi": f"""struct({sum_over_states("n")}, {national_rating},
                          {sum_over_states("with_emergency")}, {sum_over_states("top_rated")})""",
        "metrics_count": "coalesce(sum(results), 0)",
        "rating_dist": _section_array_expr("rating", "struct(rating, n)", "rating"),
        "emergency_dist": _section_array_expr(
            "emergency", "struct(emergency, n)", "emergency"
        ),
        "top_states": top_states_expr,
        "hospital_types": _section_array_expr("type", "struct(type, n)", "-n, type"),
        "national_comparison": _section_array_expr(
            "result", "struct(result, results)", "-results, result"
        ),
        "etl_log": _section_array_expr("run", "run", "row_no"),
    }
    return entries.selectExpr(
        *(
            f"CAST({section_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in SNAPSHOT.types.items()
        )
    )


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write the snapshot to a new directory as a single JSON document."""
    snapshot.write.json(path, ignoreNullFields=False)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot from its directory or from a single JSON file, which may be pretty-printed."""
    return spark.read.schema(SNAPSHOT.ddl).json(path, multiLine=True, mode="FAILFAST")


def flatten_snapshot(snapshot: DataFrame) -> DataFrame:
    """Flatten the snapshot to one row per section entry, with its position, label, numeric value and rating."""

    def build_entry(label: str, value: str, rating: str = "NULL") -> str:
        return f"CAST(struct({label}, {value}, {rating}) AS struct<label string, n bigint, avg_rating decimal(4,2)>)"

    def transform_section(section: str, *fields: str) -> str:
        return f"transform({section}, item -> {build_entry(*(f'item.{field}' for field in fields))})"

    kpi_entries = [
        build_entry("'total_hospitals'", "kpi.total_hospitals", "kpi.avg_rating"),
        build_entry("'with_emergency'", "kpi.with_emergency"),
        build_entry("'top_rated'", "kpi.top_rated"),
    ]
    section_exprs = {
        "kpi": f"array({comma_separated(kpi_entries)})",
        "metrics_count": f"array({build_entry('NULL', 'metrics_count')})",
        "rating_dist": transform_section("rating_dist", "rating", "count"),
        "emergency_dist": transform_section("emergency_dist", "emergency", "count"),
        "top_states": transform_section(
            "top_states", "state", "hospitals", "avg_rating"
        ),
        "hospital_types": transform_section("hospital_types", "type", "count"),
        "national_comparison": transform_section(
            "national_comparison", "result", "count"
        ),
        "etl_log": transform_section("etl_log", "status", "log_id"),
    }
    map_args = comma_separated(
        f"{literal(name)}, {entries}" for name, entries in section_exprs.items()
    )
    return (
        snapshot.selectExpr(f"explode(map({map_args})) AS (section, entries)")
        .selectExpr("section", "posexplode(entries) AS (index, entry)")
        .selectExpr("section", "index + 1 AS entry_no", "entry.*")
    )


def recompute_kpis(hospitals: DataFrame) -> DataFrame:
    """Compute the KPIs from the state summary as the live page does, along with the exact mean rating.

    The page weights each state's rounded mean by its hospital count, including unrated hospitals, so the two means differ.
    """
    state_summary = (
        hospital_view(hospitals)
        .groupBy("state")
        .agg(*exprs(*_HOSPITAL_AGGREGATES, f"{rounded_rating()} AS shown"))
    )
    state_filter = "FILTER (WHERE state IS NOT NULL)"
    rated_filter = "FILTER (WHERE state IS NOT NULL AND shown > 0)"
    weighted_avg = ratio(f"sum(shown * n) {rated_filter}", f"sum(n) {rated_filter}")
    exact_avg = ratio(f"sum(stars) {state_filter}", f"sum(rated) {state_filter}")
    return state_summary.selectExpr(
        "coalesce(sum(n), 0) AS total_hospitals",
        f"coalesce(sum(with_emergency) {state_filter}, 0) AS with_emergency",
        f"{weighted_avg} AS weighted_avg_rating",
        f"{exact_avg} AS exact_avg_rating",
    )


def _aggregate_hospitals(hospitals: DataFrame) -> DataFrame:
    """Aggregate hospitals with one grouping set each for state (largest only), `has_state`, type, rating and emergency flag."""
    other_dimensions = {
        "has_state": "state IS NOT NULL",
        "type": normalize_code("hospital_type"),
        "rating": "overall_rating",
        "emergency": "emergency_services",
    }
    dimensions = ["state", *other_dimensions]
    with_dimensions = hospital_view(hospitals).selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in other_dimensions.items())
    )
    aggregated = with_dimensions.groupingSets(
        [[name] for name in dimensions], *dimensions
    ).agg(*exprs(*_HOSPITAL_AGGREGATES))
    # State rows are ranked together because their other four dimensions are all null.
    # Rows with a value in one of those dimensions have a unique key, so the top-N filter always keeps them.
    return top_n_per_key(
        aggregated,
        list(other_dimensions),
        [isnull("state"), desc("n"), "state"],
        TOP_STATES,
    ).drop("row_no")


def _section_array_expr(label_column: str, item_expr: str, order_by: str) -> str:
    """Build an aggregate that collects `item_expr` into an array sorted by `order_by`, where `label_column` is not null."""
    return f"sort_array(collect_list(struct({order_by}, {item_expr} AS item)) FILTER (WHERE {label_column} IS NOT NULL)).item"


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's JSON snapshot, then read it back and return its flattened entries."""
    path = resolve_output_dir(spark, output)
    write_snapshot(
        build_snapshot(*read_tables(spark, data_dir, *STORED_TABLES), utc_now()), path
    )
    return flatten_snapshot(read_snapshot(spark, path))


def dashboard_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's live KPIs, including both the weighted and exact mean ratings."""
    return recompute_kpis(read_table(spark, data_dir, HOSPITALS))
