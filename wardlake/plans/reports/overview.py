"""National overview report and its drill-down by state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last, expr

from wardlake.functions.aggregates import mean, percent
from wardlake.functions.sql import exprs
from wardlake.functions.text import normalize_code
from wardlake.operators.joins import join_lookup
from wardlake.operators.ranking import add_row_numbers, top_n
from wardlake.operators.staging import stage_unless_broadcastable
from wardlake.plans.views import TOP_RATED_COUNT, EMERGENCY_COUNT, hospital_view
from wardlake.schemas import HOSPITALS, RATINGS
from wardlake.sources.tables import read_table

_AVG_RATING = mean("overall_rating")
_EMERGENCY_PCT = percent(EMERGENCY_COUNT, "count(*)")


def compute_hospital_kpis(hospitals: DataFrame) -> DataFrame:
    """Compute the ten overview KPIs as one row, in a single pass over the hospitals."""
    return hospitals.selectExpr(
        "count(*) AS total_hospitals",
        f"{_AVG_RATING} AS avg_rating",
        f"{_EMERGENCY_PCT} AS emergency_pct",
        f"{TOP_RATED_COUNT} AS top_rated",
        "count_if(overall_rating IS NULL) AS unrated",
        *(
            f"count_if(overall_rating = {rating}) AS rating_{rating}"
            for rating in RATINGS
        ),
    )


def rank_states_by_rating(hospitals: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top states by mean rating. A single rated hospital is enough for a state to qualify."""
    state_stats = (
        hospital_view(hospitals.filter("state IS NOT NULL"))
        .groupBy("state")
        .agg(
            *exprs(
                f"{_AVG_RATING} AS avg_rating",
                "count(overall_rating) AS rated_hospitals",
                "count(*) AS total_hospitals",
            )
        )
    )
    top_states = top_n(
        state_stats.filter("rated_hospitals > 0"), [desc("avg_rating"), "state"], limit
    )
    return top_states.selectExpr("row_no", *state_stats.columns)


def build_state_drilldown(hospitals: DataFrame, page_filter: Column | str) -> DataFrame:
    """Rank the hospitals matching `page_filter` within each state and join unfiltered state-level aggregates."""
    all_hospitals = hospital_view(hospitals)
    state_stats = all_hospitals.groupBy("state").agg(
        *exprs(
            "count(*) AS state_hospitals",
            f"{_AVG_RATING} AS state_avg_rating",
            f"{_EMERGENCY_PCT} AS state_emergency_pct",
        )
    )
    detail_columns = [
        "facility_name",
        "city",
        "hospital_type",
        "overall_rating",
        "emergency_services",
    ]
    filtered = all_hospitals.filter(page_filter).selectExpr(
        "facility_id", "state", *detail_columns
    )
    ranked = add_row_numbers(
        filtered, [desc_nulls_last("overall_rating"), "facility_id"], within=["state"]
    )
    return join_lookup(
        ranked.selectExpr("facility_id", "state", "row_no", *detail_columns),
        stage_unless_broadcastable(state_stats),
        ["state"],
    )


def count_by_state_and_type(hospitals: DataFrame) -> DataFrame:
    """Count hospitals by state and type, with each type's share of the state. Null types form their own group."""
    counts = (
        hospital_view(hospitals.filter("state IS NOT NULL"))
        .groupBy(*exprs("state", f"{normalize_code('hospital_type')} AS hospital_type"))
        .agg(expr("count(*) AS hospital_count"))
    )
    share = percent("hospital_count", "sum(hospital_count) OVER (PARTITION BY state)")
    return counts.selectExpr("*", f"{share} AS share_pct")


def overview_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national overview KPIs: hospital count, ratings and emergency coverage."""
    return compute_hospital_kpis(read_table(spark, data_dir, HOSPITALS))


def top_states_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by mean hospital rating."""
    return rank_states_by_rating(read_table(spark, data_dir, HOSPITALS))


def state_drilldown(
    spark: SparkSession, data_dir: str, page_filter: str = "emergency_services = 'Y'"
) -> DataFrame:
    """Rank each state's filtered hospitals by rating, alongside unfiltered state-level aggregates."""
    return build_state_drilldown(read_table(spark, data_dir, HOSPITALS), page_filter)


def hospital_types_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals by state and type."""
    return count_by_state_and_type(read_table(spark, data_dir, HOSPITALS))
