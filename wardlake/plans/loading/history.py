"""Rating history across pulls. The hospital master overwrites ratings on every merge and keeps no history."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.aggregates import ratio
from wardlake.functions.sql import exprs
from wardlake.functions.text import normalize_code
from wardlake.operators.costly import filter_without_pushdown
from wardlake.operators.joins import join_lookup
from wardlake.operators.latest import latest_per_key
from wardlake.operators.ranking import add_row_numbers
from wardlake.plans.loading.cleaning import clean_hospital_records
from wardlake.plans.loading.screening import IS_ACCEPTED
from wardlake.schemas import HOSPITALS, RAW_HOSPITALS, Table
from wardlake.sources.tables import read_tables
from wardlake.sources.warehouse import Warehouse

RATING_HISTORY = Table(
    "rating_history",
    {
        "facility_id": "string",
        "version_no": "int",
        "overall_rating": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
)

# Orders a facility's observations by pull time. The stored row has a null `pulled_at` and sorts first.
# Each window partition has at most one row per pull, regardless of how many records the facility has.
_HISTORY_WINDOW = "OVER (PARTITION BY facility_id ORDER BY pulled_at NULLS FIRST)"


def build_rating_history(raw_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per hospital and interval of unchanged rating, including null."""
    is_changed = f"row_number() {_HISTORY_WINDOW} = 1 OR NOT overall_rating <=> lag(overall_rating) {_HISTORY_WINDOW}"
    changes_df = (
        _get_rating_observations(raw_df, hospitals_df)
        .selectExpr("*", f"{is_changed} AS changed")
        .filter("changed")
    )
    return changes_df.selectExpr(
        "facility_id",
        f"row_number() {_HISTORY_WINDOW} AS version_no",
        "overall_rating",
        "observed_at AS valid_from",
        f"lead(observed_at) {_HISTORY_WINDOW} AS valid_to",
    )


def build_state_rating_history(raw_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Compute each state's hospital counts and average rating as of every pull.

    To avoid rebuilding the master per pull, each observation emits deltas that subtract the hospital's
    previous values from its previous state and add the new values to its current one. Running sums of
    the deltas give the totals, which are forward-filled across pulls until the state's next change.
    """
    pulls_df = add_row_numbers(
        raw_df.select("pulled_at").distinct(), ["pulled_at"], "pull_no"
    )
    value_struct = (
        f"struct({normalize_code('state')} AS state, overall_rating AS rating)"
    )
    transitions_df = _get_rating_observations(raw_df, hospitals_df).selectExpr(
        "pulled_at",
        f"{value_struct} AS now",
        f"lag({value_struct}) {_HISTORY_WINDOW} AS before",
    )
    deltas_df = transitions_df.selectExpr(
        "pulled_at",
        "stack(2, 1, now.state, now.rating, -1, before.state, before.rating) AS (sign, state, rating)",
    )
    state_deltas_df = (
        deltas_df.filter("state IS NOT NULL")
        .groupBy("state", "pulled_at")
        .agg(
            *exprs(
                "sum(sign) AS hospitals",
                "sum(IF(rating IS NULL, 0, sign)) AS rated",
                "sum(sign * rating) AS stars",
            )
        )
    )
    state_window = "OVER (PARTITION BY state ORDER BY pull_no NULLS FIRST)"
    totals_df = (
        join_lookup(state_deltas_df, pulls_df, ["pulled_at"], "left")
        .withColumn("last_pull", pulls_df.selectExpr("count(*)").scalar())
        .selectExpr(
            "state",
            f"sum(hospitals) {state_window} AS total_hospitals",
            f"sum(rated) {state_window} AS rated_hospitals",
            f"sum(stars) {state_window} AS total_stars",
            "coalesce(pull_no, 0) AS holds_from",
            f"coalesce(lead(pull_no) {state_window} - 1, last_pull) AS holds_to",
        )
    )
    filled_df = totals_df.filter("total_hospitals > 0").selectExpr(
        "*", "explode(sequence(holds_from, holds_to)) AS pull_no"
    )
    return filled_df.join(pulls_df, "pull_no").selectExpr(
        "pulled_at",
        "state",
        "total_hospitals",
        "rated_hospitals",
        f"{ratio('total_stars', 'rated_hospitals')} AS avg_rating",
    )


def _get_rating_observations(raw_df: DataFrame, hospitals_df: DataFrame) -> DataFrame:
    """Union each hospital's stored row with its latest accepted record from each pull."""
    columns = ["facility_id", "state", "overall_rating"]
    accepted_df = filter_without_pushdown(
        clean_hospital_records(raw_df), IS_ACCEPTED, *columns, "pulled_at", "record_id"
    )
    latest_df = latest_per_key(accepted_df, ["facility_id", "pulled_at"], ["record_id"])
    stored_df = hospitals_df.selectExpr(
        *columns,
        "CAST(NULL AS TIMESTAMP_NTZ) AS pulled_at",
        "updated_at AS observed_at",
    )
    return stored_df.union(
        latest_df.selectExpr(*columns, "pulled_at", "pulled_at AS observed_at")
    )


def hospital_rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, write and return the hospital rating history table."""
    history_df = build_rating_history(
        *read_tables(spark, data_dir, RAW_HOSPITALS, HOSPITALS)
    )
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as tx:
        tx.replace(RATING_HISTORY, history_df)
    return warehouse.read(RATING_HISTORY)


def state_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's average hospital rating after every landed pull."""
    return build_state_rating_history(
        *read_tables(spark, data_dir, RAW_HOSPITALS, HOSPITALS)
    )
