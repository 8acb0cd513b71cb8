"""Hospital scorecards against state and national benchmarks, and quality tiers of similar performers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wardlake.functions.sql import exprs
from wardlake.operators.clustering import find_cluster_lower_bounds
from wardlake.operators.joins import join_lookup
from wardlake.operators.quantiles import compute_value_ranks
from wardlake.operators.staging import stage_unless_broadcastable, stage
from wardlake.plans.service.metrics import keep_latest_metrics
from wardlake.plans.views import hospital_view
from wardlake.schemas import HOSPITALS, VISIT_METRICS
from wardlake.sources.tables import read_tables

TIERS = 5

# Percentiles are summed as decimals. A sum of doubles would depend on row order, so two hospitals with the
# same results could differ in the last digit and end up in different tiers.
_PERCENTILE_EXPR = "CAST(CAST(below AS DECIMAL(14,0)) / CAST(size AS DECIMAL(23,0)) AS DECIMAL(24,23)) AS share"
_MEAN_PERCENTILE_EXPR = "CAST(try_divide(sum(share), count(share)) AS DOUBLE)"


def score_hospitals(metrics: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Build a scorecard for each hospital from its most recently collected result per measure.

    `below_state_mean` counts the hospital's scores that are below the state mean. `mean_percentile` is the
    average percentile rank of its scores (the fraction of national scores that are lower), so 0 is best.
    """
    hospital_states = hospital_view(hospitals).selectExpr(
        "facility_id", "state", "overall_rating"
    )
    metric_columns = ["facility_id", "measure_id", "score", "compared_to_national"]
    deduplicated = keep_latest_metrics(
        metrics.selectExpr(*metric_columns, "collected_at", "metric_id")
    )
    latest = stage(
        deduplicated.join(hospital_states, "facility_id").selectExpr(
            *metric_columns, "state"
        )
    )

    state_sums = (
        latest.filter("state IS NOT NULL")
        .groupBy("state", "measure_id")
        .agg(*exprs("sum(score) AS state_sum", "count(score) AS state_scores"))
    )
    percentiles = compute_value_ranks(
        latest, ["measure_id"], "score", decimals=2
    ).selectExpr("measure_id", "score", _PERCENTILE_EXPR)
    with_state_sums = join_lookup(
        latest, stage_unless_broadcastable(state_sums), ["state", "measure_id"], "left"
    )
    benchmarked = join_lookup(
        with_state_sums,
        stage_unless_broadcastable(percentiles),
        ["measure_id", "score"],
        "left",
    )
    counts = {
        "measures": "count(*)",
        "better_count": "count_if(compared_to_national = 'Better')",
        "worse_count": "count_if(compared_to_national = 'Worse')",
        "below_state_mean": "count_if(score * state_scores < state_sum)",
    }
    scorecards = benchmarked.groupBy("facility_id").agg(
        *exprs(
            *(f"{count} AS {name}" for name, count in counts.items()),
            f"{_MEAN_PERCENTILE_EXPR} AS mean_percentile",
        )
    )
    return hospital_states.join(scorecards, "facility_id", "left").fillna(
        0, list(counts)
    )


def assign_tiers(scorecards: DataFrame, num_tiers: int = TIERS) -> DataFrame:
    """Cluster the scored hospitals by `mean_percentile`. Tier 1 is the best; `tier_center` is the tier's mean."""
    scored = stage(
        scorecards.selectExpr("facility_id", "mean_percentile").filter(
            "mean_percentile IS NOT NULL"
        )
    )
    lower_bounds = find_cluster_lower_bounds(scored, "mean_percentile", num_tiers)
    tier_expr = " + ".join(
        [
            "1",
            *(
                f"CAST(mean_percentile >= {bound!r}D AS INT)"
                for bound in lower_bounds[1:]
            ),
        ]
    )
    tiered = scored.selectExpr("*", f"{tier_expr} AS tier")
    # Safe to broadcast: one row per tier.
    centers = broadcast(
        tiered.groupBy("tier").agg(expr("avg(mean_percentile) AS tier_center"))
    )
    return tiered.join(centers, "tier").selectExpr(*tiered.columns, "tier_center")


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hospital's latest results against national and state benchmarks."""
    return score_hospitals(*read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS))


def hospital_quality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every scored hospital, rated or not, to one of five quality tiers."""
    return assign_tiers(hospital_scorecard(spark, data_dir))
