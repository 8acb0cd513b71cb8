"""Quality report: KPIs, national comparisons and score distributions. Rows with duplicate keys are all counted.

Where a KPI needs the hospital's state, metrics are pre-aggregated by facility. This reduces a skewed
facility to a few rows before the join, so the join shuffles partial aggregates instead of raw metrics.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.aggregates import (
    approx_quantiles,
    distinct_sketch,
    percent,
    ratio,
)
from wardlake.functions.sql import exprs, literal, is_in
from wardlake.functions.times import timestamp_literal
from wardlake.operators.quantiles import interpolated_percentile, compute_value_ranks
from wardlake.operators.ranking import top_n_per_key
from wardlake.plans import REPORT_TIME
from wardlake.plans.service.metrics import BEST_FIRST
from wardlake.plans.views import (
    hospital_view,
    metric_view,
    quality_view,
    filtered_views,
)
from wardlake.schemas import COMPARISON_LABELS, HOSPITALS, VISIT_METRICS
from wardlake.sources.tables import read_table, read_tables

# Default measure selection for the quality page.
RETURN_MEASURES = ("RETURN_30_CARDIAC", "RETURN_30_LUNG", "RETURN_30_RENAL")


def _label_count_expr(label: str) -> str:
    return f"count_if(compared_to_national = {literal(label)}) AS {label.lower().replace(' ', '_')}_count"


# Partial aggregates per facility and measure, which roll up into the nine KPIs at any coarser grain.
_PARTIAL_AGGREGATES = (
    "count(*) AS records",
    "count(score) AS scored",
    "sum(score) AS score_sum",
    "min(score) AS lowest",
    "max(score) AS highest",
    *map(_label_count_expr, ("Better", "Same", "Worse")),
)
_KPI_AGGREGATES = (
    "coalesce(sum(records), 0) AS total_records",
    f"{ratio('sum(score_sum)', 'sum(scored)')} AS avg_score",
    "coalesce(sum(better_count), 0) AS better_count",
    "coalesce(sum(same_count), 0) AS same_count",
    "coalesce(sum(worse_count), 0) AS worse_count",
    f"{percent('sum(better_count)', 'sum(better_count + same_count + worse_count)')} AS better_pct",
    "min(lowest) AS min_score",
    "max(highest) AS max_score",
    "count(DISTINCT measure_id) AS unique_measures",
)


def compute_quality_kpis(
    metrics: DataFrame,
    hospitals: DataFrame,
    state: str | None = None,
    measure_ids: Sequence[str] = (),
) -> DataFrame:
    """Compute the nine quality KPIs as one row, optionally filtered by state and measure."""
    metrics, hospitals = filtered_views(metrics, hospitals, state, measure_ids)
    return (
        _pre_aggregate(metrics)
        .join(hospitals, "facility_id", "left_semi")
        .selectExpr(*_KPI_AGGREGATES)
    )


def build_quality_cube(metrics: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute the nine quality KPIs by state and measure, by state, by measure, and nationally."""
    partial_aggs = _pre_aggregate(metric_view(metrics)).join(
        hospital_view(hospitals).select("facility_id", "state"), "facility_id"
    )
    grain = "elt(CAST(grouping_id() AS INT) + 1, 'state_measure', 'state', 'measure', 'nation') AS grain"
    cube = (
        _append_null_row(partial_aggs)
        .cube("state", "measure_id")
        .agg(*exprs(grain, *_KPI_AGGREGATES))
    )
    return cube.filter("total_records > 0 OR grain = 'nation'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def count_comparisons_by_state(
    metrics: DataFrame,
    hospitals: DataFrame,
    state: str | None = None,
    measure_ids: Sequence[str] = (),
) -> DataFrame:
    """Count the filtered results per state by national comparison label, including unlabelled results."""
    metrics, hospitals = filtered_views(metrics, hospitals, state, measure_ids)
    unlabelled_expr = f"count_if({is_in('compared_to_national', COMPARISON_LABELS)} IS NOT TRUE) AS unlabelled_count"
    counts = metrics.groupBy("facility_id").agg(
        *exprs(*map(_label_count_expr, COMPARISON_LABELS), unlabelled_expr)
    )
    sum_exprs = exprs(*(f"sum({column}) AS {column}" for column in counts.columns[1:]))
    return counts.join(hospitals, "facility_id").groupBy("state").agg(*sum_exprs)


def build_quality_pages(
    metrics: DataFrame,
    hospitals: DataFrame,
    state: str | None = None,
    measure_ids: Sequence[str] = (),
) -> DataFrame:
    """Build the filtered cards, comparison, trend and top ten visuals for the national page and each state page.

    The first three visuals share one pass over the metrics, pre-aggregated by facility, measure and period.
    """
    metrics, hospitals = filtered_views(metrics, hospitals, state, measure_ids)
    page_state_expr = (
        "explode(IF(state IS NULL, array(state), array(state, NULL))) AS page_state"
    )
    partial_aggs = _pre_aggregate(metrics, "period_end").join(
        hospitals.select("facility_id", "state"), "facility_id"
    )
    visuals_expr = """stack(3, 'cards', string(NULL), int(NULL), 'comparison', state, int(NULL),
                       'trend', string(period_end), unix_date(period_end)) AS (visual, label, place)"""
    visual_aggs = (
        _append_null_row(partial_aggs.drop("facility_id"))
        .selectExpr("*", page_state_expr)
        .selectExpr("*", visuals_expr)
    )

    scored = (
        metrics.filter("score IS NOT NULL")
        .join(hospitals, "facility_id")
        .selectExpr("*", page_state_expr)
    )
    top_ten = top_n_per_key(scored, ["page_state"], BEST_FIRST, 10)
    top_ten = top_ten.selectExpr(
        "*", "'top_ten' AS visual", "facility_name AS label", "row_no AS place"
    )

    entry_keys = ["page_state", "visual", "place", "label"]
    combined = visual_aggs.filter("visual <> 'trend' OR label IS NOT NULL").unionByName(
        _pre_aggregate(top_ten, *entry_keys), True
    )
    entries = combined.groupBy(*entry_keys, "facility_id").agg(*exprs(*_KPI_AGGREGATES))
    return entries.filter("total_records > 0 OR visual = 'cards'").selectExpr(
        "page_state",
        "visual",
        "row_number() OVER (PARTITION BY page_state, visual ORDER BY place, label) AS entry_no",
        "* EXCEPT (page_state, visual, place, min_score, max_score)",
    )


def average_recent_scores(
    metrics: DataFrame, hospitals: DataFrame, as_of: datetime, days: int = 365
) -> DataFrame:
    """Compute the mean score per state and measure for results collected at or after `as_of` minus `days`."""
    cutoff = timestamp_literal(as_of - timedelta(days))
    collected_date = VISIT_METRICS.key("collected_on", metrics.columns)
    # Spark cannot push a TIMESTAMP_NTZ filter down to Parquet, so also filter on the stored date for data skipping.
    recent = metrics.filter(
        f"score IS NOT NULL AND collected_at >= {cutoff} AND {collected_date} >= CAST({cutoff} AS DATE)"
    )
    return (
        _pre_aggregate(metric_view(recent))
        .join(hospital_view(hospitals), "facility_id")
        .groupBy("state", "measure_id")
        .agg(
            *exprs(
                f"{ratio('sum(score_sum)', 'sum(scored)')} AS avg_score",
                "sum(scored) AS record_count",
            )
        )
    )


def compute_score_distribution(metrics: DataFrame) -> DataFrame:
    """Compute the exact five-number summary of each measure's scores."""
    quartiles = {"q1": 25, "median": 50, "q3": 75}
    agg_exprs = exprs(
        "max(size) AS scored_count",
        "min(score) AS min_score",
        *(
            f"CAST({interpolated_percentile('score', pct)} AS DECIMAL(10,4)) AS {name}"
            for name, pct in quartiles.items()
        ),
        "max(score) AS max_score",
    )
    return (
        compute_value_ranks(metric_view(metrics), ["measure_id"], "score", decimals=2)
        .groupBy("measure_id")
        .agg(*agg_exprs)
    )


def estimate_score_distribution_by_state(
    metrics: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Compute the five-number summary per measure and state, using approximate quartiles."""
    agg_exprs = exprs(
        "count(*) AS scored_count",
        "min(score) AS min_score",
        f"{approx_quantiles('score', 0.25, 0.5, 0.75)} AS quartiles",
        "max(score) AS max_score",
    )
    score_stats = (
        quality_view(metrics.filter("score IS NOT NULL"), hospitals)
        .groupBy("measure_id", "state")
        .agg(*agg_exprs)
    )
    quartiles = (
        f"quartiles[{index}] AS {name}"
        for index, name in enumerate(["q1", "median", "q3"])
    )
    return score_stats.selectExpr(
        "measure_id", "state", "scored_count", "min_score", *quartiles, "max_score"
    )


def estimate_coverage(metrics: DataFrame) -> DataFrame:
    """Estimate the distinct count of hospitals with dated scores per measure and period, per measure, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grains.
    """
    sketches = (
        metric_view(metrics.filter("score IS NOT NULL AND period_end IS NOT NULL"))
        .groupBy("measure_id", "period_end")
        .agg(
            *exprs(
                "count(*) AS scored", f"{distinct_sketch('facility_id')} AS facilities"
            )
        )
    )
    agg_exprs = exprs(
        "CASE grouping_id() WHEN 0 THEN 'measure_period' WHEN 1 THEN 'measure' ELSE 'all' END AS grain",
        "coalesce(sum(scored), 0) AS scored_count",
        "hll_sketch_estimate(hll_union_agg(facilities)) AS approx_hospitals",
    )
    rollup = (
        _append_null_row(sketches).rollup("measure_id", "period_end").agg(*agg_exprs)
    )
    return rollup.filter("scored_count > 0 OR grain = 'all'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def _pre_aggregate(metrics: DataFrame, *extra_keys: str) -> DataFrame:
    return metrics.groupBy("facility_id", "measure_id", *extra_keys).agg(
        *exprs(*_PARTIAL_AGGREGATES)
    )


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so a cube or rollup returns a grand total on empty input. Sums are unaffected."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )


def quality_report_pages(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    measure_ids: Sequence[str] = RETURN_MEASURES,
) -> DataFrame:
    """Return the data for the quality page's four visuals, nationally and for each state."""
    return build_quality_pages(
        *read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS), state, measure_ids
    )


def quality_measures(
    spark: SparkSession,
    data_dir: str,
    state: str | None = "CA",
    measure_ids: Sequence[str] = RETURN_MEASURES,
) -> DataFrame:
    """Return the quality page KPIs, filtered by state and measure."""
    return compute_quality_kpis(
        *read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS), state, measure_ids
    )


def quality_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the quality page KPIs as a cube over state and measure."""
    return build_quality_cube(*read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS))


def comparison_by_state(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    measure_ids: Sequence[str] = (),
) -> DataFrame:
    """Count each state's results that are better than, the same as or worse than the national benchmark."""
    return count_comparisons_by_state(
        *read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS), state, measure_ids
    )


def state_measure_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the mean score per state and measure over the last 365 days."""
    return average_recent_scores(
        *read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS), as_of
    )


def score_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact national minimum, quartiles and maximum of each measure's scores."""
    return compute_score_distribution(read_table(spark, data_dir, VISIT_METRICS))


def score_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the scores per measure and state, using approximate quartiles."""
    return estimate_score_distribution_by_state(
        *read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS)
    )


def measure_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hospitals with scores per measure and period, per measure, and overall."""
    return estimate_coverage(read_table(spark, data_dir, VISIT_METRICS))
