"""National and per-hospital score trends across reporting periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.aggregates import mean, ratio
from wardlake.functions.sql import exprs
from wardlake.plans.views import metric_view, filtered_views
from wardlake.schemas import HOSPITALS, VISIT_METRICS
from wardlake.sources.tables import read_table, read_tables

QUARTER_DAYS = 91


def compute_national_score_trend(
    metrics: DataFrame,
    hospitals: DataFrame,
    state: str | None = None,
    measure_ids: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean score per measure and period for known hospitals, optionally filtered by state and measure.

    All results are weighted equally. They are pre-aggregated by facility to reduce skew in the join.
    """
    metrics, hospitals = filtered_views(
        metrics.filter("period_end IS NOT NULL"), hospitals, state, measure_ids
    )
    partial_aggs = metrics.groupBy("facility_id", "measure_id", "period_end").agg(
        *exprs("count(*) AS records", "count(score) AS scored", "sum(score) AS total")
    )
    agg_exprs = exprs(
        "sum(records) AS record_count",
        "sum(scored) AS scored_count",
        f"{ratio('sum(total)', 'sum(scored)')} AS avg_score",
    )
    return (
        partial_aggs.join(hospitals, "facility_id", "left_semi")
        .groupBy("measure_id", "period_end")
        .agg(*agg_exprs)
    )


def compute_hospital_score_trend(metrics: DataFrame) -> DataFrame:
    """Compute the mean score per hospital, measure and period, along with the previous scored period's mean."""
    # Aggregating first limits the window to one row per period, regardless of a hospital's result count.
    window_spec = "OVER (PARTITION BY facility_id, measure_id ORDER BY period_end)"
    return _aggregate_period_scores(metrics).selectExpr(
        "*",
        f"lag(period_end) {window_spec} AS previous_period_end",
        f"lag(avg_score) {window_spec} AS previous_avg_score",
    )


def forecast_scores(
    metrics: DataFrame, days_ahead: int = QUARTER_DAYS, min_periods: int = 3
) -> DataFrame:
    """Forecast scores per hospital and measure by least-squares linear regression on the period means.

    The fit runs as an aggregation, so no time series is collected.
    """
    epoch_day = "unix_date(period_end)"
    regressions = (
        _aggregate_period_scores(metrics)
        .groupBy("facility_id", "measure_id")
        .agg(
            *exprs(
                "count(*) AS periods",
                "max(period_end) AS last_period_end",
                f"regr_slope(avg_score, {epoch_day}) AS slope",
                f"avg({epoch_day}) AS middle_day",
                "avg(avg_score) AS middle_score",
            )
        )
    )
    forecast = f"middle_score + slope * (unix_date(last_period_end) + {days_ahead:d} - middle_day)"
    return regressions.filter(f"periods >= {min_periods:d}").selectExpr(
        "* EXCEPT (slope, middle_day, middle_score)",
        "round(slope * 365, 6) AS slope_per_year",
        f"round({forecast}, 6) AS forecast_score",
    )


def _aggregate_period_scores(metrics: DataFrame) -> DataFrame:
    return (
        metric_view(metrics.filter("score IS NOT NULL AND period_end IS NOT NULL"))
        .groupBy("facility_id", "measure_id", "period_end")
        .agg(*exprs("count(*) AS record_count", f"{mean('score')} AS avg_score"))
    )


def score_trend_by_period(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    measure_ids: Sequence[str] = (),
) -> DataFrame:
    """Return the national mean score per measure and reporting period."""
    return compute_national_score_trend(
        *read_tables(spark, data_dir, VISIT_METRICS, HOSPITALS), state, measure_ids
    )


def hospital_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return period-over-period scores per hospital and measure."""
    return compute_hospital_score_trend(read_table(spark, data_dir, VISIT_METRICS))


def score_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual trend and next-quarter score forecast per hospital and measure."""
    return forecast_scores(read_table(spark, data_dir, VISIT_METRICS))
