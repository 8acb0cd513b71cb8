"""Threshold alerts over sliding windows of telemetry samples, grouped into alert episodes."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from wardlake.functions.sql import exprs, is_in, case_when
from wardlake.functions.times import MINUTE, floor_time
from wardlake.plans.monitoring.charts import (
    SERIES_KEY,
    WINDOW_MINUTES,
    get_valid_samples,
)
from wardlake.schemas import DB_TELEMETRY
from wardlake.sources.tables import read_table


@dataclass(frozen=True)
class AlertRule:
    """A threshold rule that is breached when the mean or sum of a window's readings exceeds `threshold`."""

    statistic: Literal["mean", "sum"]
    threshold: float
    severity: int


# Alert rules applied to each database, keyed by metric. Severity 1 is the most urgent.
ALERT_RULES = {
    "cpu_percent": AlertRule("mean", threshold=80, severity=2),
    "connection_failed": AlertRule("sum", threshold=10, severity=2),
    "deadlock": AlertRule("sum", threshold=0, severity=1),
}


def find_breaches(
    valid_samples: DataFrame,
    rules: Mapping[str, AlertRule] = ALERT_RULES,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Return the sliding windows that breach a rule, given the output of `get_valid_samples`.

    A window starts at every whole minute. Samples are pre-aggregated per minute, so only those aggregates
    are replicated across the overlapping windows.
    """
    per_minute = (
        valid_samples.filter(is_in("metric", rules))
        .groupBy(*exprs(*SERIES_KEY, f"{floor_time('sampled_at', MINUTE)} AS minute"))
        .agg(*exprs("sum(reading) AS total", "count(*) AS samples"))
    )
    windows = per_minute.groupBy(
        *SERIES_KEY, window("minute", f"{window_minutes} minutes", "1 minute")
    ).agg(*exprs("sum(total) AS total", "sum(samples) AS samples"))
    return filter_breaching_windows(
        windows.selectExpr("*", "window.start AS window_start"), rules
    )


def filter_breaching_windows(
    windows: DataFrame, rules: Mapping[str, AlertRule]
) -> DataFrame:
    """Return the windows that breach their metric's rule. Requires `total` and `samples` columns."""
    statistic_exprs = {"mean": "total / samples", "sum": "total"}
    alert_value = case_when(
        "metric",
        {metric: statistic_exprs[rule.statistic] for metric, rule in rules.items()},
    )
    threshold = case_when(
        "metric", {metric: rule.threshold for metric, rule in rules.items()}
    )
    severity = case_when(
        "metric", {metric: rule.severity for metric, rule in rules.items()}
    )
    return windows.filter(f"{alert_value} > {threshold}").selectExpr(
        *SERIES_KEY,
        "window_start",
        f"{alert_value} AS alert_value",
        "samples",
        f"{severity} AS severity",
    )


def merge_breaches_into_episodes(
    breaches: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Merge consecutive breaching windows (starting one minute apart) into alert episodes.

    An episode fires when its first window ends, and resolves when the next non-breaching window ends.
    """
    # Gaps and islands: the window start minus the row number is constant within an episode.
    # Each partition of the window function has at most one row per minute.
    row_number_expr = (
        "row_number() OVER (PARTITION BY resource, metric ORDER BY window_start)"
    )
    episode_windows = breaches.selectExpr(
        "*", f"window_start - {row_number_expr} * INTERVAL 1 MINUTE AS episode"
    )
    aggregates = exprs(
        f"min(window_start) + INTERVAL {window_minutes:d} MINUTES AS fired_at",
        f"max(window_start) + INTERVAL {window_minutes + 1:d} MINUTES AS resolved_at",
        "count(*) AS windows",
        "max(alert_value) AS peak_value",
        "min(severity) AS severity",
    )
    return (
        episode_windows.groupBy(*SERIES_KEY, "episode").agg(*aggregates).drop("episode")
    )


def db_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's alert episodes with the times they fired and resolved."""
    return merge_breaches_into_episodes(
        find_breaches(get_valid_samples(read_table(spark, data_dir, DB_TELEMETRY)))
    )
