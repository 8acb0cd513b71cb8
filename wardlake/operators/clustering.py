"""Deterministic one-dimensional k-means with a provable approximation bound.

Spark aggregates the values into a few hundred narrow bins, each with a count, mean and sum of squared errors
(SSE). Dynamic programming then finds the optimal partition of the bins into contiguous clusters. If the
within-bin SSE is at most 1% of the clustering's total SSE, the result is within a factor of 1.25 of the optimal
clustering of the raw values. Spark repeatedly splits the bin with the highest SSE until that condition holds.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from wardlake.functions.sql import exprs

BINS_PER_SPLIT = 256
_MAX_WITHIN_BIN_SSE_RATIO = 0.01


@dataclass(frozen=True)
class _Bin:
    low: float
    high: float
    size: int
    mean: float
    scatter: float


def find_cluster_lower_bounds(
    df: DataFrame, column: str, n_clusters: int
) -> list[float]:
    """Cluster a column of finite doubles and return each cluster's minimum value, in ascending order.

    If there are fewer distinct values than `n_clusters`, each value forms its own cluster.
    """
    values = df.selectExpr(f"{column} AS value").filter("value IS NOT NULL")
    bins = _collect_bin_stats(values.selectExpr("value", "0 AS cell"))
    while True:
        lower_bounds, total_sse = _find_optimal_breaks(bins, n_clusters)
        splittable_bins = [bin_ for bin_ in bins if bin_.low < bin_.high]
        within_tolerance = (
            sum(bin_.scatter for bin_ in splittable_bins)
            <= _MAX_WITHIN_BIN_SSE_RATIO * total_sse
        )
        if not splittable_bins or (
            within_tolerance and len(lower_bounds) == n_clusters
        ):
            return lower_bounds
        index = bins.index(max(splittable_bins, key=lambda bin_: bin_.scatter))
        bins[index : index + 1] = _split_bin(values, bins[index])


def _split_bin(values: DataFrame, bin_: _Bin) -> list[_Bin]:
    value = col("value")
    bin_index = floor((value - bin_.low) / (bin_.high - bin_.low) * BINS_PER_SPLIT)
    return _collect_bin_stats(
        values.filter(value.between(bin_.low, bin_.high)).withColumn("cell", bin_index)
    )


def _collect_bin_stats(values: DataFrame) -> list[_Bin]:
    """Collect per-bin statistics to the driver (at most BINS_PER_SPLIT + 1 rows)."""
    agg_exprs = exprs(
        "min(value)",
        "max(value)",
        "count(*)",
        "avg(value)",
        "var_pop(value) * count(*)",
    )
    rows = values.groupBy("cell").agg(*agg_exprs).collect()
    return sorted((_Bin(*row[1:]) for row in rows), key=lambda bin_: bin_.low)


def _find_optimal_breaks(
    bins: list[_Bin], n_clusters: int
) -> tuple[list[float], float]:
    """Return the cluster lower bounds and total SSE for the optimal partition of the bins."""
    n_bins = len(bins)
    segment_sse = _segment_sse_matrix(bins)
    # min_sse[end] is the minimum SSE of bins[:end] using the number of clusters assigned so far.
    min_sse = np.append(0.0, np.full(n_bins, np.inf))
    backpointers = []
    for _ in range(min(n_clusters, n_bins)):
        candidate_sse = min_sse[:, None] + segment_sse
        backpointers.append(candidate_sse.argmin(axis=0))
        min_sse = candidate_sse.min(axis=0)
    lower_bounds, end = [], n_bins
    for best_starts in reversed(backpointers):
        end = best_starts[end]
        lower_bounds.insert(0, bins[end].low)
    return lower_bounds, float(min_sse[n_bins]) + sum(bin_.scatter for bin_ in bins)


def _segment_sse_matrix(bins: list[_Bin]) -> np.ndarray:
    """Build a matrix where [start, end] is the between-bin SSE of bins[start:end], or infinity if that is empty."""
    sizes = np.array([bin_.size for bin_ in bins], dtype=float)
    means = np.array([bin_.mean for bin_ in bins])
    sse = np.full((len(bins) + 1, len(bins) + 1), np.inf)
    for start in range(len(bins)):
        # Shift by the segment's first mean for numerical stability when its values are very close together.
        weights = sizes[start:]
        distances = means[start:] - means[start]
        first_moment = np.cumsum(weights * distances)
        second_moment = np.cumsum(weights * distances**2)
        sse[start, start + 1 :] = second_moment - first_moment**2 / np.cumsum(weights)
    return sse
