"""Minimum-covariance-determinant estimates for any number of cohorts at once, in SQL alone.

The estimate of a cohort is the mean and covariance of its most concentrated share of points. It is found by the
concentration steps of Rousseeuw and Van Driessen (1999), from a start at the medians and quartiles. A step needs
the points that are closest under the last estimate. Rather than sorting a cohort, it sums the points' moments
per thin *shell* of distance, and takes shells from the inside out. That is one map-side aggregation, so a cohort
may be of any size.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.functions.sql import exprs, comma_separated
from wardlake.operators.staging import stage

_BINS_PER_LOG_UNIT = 32
_MIN_IMPROVEMENT = 0.01
_REWEIGHTED_SHARE = 0.975

# The distance between the quartiles of the standard normal distribution.
_NORMAL_IQR = 1.349


def fit_mcd(
    points: DataFrame, floors: Mapping[str, float], support: float, min_points: int
) -> DataFrame:
    """For each `cohort` of at least `min_points` points, its robust `centre` and its `precision` matrix.

    `floors` names the coordinates. Each has a standard deviation that is added to the estimated one, since a
    coordinate that is the same for most points would otherwise make every other point infinitely distant.
    `support` is the share of points that the determinant is minimised over. Steps are taken until none lowers any
    determinant by a hundredth; a last one takes in all points that the estimate then finds ordinary.
    """
    model = _initial_estimate(points, floors, min_points)
    inside = "sum(n) OVER (PARTITION BY cohort ORDER BY shell) - n"
    innermost = f"greatest(0, least(1, (ceil({support} * sum(n) OVER (PARTITION BY cohort)) - ({inside})) / n))"
    while not model.filter("improving").isEmpty():
        model = _refit(points, model, floors, innermost, support)
    ordinary = f"IF(shell <= {_distance_bin(chi2_quantile(_REWEIGHTED_SHARE, len(floors)))}, 1, {innermost})"
    return _refit(points, model, floors, ordinary, _REWEIGHTED_SHARE).select(
        "cohort", "centre", "precision"
    )


def squared_distance(coordinates: list[str]) -> str:
    """The squared Mahalanobis distance of a point that has its cohort's `centre` and `precision` beside it."""
    offsets = [f"({name} - centre[{i}])" for i, name in enumerate(coordinates)]
    return " + ".join(
        f"{1 if i == j else 2} * precision[{i}][{j}] * {offsets[i]} * {offsets[j]}"
        for i in range(len(offsets))
        for j in range(i + 1)
    )


def chi2_cdf(value: float, degrees: int) -> float:
    """The chi-squared distribution function, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def chi2_quantile(share: float, degrees: int) -> float:
    """The inverse of `chi2_cdf`, by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi2_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _initial_estimate(
    points: DataFrame, floors: Mapping[str, float], min_points: int
) -> DataFrame:
    # Rounded to a tenth of its floor, a coordinate has few values, so its exact quartiles need little memory.
    quartiles = (
        f"percentile(rint({name} / {floor / 10}D) * {floor / 10}D, array(0.25, 0.5, 0.75)) AS {name}"
        for name, floor in floors.items()
    )
    cohorts = (
        points.groupBy("cohort")
        .agg(*exprs("count(*) AS n", *quartiles))
        .filter(f"n >= {min_points}")
    )
    variances = {
        name: f"pow(({name}[2] - {name}[0]) / {_NORMAL_IQR}, 2)" for name in floors
    }
    scatter = [
        [variances[row] if row == column else "0D" for column in floors]
        for row in floors
    ]
    return _invert_scatter(
        cohorts, [f"{name}[1]" for name in floors], scatter, floors, "true"
    )


def _refit(
    points: DataFrame,
    model: DataFrame,
    floors: Mapping[str, float],
    taken: str,
    share: float,
) -> DataFrame:
    """Estimate again from the part `taken` of each shell. Of a normal distribution, those hold the given share."""
    names = list(floors)
    moments = {f"sum_{i}": name for i, name in enumerate(names)}
    moments |= {
        f"sum_{i}_{j}": f"{names[i]} * {names[j]}"
        for i in range(len(names))
        for j in range(i + 1)
    }
    state = ["cohort", "log_determinant", "improving"]
    shells = (
        points.join(model, "cohort")
        .groupBy(*state, expr(f"{_distance_bin(squared_distance(names))} AS shell"))
        .agg(
            *exprs(
                "count(*) AS n",
                *(f"sum({value}) AS {name}" for name, value in moments.items()),
            )
        )
    )
    means = (
        shells.selectExpr("*", f"CAST({taken} AS DOUBLE) AS taken")
        .groupBy(*state)
        .agg(
            *exprs(
                *(f"sum(taken * {name}) / sum(taken * n) AS {name}" for name in moments)
            )
        )
    )
    # The inner share of a normal distribution has a covariance that is too small by this factor.
    consistency = share / chi2_cdf(chi2_quantile(share, len(names)), len(names) + 2)
    places = range(len(names))
    scatter = [
        [
            f"{consistency}D * (sum_{max(i, j)}_{min(i, j)} - sum_{i} * sum_{j})"
            for j in places
        ]
        for i in places
    ]
    improving = (
        f"improving AND log_determinant - swept.log_determinant > {_MIN_IMPROVEMENT}"
    )
    return _invert_scatter(
        means, [f"sum_{i}" for i in places], scatter, floors, improving
    )


def _distance_bin(squared: str | float) -> str:
    return f"floor({_BINS_PER_LOG_UNIT} * ln(0.01D + {squared}))"


def _invert_scatter(
    cohorts: DataFrame,
    centre: list[str],
    scatter: list[list[str]],
    floors: Mapping[str, float],
    improving: str,
) -> DataFrame:
    """Add the floors and invert by Gauss-Jordan sweeps, whose pivots multiply to the determinant."""
    rows = (
        f"array({comma_separated(f'{cell} + {floor**2}D' if i == j else cell for j, cell in enumerate(row))})"
        for i, (row, floor) in enumerate(zip(scatter, floors.values()))
    )
    swept = f"""aggregate(
        sequence(0, {len(floors) - 1}),
        named_struct('cells', array({comma_separated(rows)}), 'log_determinant', 0D),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (line, i) -> transform(line, (cell, j) -> CASE
                WHEN i = k THEN IF(j = k, 1, cell) / m.cells[k][k]
                WHEN j = k THEN -cell / m.cells[k][k]
                ELSE cell - line[k] * m.cells[k][j] / m.cells[k][k] END)),
            'log_determinant', m.log_determinant + ln(m.cells[k][k])))"""
    return stage(
        cohorts.selectExpr("*", f"{swept} AS swept").selectExpr(
            "cohort",
            f"array({comma_separated(centre)}) AS centre",
            "swept.cells AS precision",
            "swept.log_determinant",
            f"{improving} AS improving",
        )
    )
