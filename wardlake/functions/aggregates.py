"""Means, percentages and approximate aggregates. Means use exact sums, so they are independent of partitioning."""


def ratio(total: str, count: str) -> str:
    """Divide an exact total by a count, returning a double, or null if the count is 0."""
    return f"try_divide(CAST({total} AS DOUBLE), {count})"


def mean(column: str) -> str:
    """Return the unrounded mean of the non-null values."""
    return ratio(f"sum({column})", f"count({column})")


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def rounded_rating(
    total: str = "sum(overall_rating)", count: str = "count(overall_rating)"
) -> str:
    """Return the mean rating to two decimal places. Decimal division ensures that a mean such as 3.005 rounds up."""
    return (
        f"try_cast(try_divide(CAST({total} AS DECIMAL(20,0)), {count}) AS DECIMAL(4,2))"
    )


def approx_quantiles(column: str, *probabilities: float) -> str:
    """Return approximate quantiles as an array of doubles, with a rank error of at most 0.1%."""
    return f"percentile_approx(CAST({column} AS DOUBLE), array({', '.join(map(str, probabilities))}), 1000)"


def distinct_sketch(column: str) -> str:
    """Build a mergeable HyperLogLog sketch of the distinct values (at most 16 KB, 0.8% standard error).

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return f"hll_sketch_agg(xxhash64({column}), 14)"
