"""Finding strings within a small edit distance of each other, by segment partitioning, in SQL alone.

The method is Pass-Join (Li et al., 2011). A string is cut into `max_edits` + 1 segments, one of which must
survive the edits. Segments are indexed by the string's length and their number. A string probes, for every length
that a shorter partner could have, the few substrings where each segment could have ended up.

A segment that very many strings share, such as the start of a templated line, would pair them all up. Such a
*crowded* bucket is not joined. Its strings lose the shared segment, and what is left of them is partitioned again
within the bucket. That loses no pair, since all edits lie outside the segment. Where a template crowds several
buckets with the same strings, only one of them is followed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.functions.sql import exprs, let, comma_separated
from wardlake.operators.costly import filter_without_pushdown
from wardlake.operators.joins import join_lookup
from wardlake.operators.staging import stage

# The band of the distance table, with one carry bit, has to fit a 64-bit integer.
MAX_SUPPORTED_EDITS = 30


def find_similar_pairs(
    strings: DataFrame, max_edits: int, crowd: int = 512
) -> DataFrame:
    """The `earlier` and the `later` id, and the `distance`, of all rows (`id`, `value`) at most `max_edits` apart.

    A bucket is crowded when it indexes more than `crowd` strings. That only sizes the work and changes no result.
    """
    strings, entries = _partition_into_buckets(strings, max_edits, crowd)
    return _verify_candidates(
        entries.join(_alias_as_other(entries.filter("indexed")), "key"),
        strings,
        max_edits,
    )


def find_near_duplicate_ids(
    strings: DataFrame, max_edits: int, crowd: int = 512
) -> DataFrame:
    """The distinct `later` ids of `close_pairs`, found without listing the pairs of strings that are all alike.

    Each string is first verified against the earliest string of every bucket that it probes, which is linear.
    Only a string for which that finds no earlier partner meets the rest of its buckets.
    """
    strings, entries = _partition_into_buckets(strings, max_edits, crowd)
    leads = (
        entries.filter("indexed")
        .groupBy("key")
        .agg(expr("min(struct(id, parities)) AS lead"))
    )
    led = stage(
        join_lookup(
            entries, _alias_as_other(leads.select("key", "lead.*")), ["key"]
        ).filter("id <> other_id")
    )
    settled = stage(
        _verify_candidates(led, strings, max_edits).select("later").distinct()
    )

    followers = led.select(*entries.columns)
    unsettled = followers.join(settled, expr("id = later"), "left_anti")
    probing = unsettled.join(_alias_as_other(followers.filter("indexed")), "key")
    probed = unsettled.filter("indexed").join(
        _alias_as_other(followers.filter("NOT indexed")), "key"
    )
    further = _verify_candidates(
        probing.union(probed).filter("other_id < id"), strings, max_edits
    )
    return settled.union(further.select("later").distinct())


def with_probe_keys(strings: DataFrame, max_edits: int) -> DataFrame:
    """Add the `size` of each `value`, and `keys` for the substrings that it probes with, its own segments first.

    The segments' bounds are columns of their own. Spelled out in every key, they make the generated method too large
    for the JVM to compile.
    """
    bounds = {
        (shorter_by, number): (
            f"int({number} * bigint(size - {shorter_by}) div {max_edits + 1})"
            if number
            else "0"
        )
        for shorter_by in range(max_edits + 1)
        for number in range(max_edits + 2)
    }
    keys = []
    for shorter_by, number, shift in _probe_specs(max_edits):
        start, stop, partner = (
            f"bound_{shorter_by}_{at}" for at in (number, number + 1, max_edits + 1)
        )
        keys.append(
            f"xxhash64({partner}, {number}, substr(value, {start} + {shift + 1}, {stop} - {start}))"
        )
    sized = strings.selectExpr("*", "length(value) AS size")
    cut = sized.selectExpr(
        "*",
        *(f"{bound} AS bound_{by}_{number}" for (by, number), bound in bounds.items()),
    )
    return cut.selectExpr(*sized.columns, f"array({comma_separated(keys)}) AS keys")


def banded_distance(one: str, other: str, max_edits: int) -> str:
    """The edit distance of two strings in code points, or `max_edits` + 1 if it is larger.

    What they have in common at both ends is cut off first, by bisection.
    """
    shortest = "least(length(s.a), length(s.b))"
    steps = f"sequence(int(log2({shortest} + 1)), 0)"

    def common(end: str) -> str:
        longer = "n + shiftleft(1, step)"
        fits = f"{longer} <= {shortest} AND {end}(s.a, {longer}) = {end}(s.b, {longer})"
        return f"aggregate({steps}, 0, (n, step) -> IF({fits}, {longer}, n))"

    def both(template: str) -> str:
        return f"named_struct('a', {template.format('s.a')}, 'b', {template.format('s.b')})"

    whole = f"named_struct('a', {one}, 'b', {other})"
    tails = let("s", whole, let("head", common("left"), both("substr({0}, head + 1)")))
    cores = let(
        "s", tails, let("tail", common("right"), both("left({0}, length({0}) - tail)"))
    )
    characters = let("s", cores, both("regexp_extract_all({0}, '(?s).', 0)"))
    return f"least({let('s', characters, _band_score('s.a', 's.b', max_edits))}, {max_edits + 1})"


def _band_score(rows: str, columns: str, reach: int) -> str:
    """Hyyrö's (2003) bit-parallel distance of two arrays, within `reach` cells of the table's diagonal.

    For each column, one bit per cell of the band says where the table `rises` downwards, one where it `falls`,
    and one where a cell is `level` with its upper left neighbour. The score follows the diagonal that ends in the
    last cell. It never drops, so the work stops once it is over `reach`.
    """
    band = 2 ** (2 * reach + 1) - 1
    above = 2**reach - 1
    surplus = f"(size({rows}) - size({columns}))"
    equal = " | ".join(
        f"IF(get({rows}, t.done + {bit - reach}) = symbol, {2**bit}L, 0L)"
        for bit in range(2 * reach + 1)
    )
    level = f"((((equal & t.rises) + t.rises) ^ t.rises) | equal | t.falls) & {band}L"
    grew = "(t.falls | ~(level | t.rises))"
    advanced = f"""named_struct(
        'rises', ((level & t.rises) | ~(shiftright(level, 1) | {grew})) & {band}L,
        'falls', shiftright(level, 1) & {grew},
        'score', t.score + 1 - getbit(level, {reach} + {surplus}),
        'done', t.done + 1)"""
    start = f"named_struct('rises', {band ^ above}L, 'falls', {above}L, 'score', abs({surplus}), 'done', 0)"
    step = f"IF(t.score > {reach}, t, {let('equal', equal, let('level', level, advanced))})"
    return f"aggregate({columns}, {start}, (t, symbol) -> {step}).score"


def _probe_specs(max_edits: int) -> list[tuple[int, int, int]]:
    """For every probe, how much shorter the partner is, its segment's number, and that segment's shift.

    Some surviving segment, number i from 0, has at most i edits before it and at most `max_edits` - i behind it.
    That bounds how far it can have moved, counted from either end. The string's own segments come first.
    """
    return [
        (shorter_by, number, shift)
        for shorter_by in range(max_edits + 1)
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs)
        for number in range(abs(shift), max_edits + 1)
        if abs(shorter_by - shift) <= max_edits - number
    ]


def _partition_into_buckets(
    strings: DataFrame, max_edits: int, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """The strings, staged, and their entries in the buckets that are left once all crowded ones are split."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}")
    strings = stage(
        strings.selectExpr("id", "value", f"{_bigram_parities('value')} AS parities")
    )
    level = strings.selectExpr(
        "id", "parities", "value AS rest", "0L AS scope", "true AS indexed"
    )
    placed = []
    while True:
        entries = _bucket_entries(level, max_edits)
        # A bucket of empty segments cannot be split. It indexes strings of at most `max_edits` characters.
        sizes = entries.filter("indexed AND start < stop").groupBy("key").count()
        crowded = stage(sizes.filter(f"count > {crowd}").select("key"))
        placed.append(
            entries.join(crowded, "key", "left_anti").select(
                "key", "id", "parities", "indexed"
            )
        )
        if crowded.isEmpty():
            return strings, reduce(DataFrame.union, placed)
        followed = entries.join(
            _uncovered_keys(entries.join(crowded, "key"), max_edits), "key"
        )
        shortened = "concat(left(rest, start), substr(rest, stop + 1)) AS rest"
        level = stage(
            followed.selectExpr(
                "id", "parities", shortened, "key AS scope", "indexed"
            ).distinct()
        )


def _bucket_entries(level: DataFrame, max_edits: int) -> DataFrame:
    """One row for every bucket that a string probes, marked where the string is also `indexed` in it."""
    moves = comma_separated(f"struct{move}" for move in _probe_specs(max_edits))
    probes = level.selectExpr("*", "length(rest) AS size").selectExpr(
        "*", f"inline(array({moves})) AS (shorter_by, number, shift)"
    )
    start, stop = (
        f"int((number + {end}) * bigint(partner) div {max_edits + 1}) + shift"
        for end in (0, 1)
    )
    return (
        probes.selectExpr("*", "size - shorter_by AS partner")
        .selectExpr("*", f"{start} AS start", f"{stop} AS stop")
        .filter("partner >= 0 AND start >= 0 AND stop <= size")
        .selectExpr(
            "*",
            "xxhash64(scope, partner, number, substr(rest, start + 1, stop - start)) AS key",
        )
        .withColumn("indexed", expr("indexed AND shorter_by = 0 AND shift = 0"))
    )


def _uncovered_keys(entries: DataFrame, max_edits: int) -> DataFrame:
    """The buckets whose strings do not all meet in the bucket of a first or a last segment as well.

    Cutting a common start or end changes no distance, so that bucket finds all their pairs.
    """
    head = f"xxhash64(left(rest, partner div {max_edits + 1}))"
    tail = (
        f"xxhash64(right(rest, partner - {max_edits}L * partner div {max_edits + 1}))"
    )
    buckets = entries.groupBy("key", "number").agg(
        *exprs(
            f"min({head}) = max({head}) AS one_head",
            f"min({tail}) = max({tail}) AS one_tail",
        )
    )
    return stage(
        buckets.filter(
            f"number = 0 OR NOT (one_head OR one_tail AND number < {max_edits})"
        ).select("key")
    )


def _alias_as_other(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("key", "id AS other_id", "parities AS other_parities")


def _verify_candidates(
    meetings: DataFrame, strings: DataFrame, max_edits: int
) -> DataFrame:
    """The close pairs among strings that met in a bucket. Their parities spare most others the comparison."""
    likely = meetings.filter(
        f"id <> other_id AND bit_count(parities ^ other_parities) <= {4 * max_edits}"
    )
    pairs = likely.selectExpr(
        "least(id, other_id) AS earlier", "greatest(id, other_id) AS later"
    ).distinct()
    for side in ("earlier", "later"):
        pairs = pairs.join(
            strings.selectExpr(f"id AS {side}", f"value AS {side}_value"), side
        )
    measured = pairs.selectExpr(
        "*", f"{banded_distance('earlier_value', 'later_value', max_edits)} AS distance"
    )
    return filter_without_pushdown(
        measured, f"distance <= {max_edits}", "earlier", "later", "distance"
    )


def _bigram_parities(value: str) -> str:
    """64 bits, of which every pair of neighbouring characters flips one. An edit changes at most four."""
    bits = "transform(symbols, (symbol, i) -> shiftleft(1L, hash(symbol, get(symbols, i + 1))))"
    return let(
        "symbols",
        f"split({value}, '')",
        f"aggregate({bits}, 0L, (parities, bit) -> parities ^ bit)",
    )
