"""Rejecting documents whose statistics are multivariate outliers for their language and source.

Two base rules come first: a document needs 20 words, and at most 30% of them may lie in repeated passages. The
others are described by six transformed statistics, and measured by their Mahalanobis distance from a robust
estimate of what is usual in their cohort. All of it is SQL; no Python runs on the executors.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlake.functions.sql import let
from wardlake.llm.corpus import WORD_PATTERN, repeat_documents
from wardlake.llm.robust import chi2_quantile, fit_mcd, squared_distance
from wardlake.operators.staging import stage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Lengths are logged and rare-event rates rooted, which evens out their spread.
FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "symbol_rate": "sqrt(n_symbols / word_chars)",
    "capital_rate": "sqrt(n_capitals / word_chars)",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
    "stutter_share": "n_stutters / n_words",
}

# For each feature, a difference that is unremarkable even in a cohort where all documents are alike.
STDDEV_FLOORS = {
    "word_length": 0.1,
    "symbol_rate": 0.04,
    "capital_rate": 0.06,
    "dup_line_share": 0.15,
    "repeat_share": 0.1,
    "stutter_share": 0.05,
}

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_CONTENT_HASH = "xxhash64(text, to_json(array(lang, source)))"


def evaluate_quality(
    docs: DataFrame,
    false_alarm_rate: float = 1e-4,
    support: float = 0.75,
    min_cohort: int = 50,
    floors: Mapping[str, float] = STDDEV_FLOORS,
) -> DataFrame:
    """For each row of `docs`: `doc_id`, its statistics, `base_failed`, `kept`, `distance` and `content_hash`.

    A document is rejected beyond the distance that a share `false_alarm_rate` of a normal cohort would exceed.
    The estimate withstands a share of 1 - `support` of junk. It rests on all documents that pass the base rules,
    with copies counted once. A source with fewer than `min_cohort` of those in a language is judged against that
    whole language. If that is too small as well, it is judged against the whole corpus, however small that is. So
    `distance` is null only where a base rule fails.

    Null and empty texts have no words and fail. A null language or source is a cohort like any other. Rows are
    judged one by one, so ids may be null and rows may repeat. Texts of any length are taken whole, further
    columns are ignored, and an empty table gives an empty result.
    """
    measured = stage(text_statistics(docs))
    features = [f"IF(base_failed, NULL, {FEATURES[name]}) AS {name}" for name in floors]
    described = measured.selectExpr("*", *features)
    points = (
        described.filter("NOT base_failed")
        .select("own_cohort", "wider_cohort", "content_hash", *floors)
        .distinct()
    )
    model = _fit_cohort_models(stage(points), floors, support, min_cohort)

    cutoff = chi2_quantile(1 - false_alarm_rate, len(floors))
    return (
        described.join(
            model.selectExpr("cohort AS own_cohort", "cohort AS fitted"),
            "own_cohort",
            "left",
        )
        .selectExpr("*", "coalesce(fitted, wider_cohort) AS cohort")
        .join(model, "cohort", "left")
        .selectExpr("*", f"{squared_distance(list(floors))} AS squared")
        .selectExpr(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            f"NOT base_failed AND coalesce(squared <= {cutoff}D, true) AS kept",
            "round(sqrt(abs(squared)), 4) AS distance",
            "content_hash",
        )
    )


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of `docs` that their verdicts from `judge_quality` keep, with all their columns unchanged."""
    rejected = (
        verdicts.filter("NOT kept")
        .selectExpr("doc_id", "content_hash", "0 AS copies")
        .distinct()
    )
    return repeat_documents(docs, stage(rejected), _CONTENT_HASH)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Every document's counts and cohorts, and whether it fails a base rule.

    `word_chars` counts the code points in words, `n_symbols` those of ``#*$%&|<>``, and `n_capitals` the upper-case
    letters. `n_lines` counts lines with a word, and `n_dup_lines` those of them that equal an earlier one.
    `n_repeat_words` counts the words in windows that the text has more than once, the first time included.
    `n_stutters` counts the words that equal the one before.
    """
    split = docs.selectExpr(
        "doc_id",
        f"{_CONTENT_HASH} AS content_hash",
        "to_json(array(lang, source)) AS own_cohort",
        "to_json(array(lang)) AS wider_cohort",
        "coalesce(text, '') AS text",
    ).selectExpr(
        "*",
        f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN}) AS lines",
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    }
    counted = split.selectExpr(
        "*", *(f"CAST({count} AS BIGINT) AS {name}" for name, count in counts.items())
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return counted.drop("text", "words", "lines").selectExpr(
        "*", f"{failed} AS base_failed"
    )


def _fit_cohort_models(
    points: DataFrame, floors: Mapping[str, float], support: float, min_cohort: int
) -> DataFrame:
    """The estimate of every cohort that is large enough, and that of the whole corpus for each other language."""
    in_cohorts = points.selectExpr(
        "explode(array(own_cohort, wider_cohort)) AS cohort", *floors
    )
    model = fit_mcd(in_cohorts, floors, support, min_cohort)
    rare = stage(
        points.selectExpr("wider_cohort AS cohort")
        .distinct()
        .join(model, "cohort", "left_anti")
    )
    if rare.isEmpty():
        return model
    corpus = fit_mcd(
        points.selectExpr("'corpus' AS cohort", *floors), floors, support, min_points=1
    )
    return model.unionByName(rare.crossJoin(corpus.drop("cohort").hint("broadcast")))


def _count_repeated_words(words: str) -> str:
    """Sort the windows, take those that equal a neighbour, and add up what each covers before the next starts."""
    ranked = "sort_array(transform(windows, (phrase, start) -> named_struct('phrase', phrase, 'start', start)))"
    twins = "filter(ranked, (w, i) -> w.phrase = get(ranked, i - 1).phrase OR w.phrase = get(ranked, i + 1).phrase)"
    spans = f"transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WINDOW}))"
    covered = let(
        "starts",
        f"sort_array({twins}.start)",
        f"aggregate({spans}, 0, (total, span) -> total + span)",
    )
    counted = f"IF(size(array_distinct(windows)) = size(windows), 0, {let('ranked', ranked, covered)})"
    return f"IF(size({words}) <= {REPEAT_WINDOW}, 0, {let('windows', _window_hashes(words), counted)})"


def _window_hashes(words: str) -> str:
    """A 64-bit hash of every window. Two hashes make one of up to twice the width, so few passes are needed."""
    hashes, width = words, 1
    while shift := min(width, REPEAT_WINDOW - width):
        halves = f"slice(h, 1, size(h) - {shift}), slice(h, {shift + 1}, size(h))"
        hashes = let("h", hashes, f"zip_with({halves}, (a, b) -> xxhash64(a, b))")
        width = width + shift
    return hashes
