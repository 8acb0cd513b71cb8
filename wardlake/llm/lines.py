"""Remove exact and near-duplicate lines across the corpus, implemented entirely in Spark SQL.

Lines are shuffled as segment hashes rather than text. Exact duplicates are collapsed first, so even a line that
appears in a third of all documents is a single row downstream. Text is fetched for the edit distance join only for
lines whose probe keys match another line's segment.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.functions.sql import exprs
from wardlake.llm.corpus import WORD_PATTERN, prepare_document_join, select_texts
from wardlake.llm.edit_join import find_near_duplicate_ids, with_probe_keys
from wardlake.operators.joins import join_lookup
from wardlake.operators.staging import stage


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, skew_threshold: int = 512
) -> DataFrame:
    """Remove every line that equals an earlier line or is within `max_edits` character edits of one.

    Lines are split on line feeds and ordered by `doc_id`, then line number. They are compared against the input, so
    the earlier line may itself be removed. Lines under `min_length` characters must match exactly, since two edits can
    change their meaning. Blank lines are always kept. For `skew_threshold`, see `edit_join.find_similar_pairs`.

    Returns one row per input row with `doc_id`, the deduplicated `text`, `n_lines`, and the removed line counts
    `n_exact` and `n_near`. Null text is treated as empty, which counts as one blank line. Rows with a null id are
    excluded from matching and keep all their lines. Duplicate rows get the same result. Texts and lines are never
    truncated, extra columns are ignored, and empty input yields an empty result.
    """
    split_docs = select_texts(docs).selectExpr("doc_id", r"split(text, '\n') AS lines")
    first_occurrences = stage(
        _first_occurrences(
            split_docs.filter("doc_id IS NOT NULL"), max_edits, min_length
        )
    )
    candidates = split_docs.join(
        prepare_document_join(
            _find_candidate_lines(first_occurrences.filter("editable"), max_edits)
        ),
        "doc_id",
    ).selectExpr(
        "inline(transform(numbers, line_no -> named_struct("
        "'id', named_struct('doc_id', doc_id, 'line_no', line_no), 'value', get(lines, line_no))))"
    )
    near_duplicates = find_near_duplicate_ids(
        candidates.distinct(), max_edits, skew_threshold
    ).selectExpr("later.*", "true AS near")
    line_numbers_by_doc = (
        first_occurrences.selectExpr("doc_id", "line_no", "false AS near")
        .union(stage(near_duplicates))
        .groupBy("doc_id")
        .agg(
            *exprs(
                "collect_set(line_no) AS firsts",
                "collect_set(IF(near, line_no, NULL)) AS nears",
            )
        )
    )
    exempt_lines_expr = f"filter(sequence(0, size(lines) - 1), i -> doc_id IS NULL OR NOT lines[i] RLIKE {WORD_PATTERN})"
    return (
        split_docs.join(line_numbers_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "lines",
            f"concat({exempt_lines_expr}, coalesce(firsts, array())) AS unrepeated",
            "coalesce(nears, array()) AS nears",
        )
        .selectExpr(
            "doc_id",
            r"concat_ws('\n', transform(sort_array(array_except(unrepeated, nears)), i -> get(lines, i))) AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(unrepeated)) AS n_exact",
            "bigint(size(nears)) AS n_near",
        )
    )


def _first_occurrences(
    split_docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the first occurrence of each distinct line. Segments cover the whole line, so `keys` identifies it."""
    # Use an outer explode: otherwise Spark adds a filter that splits every text two more times.
    lines = split_docs.selectExpr(
        "doc_id", "posexplode_outer(lines) AS (line_no, value)"
    ).filter(f"value RLIKE {WORD_PATTERN}")
    keys_expr = f"IF(size >= {min_length}, keys, array(xxhash64(size, value)))"
    keyed_lines = with_probe_keys(lines, max_edits).selectExpr(
        "doc_id",
        "line_no",
        "xxhash64(value) AS digest",
        f"size >= {min_length} AS editable",
        f"{keys_expr} AS keys",
    )
    first_occurrences = keyed_lines.groupBy("digest", "editable", "keys").agg(
        expr("min(struct(doc_id, line_no)) AS place")
    )
    return first_occurrences.selectExpr("place.*", "editable", "keys")


def _find_candidate_lines(first_occurrences: DataFrame, max_edits: int) -> DataFrame:
    """Return, per document, the `numbers` of the lines on either side of a probe match with another line."""
    segment_index = (
        first_occurrences.selectExpr(
            "doc_id", "line_no", f"explode(slice(keys, 1, {max_edits + 1})) AS key"
        )
        .groupBy("key")
        .agg(
            *exprs(
                "count(*) = 1 AS lone",
                "max(doc_id) AS lone_doc",
                "max(line_no) AS lone_line",
            )
        )
    )
    # Lines sharing a bucket all probe it. Only a singleton bucket's line must be emitted by the lines that match it.
    hits = join_lookup(
        first_occurrences.selectExpr("doc_id", "line_no", "explode(keys) AS key"),
        segment_index,
        ["key"],
    ).filter("NOT (lone AND doc_id = lone_doc AND line_no = lone_line)")
    both_sides_expr = "stack(2, doc_id, line_no, IF(lone, lone_doc, doc_id), IF(lone, lone_line, line_no)) AS (doc_id, line_no)"
    return stage(
        hits.selectExpr(both_sides_expr)
        .groupBy("doc_id")
        .agg(expr("collect_set(line_no) AS numbers"))
    )
