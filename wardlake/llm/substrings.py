"""Remove substrings that already occur in an earlier document, using seed-and-extend matching.

*Seed.* For each window of `min_words` words, winnowing (Schleimer et al., 2003) selects the n-gram of
`anchor_words` words with the smallest hash as its anchor. Identical windows select the same anchor, so no duplicate
is missed. Adjacent windows usually share an anchor, so only about one word in five is shuffled. A seed is one
occurrence of an anchor, and its `reach` is the run of consecutive windows that selected it.

*Extend.* Each seed is joined to the first occurrence of its anchor. If their reaches are equal, the whole run
matches, which resolves the interior of every long duplicate. Otherwise, the best match may be any earlier
occurrence. To avoid an all-pairs comparison, each unresolved seed is extended left and right into all of its
windows of `min_words` words, and those windows are matched by hash.

Overlapping matches are then merged into maximal duplicate spans. Texts are compared by two 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.functions.sql import exprs
from wardlake.llm.batches import expand_groups, map_texts
from wardlake.llm.corpus import select_texts
from wardlake.llm.words import TokenizedTexts, tokenize, ngram_hashes
from wardlake.operators.joins import join_lookup
from wardlake.operators.staging import stage

_SEED_SCHEMA = "anchor bigint, reach bigint, doc_id bigint, start int, n_windows int"
_EXTENDED_SEED_SCHEMA = "anchor bigint, grown bigint, doc_id bigint, start int"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, repeats array<struct<start int, stop int>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_words`, `n_removed`, and `repeats`, the
    maximal duplicate spans as zero-based word ranges. Each span is removed with its trailing whitespace; all other
    whitespace is preserved. Duplicates are detected on the original input, and those confined to one document are kept.

    Null text is treated as empty. Rows with a null id are excluded from matching. Duplicate rows each get the
    same result. Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts = select_texts(docs)
    matches = _find_duplicate_runs(
        texts.filter("doc_id IS NOT NULL"), min_words, anchor_words
    )
    return map_texts(
        texts.join(_group_runs_by_document(matches), "doc_id", "left"),
        partial(_remove_spans, min_words),
        _RESULT_SCHEMA,
    )


def _find_duplicate_runs(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Find runs of windows (`start`, `n_windows`) that also occur in an earlier document."""
    seeds = map_texts(
        texts, partial(_build_seeds, min_words, anchor_words), _SEED_SCHEMA
    )
    anchors = stage(
        _find_shared_keys(
            seeds,
            ["anchor"],
            "min_by(reach, doc_id) AS first_reach",
            "min(reach) <> max(reach) AS varies",
        )
    )
    hits = seeds.join(anchors, "anchor").withColumn(
        "whole", expr("doc_id > first_doc AND reach = first_reach")
    )
    hits = stage(
        hits.filter("whole OR varies").select("doc_id", "start", "n_windows", "whole")
    )

    unresolved = texts.join(_group_runs_by_document(hits.filter("NOT whole")), "doc_id")
    extended = stage(
        map_texts(
            unresolved,
            partial(_extend_seeds, min_words, anchor_words),
            _EXTENDED_SEED_SCHEMA,
        )
    )
    matches = join_lookup(
        extended, _find_shared_keys(extended, ["anchor", "grown"]), ["anchor", "grown"]
    ).filter("doc_id > first_doc")
    return (
        hits.filter("whole")
        .drop("whole")
        .unionByName(matches.selectExpr("doc_id", "start", "1 AS n_windows"))
    )


def _find_shared_keys(df: DataFrame, keys: list[str], *extra_aggs: str) -> DataFrame:
    """Return the keys that occur in multiple documents, each with its smallest document id."""
    groups = df.groupBy(*keys).agg(
        *exprs("min(doc_id) AS first_doc", "max(doc_id) AS last_doc", *extra_aggs)
    )
    return groups.filter("first_doc < last_doc").drop("last_doc")


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(
        expr("collect_set(struct(start, n_windows)) AS runs")
    )


def _compute_windows(
    words: TokenizedTexts, min_words: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return each window's row index, word offset within the row, anchor hash and window hash."""
    word_hashes = words.hashes()
    window_hashes = ngram_hashes(word_hashes, min_words)
    candidates = ngram_hashes(word_hashes, anchor_words)
    anchors = candidates[: len(window_hashes)].copy()
    for shift in range(1, min_words - anchor_words + 1):
        np.minimum(anchors, candidates[shift : shift + len(window_hashes)], out=anchors)
    row, start = expand_groups(np.maximum(words.counts - min_words + 1, 0))
    word_indices = words.first[row] + start
    return (
        row,
        start,
        anchors[word_indices].view(np.int64),
        window_hashes[word_indices].view(np.int64),
    )


def _build_seeds(min_words: int, anchor_words: int, batch: pa.RecordBatch) -> dict:
    row, start, anchors, hashes = _compute_windows(
        tokenize(batch["text"]), min_words, anchor_words
    )
    run_starts = np.flatnonzero((start == 0) | (anchors != np.roll(anchors, 1)))
    return {
        "anchor": anchors[run_starts],
        "reach": np.add.reduceat(hashes, run_starts),
        "doc_id": batch["doc_id"].take(row[run_starts]),
        "start": start[run_starts],
        "n_windows": np.diff(run_starts, append=len(start)),
    }


def _extend_seeds(min_words: int, anchor_words: int, batch: pa.RecordBatch) -> dict:
    words = tokenize(batch["text"])
    row, start, anchors, hashes = _compute_windows(words, min_words, anchor_words)
    window_mask = _covered_word_mask(words, batch["runs"], 1)[words.first[row] + start]
    return {
        "anchor": anchors[window_mask],
        "grown": hashes[window_mask],
        "doc_id": batch["doc_id"].take(row[window_mask]),
        "start": start[window_mask],
    }


def _covered_word_mask(
    words: TokenizedTexts, runs: pa.ListArray, width: int
) -> np.ndarray:
    """Return a boolean mask marking the first `width` words of every window in `runs`."""
    row = pc.list_parent_indices(runs).to_numpy()
    flat_runs = runs.flatten()
    starts = words.first[row] + flat_runs.field("start").to_numpy()
    stops = starts + flat_runs.field("n_windows").to_numpy() + width - 1
    start_counts, stop_counts = (
        np.bincount(
            np.minimum(bounds, words.first[row + 1]), minlength=len(words.starts) + 1
        )
        for bounds in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _remove_spans(min_words: int, batch: pa.RecordBatch) -> dict:
    words = tokenize(batch["text"])
    duplicate_mask = _covered_word_mask(words, batch["runs"], min_words)
    texts, duplicate_spans = [], []
    for first, end, text_start, text_stop in zip(
        words.first, words.first[1:], words.text_starts, words.text_stops
    ):
        word_bounds = np.flatnonzero(
            np.diff(duplicate_mask[first:end], prepend=False, append=False)
        ).tolist()
        byte_bounds = [
            text_start,
            *(
                words.starts[first + i] if first + i < end else text_stop
                for i in word_bounds
            ),
            text_stop,
        ]
        texts.append(
            b"".join(
                words.data[start:stop]
                for start, stop in zip(byte_bounds[::2], byte_bounds[1::2])
            )
        )
        duplicate_spans.append(list(zip(word_bounds[::2], word_bounds[1::2])))
    return {
        "doc_id": batch["doc_id"],
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": [
            sum(stop - start for start, stop in spans) for spans in duplicate_spans
        ],
        "repeats": duplicate_spans,
    }
