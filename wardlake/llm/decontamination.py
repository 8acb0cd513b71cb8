"""Detect benchmark contamination in documents using approximate string matching.

An item of n words may differ from a passage by k = floor(n * `error_rate`) word insertions, deletions or
substitutions. If the item is split into k + 1 pieces, at least one must appear in the passage exactly. Documents are
therefore scanned only for pieces, and the span around each hit is verified with Myers' (1999) bit-parallel algorithm.

Documents are never shuffled. Matching ignores case and punctuation. In scripts written without spaces, each
character is treated as a word.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, make_valid_utf8, sort_array

from wardlake.llm.batches import expand_groups, text_udf
from wardlake.llm.words import TokenizedTexts, tokenize, ngram_hashes
from wardlake.operators.staging import stage

_MATCHES_TYPE = "array<struct<item_id bigint, distance int, end_word int>>"
_UNSPACED_SCRIPT_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\p{L}\p{M}\p{N}]"
)
_PREFILTER_BITS = 22


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Add a `matches` column listing each benchmark item (`item_id`, `text`) found within its edit distance limit.

    Each match holds the `item_id`, the minimum word-level edit `distance`, and `end_word`, the word count up to the
    end of the first passage at that distance. The benchmark's size is computed so that it can be broadcast in blocks
    of about `block_bytes`. Each block requires one pass over the documents.

    Null or empty documents and items never match. There is no minimum length for other items. Rows are processed
    independently, so null ids and duplicate rows are allowed; duplicate items are reported once. Texts are never
    truncated. All input columns are preserved, except that an existing `matches` column is overwritten. An empty
    benchmark yields empty arrays, and an empty `docs` yields an empty result.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items_df = benchmark.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id", "make_valid_utf8(text) AS text"
    )
    items_df = items_df.filter("text <> ''")
    n_blocks = math.ceil(
        (items_df.selectExpr("sum(octet_length(text) + 8)").first()[0] or 0)
        / block_bytes
    )
    result_df = docs.withColumn("matches", expr(f"CAST(array() AS {_MATCHES_TYPE})"))
    for block_id in range(n_blocks):
        block = (
            items_df.filter(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}")
            .distinct()
            .toArrow()
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _build_piece_index(block, error_rate)
        )
        result_df = result_df.withColumn(
            "matches", sort_array(concat("matches", _matches_in_text(index)))
        )
        if block_id < n_blocks - 1:
            result_df = stage(result_df)
            index.destroy()
    return result_df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop rows for which `with_benchmark_matches` finds a match, leaving all columns unchanged."""
    matches_df = with_benchmark_matches(
        docs.selectExpr("text", "struct(*) AS doc"), benchmark, error_rate
    )
    return matches_df.filter("size(matches) = 0").select("doc.*")


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance between `pattern` and any substring of `text`, and that substring's end offset.

    Each column of the distance matrix is encoded as two bit vectors, one for positive and one for negative vertical
    deltas, with one bit per pattern symbol.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        best = min(best, (distance, end))
    return best


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_OR_SYMBOL, r" \1 "
    )
    return tokenize(normalized, string.whitespace + string.punctuation)


def _build_piece_index(items: pa.Table, error_rate: float) -> dict:
    """Build an index of word hashes, edit limits and, per piece length, sorted piece hashes with item and offset."""
    words = _tokenize(items["text"].combine_chunks())
    hashes, lengths = words.hashes(), words.counts
    max_edits = np.minimum(lengths * error_rate + 1e-9, lengths - 1).astype(np.int64)
    item_idx, piece_idx = expand_groups(max_edits + 1)
    starts, stops = (
        (piece_idx + offset) * lengths[item_idx] // (max_edits[item_idx] + 1)
        for offset in (0, 1)
    )
    pieces = {}
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    for width in np.unique(stops - starts).tolist():
        selected = np.flatnonzero(stops - starts == width)
        keys = ngram_hashes(hashes, width)[
            words.first[item_idx[selected]] + starts[selected]
        ]
        order = np.argsort(keys)
        pieces[width] = keys[order], item_idx[selected[order]], starts[selected[order]]
        prefilter[keys >> (64 - _PREFILTER_BITS)] = True
    ids = items["item_id"].to_pylist()
    return {
        "ids": ids,
        "hashes": hashes,
        "first": words.first,
        "budgets": max_edits,
        "pieces": pieces,
        "sieve": prefilter,
    }


def _matches_in_text(index: Broadcast) -> Column:
    return text_udf(lambda texts: _search_index(index.value, texts), _MATCHES_TYPE)(
        make_valid_utf8("text")
    )


def _search_index(index: dict, texts: pa.Array) -> list[list[tuple]]:
    words = _tokenize(texts)
    hashes = words.hashes()
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for (row, item), candidate_starts in _find_candidate_starts(
        index, words, hashes
    ).items():
        pattern = index["hashes"][
            index["first"][item] : index["first"][item + 1]
        ].tolist()
        text = hashes[words.first[row] : words.first[row + 1]]
        max_edits = int(index["budgets"][item])
        best = max_edits + 1, 0
        for start, stop in _merge_candidate_spans(
            candidate_starts, len(pattern), max_edits
        ):
            distance, end = find_best_match(pattern, text[start:stop].tolist())
            best = min(best, (distance, start + end))
        if best[0] <= max_edits:
            matches[row].append((index["ids"][item], *best))
    return matches


def _find_candidate_starts(
    index: dict, words: TokenizedTexts, hashes: np.ndarray
) -> dict[tuple[int, int], set[int]]:
    """Map each (row, item) pair to the word offsets where the item would start in the row, assuming no edits."""
    candidate_starts = defaultdict(set)
    for width, (keys, items, offsets) in index["pieces"].items():
        ngrams = ngram_hashes(hashes, width)
        positions = np.flatnonzero(
            index["sieve"][(ngrams >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        lower = np.searchsorted(keys, ngrams[positions])
        upper = np.searchsorted(keys, ngrams[positions], "right")
        hit_idx, key_offset = expand_groups(upper - lower)
        rows = np.searchsorted(words.first, positions[hit_idx], "right") - 1
        piece_idx = lower[hit_idx] + key_offset
        starts = positions[hit_idx] - words.first[rows] - offsets[piece_idx]
        for row, item, start in zip(
            rows.tolist(), items[piece_idx].tolist(), starts.tolist()
        ):
            candidate_starts[row, item].add(start)
    return candidate_starts


def _merge_candidate_spans(
    candidate_starts: set[int], length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate match spans, merging overlaps so that no word is verified twice for the same item."""
    start = stop = 0
    for candidate_start in sorted(candidate_starts):
        if candidate_start - max_edits > stop:
            if stop:
                yield start, stop
            start = candidate_start - max_edits
        stop = candidate_start + length + max_edits
    yield start, stop
