"""Weighted word shingles, ProbMinHash signatures, and the probability Jaccard similarity they estimate.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling" (2018).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.batches import expand_groups, group_offsets
from wardlake.llm.words import GOLDEN_GAMMA, mix64, tokenize, ngram_hashes

# Shingle ids leave room for the row index in a 64-bit key, so a whole slice of texts needs only one sort.
_ID_BITS = 48

# Signatures store the low 16 bits of each selected shingle id.
_SIGNATURE_MASK = np.uint64(0xFFFF)


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, sorted within each text. Text `i` spans `first[i]:first[i + 1]`."""

    ids: np.ndarray
    weights: np.ndarray
    first: np.ndarray

    def of(self, row: int) -> "Shingles":
        start, stop = self.first[row : row + 2]
        return Shingles(
            self.ids[start:stop], self.weights[start:stop], np.array([0, stop - start])
        )

    def digests(self) -> np.ndarray:
        """Return one hash per text, covering all its shingles and their weights."""
        rounded_weights = np.rint(self.weights * 2**20).astype(np.uint64)
        return np.add.reduceat(
            mix64(self.ids + rounded_weights * GOLDEN_GAMMA), self.first[:-1]
        ).view(np.int64)


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Extract lowercase shingles of `width` words. Shorter texts, including empty ones, yield a single shingle.

    A shingle that occurs n times has weight 1 + ln(n), so a heavily repeated line cannot dominate the similarity.
    """
    words = tokenize(pc.utf8_lower(texts))
    lengths = np.maximum(words.counts, width)
    word_offsets = group_offsets(lengths)
    padded_hashes = np.zeros(word_offsets[-1], np.uint64)
    rows, positions = expand_groups(words.counts)
    padded_hashes[word_offsets[rows] + positions] = words.hashes()

    rows, positions = expand_groups(lengths - width + 1)
    ids = ngram_hashes(padded_hashes, width)[word_offsets[rows] + positions] >> (
        64 - _ID_BITS
    )
    keys, counts = np.unique(rows.view(np.uint64) << _ID_BITS | ids, return_counts=True)
    shingle_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint64) << _ID_BITS
    )
    return Shingles(keys & (2**_ID_BITS - 1), 1 + np.log(counts), shingle_offsets)


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of length `size` for each text.

    The chance that two signatures match at a position is the probability Jaccard similarity of their texts.
    Each shingle drives a Poisson process whose rate is its weight. Every arrival is assigned a random position,
    and each position keeps the earliest shingle. A process stops once its time exceeds the current minimum at
    every position, so a text of n shingles costs about n + size * ln(size) draws instead of n * size.
    """
    ids, weights = shingles.ids, shingles.weights
    rows, _ = expand_groups(np.diff(shingles.first))
    earliest = np.full(
        (len(shingles.first) - 1, size), np.iinfo(np.uint64).max, np.uint64
    )
    last_arrivals, n_drawn = np.zeros(len(ids)), 0
    while len(ids):
        # Draw progressively larger batches of arrivals for the processes that are still active.
        draw_indices = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        random_bits = mix64(ids[:, None] + (draw_indices + 1) * GOLDEN_GAMMA)
        arrivals = last_arrivals[:, None] - np.cumsum(
            np.log(((random_bits >> 32) + 0.5) / 2**32), axis=1
        )
        positions = rows[:, None] * size + (
            (random_bits & 0xFFFFFFFF) * size >> 32
        ).view(np.int64)
        # Positive doubles sort like their bit patterns, so the time and masked shingle id compare as one integer.
        packed = (arrivals / weights[:, None]).view(np.uint64) & ~_SIGNATURE_MASK | ids[
            :, None
        ] & _SIGNATURE_MASK
        np.minimum.at(earliest.ravel(), positions.ravel(), packed.ravel())
        active = np.flatnonzero(packed[:, -1] < earliest.max(axis=1)[rows])
        ids = ids[active]
        weights = weights[active]
        rows = rows[active]
        last_arrivals = arrivals[active, -1]
        n_drawn += len(draw_indices)
    return (earliest & _SIGNATURE_MASK).astype(np.uint16)


def probability_jaccard(x: Shingles, y: Shingles) -> float:
    """Compute probability Jaccard: the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    This equals the standard Jaccard similarity when no shingle repeats. With the shared shingles sorted by
    x / y, the maximum is y's term up to i and x's term after it, so cumulative sums give all denominators.
    """
    y_indices = np.searchsorted(y.ids[:-1], x.ids)
    is_shared = y.ids[y_indices] == x.ids
    x_shared = x.weights[is_shared]
    y_shared = y.weights[y_indices[is_shared]]
    order = np.argsort(x_shared / y_shared)
    x_shared = x_shared[order]
    y_shared = y_shared[order]
    x_suffix_sums = x.weights.sum() - x_shared.cumsum()
    y_prefix_sums = y.weights.sum() - y_shared.sum() + y_shared.cumsum()
    return float((1 / (x_suffix_sums / x_shared + y_prefix_sums / y_shared)).sum())
