"""Vectorised word tokenisation and hashing for batches of texts, without allocating Python strings."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm.batches import expand_groups, group_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Appended to every text so that no word spans two texts and 8-byte reads stay in bounds.
_PADDING = " " * 8


class TokenizedTexts(NamedTuple):
    """Word offsets for a batch of texts. Text `i` covers the batch-wide word indices `first[i]:first[i + 1]`."""

    data: bytes
    text_starts: np.ndarray
    text_stops: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        n_chunks = (self.stops - self.starts + 7) >> 3
        word_indices, chunk_indices = expand_groups(n_chunks)
        byte_offsets = self.starts[word_indices] + 8 * chunk_indices
        remaining_bytes = (self.stops[word_indices] - byte_offsets).view(np.uint64)
        chunks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)[
            byte_offsets
        ]
        chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        return np.add.reduceat(
            mix64(chunks + remaining_bytes * GOLDEN_GAMMA), group_offsets(n_chunks)[:-1]
        )


def tokenize(texts: pa.Array, separators: str = string.whitespace) -> TokenizedTexts:
    """Split texts into words on the given ASCII separators. Null text is treated as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    padded = pc.binary_join_element_wise(
        texts, pa.scalar(_PADDING, texts.type), pa.scalar("", texts.type)
    )
    offsets = group_offsets(pc.binary_length(padded).to_numpy())
    data = padded.buffers()[2][: offsets[-1]].to_pybytes()
    in_word = np.frombuffer(
        data.translate(bytes(chr(byte) not in separators for byte in range(256))), bool
    )
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(
        data,
        offsets[:-1],
        offsets[1:] - len(_PADDING),
        starts,
        stops,
        np.searchsorted(starts, offsets),
    )


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` consecutive words. The caller must skip n-grams that cross a text boundary."""
    count = max(len(word_hashes) - width + 1, 0)
    rolling_hashes = word_hashes[:count].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[shift : shift + count]
    return mix64(rolling_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
