"""Tests for tokenization, word hashing and batch slicing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_on_whitespace
from wardlake.llm.batches import SLICE_BYTES, SLICE_ROWS, iter_slices
from wardlake.llm.words import tokenize


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text(" \t\r\n\0\x1c\xa0aaaaaaaaaaaaabé😀", max_size=60),
        max_size=6,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert [
        words.data[start:stop].decode()
        for start, stop in zip(words.starts, words.stops)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_slices_are_bounded_and_never_split_a_text():
    texts = pa.array(["a", "b" * 2 * SLICE_BYTES, None, *["c"] * SLICE_ROWS])
    full_slice_end = 2 + SLICE_ROWS
    assert list(iter_slices(texts)) == [
        slice(0, 1),
        slice(1, 2),
        slice(2, full_slice_end),
        slice(full_slice_end, len(texts)),
    ]
