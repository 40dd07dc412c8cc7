"""Tests for the vectorised helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardstar.llm import memo, varbyte
from wardstar.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    pack,
    row_sums,
    unpack,
)
from wardstar.llm.tasks import slice_by_size
from wardstar.llm.words import (
    WordSpans,
    split_alphanumeric_words,
    hash_ngrams,
    split_on_whitespace,
)

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)
TEXTS_STRATEGY = st.lists(st.text("ab \n\x00é🙂", max_size=40), max_size=6)


def decode_tokens(spans: WordSpans) -> list[list[str]]:
    tokens = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [tokens[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_whitespace_split_matches_regex_without_hash_collisions(texts):
    spans = split_on_whitespace(pa.array(["sliced away", *texts])[1:])
    expected = [re.findall(r"[^ \n]+", text) for text in texts]
    assert decode_tokens(spans) == expected
    tokens = sum(expected, [])
    hashes = spans.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_splits_words_on_unicode_punctuation():
    spans = split_alphanumeric_words(pa.array(["«l’été»—a1,b c。語", "d"]))
    assert decode_tokens(spans) == [["l", "été", "a1", "b", "c", "語"], ["d"]]


def test_ngram_hashes_respect_text_boundaries_and_word_order():
    spans = split_on_whitespace(pa.array(["a b a", "b", "", "a b"]))
    hashes, positions = hash_ngrams(spans.hashes(), spans.offsets, 2)
    assert positions.tolist() == [0, 1, 4] and hashes[0] == hashes[2] != hashes[1]
    assert len(hash_ngrams(spans.hashes(), spans.offsets, 9)[0]) == 0


def test_empty_rows_sum_to_zero():
    assert row_sums(
        np.array([1, 2, 3]), lengths_to_offsets([0, 2, 0, 1, 0])
    ).tolist() == [0, 3, 0, 3, 0]


def test_slices_cover_all_rows_and_end_after_oversized_row():
    assert list(slice_by_size(np.array([4, 4, 4, 99, 1]), 8, 0)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    assert not list(slice_by_size(np.zeros(0, int)))


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


def test_varbyte_encoding_matches_documented_layout():
    control, data = varbyte.encode(
        np.array([1, 256, 65536, 1 << 24, 255]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0])]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0])]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), max_size=5))
def test_varbyte_round_trip(rows):
    values = sum(rows, [])
    lengths = np.array([len(row) for row in rows], np.int64)
    encoded = varbyte.encode(np.array(values, np.uint32), lengths)
    assert (
        varbyte.decode(
            *(from_binary_array(part)[0] for part in encoded), lengths
        ).tolist()
        == values
    )


def test_chunk_cache_encodes_each_chunk_once_and_handles_overflow(monkeypatch):
    cache_misses = []

    def encode_code_points(chunks: pa.Array) -> pa.Array:
        cache_misses.extend(chunks.to_pylist())
        return pa.array(
            [list(map(ord, chunk)) for chunk in chunks.to_pylist()],
            pa.list_(pa.int32()),
        )

    def assert_encodes_correctly(*texts: str) -> None:
        data, offsets = from_binary_array(pa.array(texts))
        actual = cache.encode(data, offsets, data == ord(" ")).to_pylist()
        assert actual == [list(map(ord, text)) for text in texts]

    cache = memo.ChunkCache(encode_code_points)
    assert_encodes_correctly("a b b", "", "a c")
    assert_encodes_correctly("a c b")
    assert cache_misses == ["a", " b", " c"]
    monkeypatch.setattr(memo, "MEMO_BYTES", 30)
    assert_encodes_correctly("a c d b")
    assert len(cache_misses) > 4
