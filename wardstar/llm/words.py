"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardstar.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table marking the byte values of the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


WHITESPACE = build_byte_mask(string.whitespace)
_ALPHANUMERIC = build_byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)

# UTF-8 lead bytes for Latin-1 symbols (U+0080 to U+00BF) and, when followed by 0x80, for
# general punctuation (U+2000 to U+203F) and CJK punctuation (U+3000 to U+303F).
LATIN_SYMBOLS_LEAD_BYTE = 0xC2
_PUNCTUATION_LEAD_BYTES = 0xE2, 0xE3

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_indices = concat_ranges(1, n_extra_chunks)
        chunk_starts = (
            np.repeat(self.starts[long_words], n_extra_chunks) + 8 * chunk_indices
        )
        remaining_bytes = (
            np.repeat(self.ends[long_words], n_extra_chunks) - chunk_starts
        )
        chunk_hashes = combine_hashes(
            mix64(
                uint64_windows[chunk_starts]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            ),
            chunk_indices,
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return combine_hashes(hashes, lengths)


def find_word_spans(
    data: np.ndarray,
    text_offsets: np.ndarray,
    word_mask: np.ndarray,
    singles: np.ndarray | None = None,
) -> WordSpans:
    """Find runs of bytes set in `word_mask`, plus a one-byte word for each byte set in `singles`."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_offsets] = False
    token_mask = word_mask if singles is None else word_mask | singles
    starts = np.flatnonzero(token_mask & ~continues_word[:-1])
    ends = np.flatnonzero(token_mask & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    data, offsets = from_binary_array(texts)
    return find_word_spans(data, offsets, ~WHITESPACE.take(data))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of letter and digit bytes, including all non-ASCII but common punctuation."""
    mask = _ALPHANUMERIC.take(data)
    symbol_starts = np.flatnonzero(data == LATIN_SYMBOLS_LEAD_BYTE)
    punct_starts = np.flatnonzero(
        (data == _PUNCTUATION_LEAD_BYTES[0]) | (data == _PUNCTUATION_LEAD_BYTES[1])
    )
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return mask


def split_alphanumeric_words(texts: pa.Array) -> WordSpans:
    """Split texts into runs of letters and digits."""
    data, offsets = from_binary_array(texts)
    return find_word_spans(data, offsets, is_alphanumeric(data))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every token n-gram that lies within a single row."""
    n_windows = max(len(hashes) - n + 1, 0)
    combined = np.full(n_windows, n, np.uint64)
    for shift in range(n):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    row_indices = offsets_to_row_indices(offsets)
    positions = np.flatnonzero(row_indices[:n_windows] == row_indices[n - 1 :])
    return mix64(combined[positions]), positions
