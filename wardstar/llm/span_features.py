"""Candidate spans for PII detection and their span-level features.

A token is a run of letters and digits, or one punctuation mark. A candidate is a span of at most
`MAX_SPAN_TOKENS` tokens on one line that contains an anchor: a digit, `@`, the word "dot" or a
title. Tokens far from any anchor cannot be in a span, so only the windows around anchors are kept.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardstar.llm.arrays import (
    hashes_to_buckets,
    combine_hashes,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from wardstar.llm.words import (
    WordSpans,
    build_byte_mask,
    is_alphanumeric,
    find_word_spans,
    split_on_whitespace,
)

MAX_SPAN_TOKENS = 16
FEATURE_BITS = 18

# Cue words that are informative near or inside PII, by category.
CUES = {
    "at": "at",
    "dot": "dot",
    "title": "mr mrs ms dr prof mme mlle herr frau sr sra",
    "phone": "tel phone call fax mobile telefon",
    "card": "card visa karte carte tarjeta",
    "national_id": "ssn",
    "secret": "token key password secret apikey bearer",
    "harmless": "version order invoice isbn page commit sha md5",
}

# Token kinds. Punctuation uses its byte value, and cue word kinds start at `_FIRST_CUE`.
_NOTHING = 0
_WORD = 1
_CAPITALISED = 2
_NUMBER = 3
_MIXED = 4
_FIRST_CUE = 128
_AT, _DOT, _TITLE = (
    _FIRST_CUE + list(CUES).index(name) for name in ("at", "dot", "title")
)
# Separator between a token and the previous one.
_JOINED, _SPACED, _NEW_LINE = 0, 1, 2

_CONTEXT_TOKENS = 4
_DIGITS = build_byte_mask(string.digits)
_CAPITALS = build_byte_mask(string.ascii_uppercase)
_PUNCTUATION = build_byte_mask(string.punctuation)
_CUE_WORDS = split_on_whitespace(pa.array(list(CUES.values())))
_CUE_KINDS = np.append(
    _FIRST_CUE + offsets_to_row_indices(_CUE_WORDS.offsets), _NOTHING
)


def _count_between(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = np.flatnonzero(mask)
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)


def _kinds(
    tokens: WordSpans, first_bytes: np.ndarray, n_digits: np.ndarray
) -> np.ndarray:
    cues = _CUE_KINDS[
        pc.index_in(tokens.hashes(), pa.array(_CUE_WORDS.hashes())).fill_null(-1)
    ]
    conditions = (
        _PUNCTUATION.take(first_bytes),
        cues != _NOTHING,
        n_digits == tokens.ends - tokens.starts,
        n_digits > 0,
        _CAPITALS.take(first_bytes),
    )
    return np.select(
        conditions, [first_bytes, cues, _NUMBER, _MIXED, _CAPITALISED], _WORD
    )


def _hash_feature(feature_id: int, parts: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = np.full(len(parts[0]), feature_id, np.uint64)
    for part in parts:
        hashes = combine_hashes(hashes, part)
    return hashes_to_buckets(hashes, FEATURE_BITS)


class TokenWindows:
    """Windows of tokens around the anchors in a batch of texts, delimited by `offsets`.

    `texts`, `starts` and `ends` hold each token's text index and code point range in that text.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = from_binary_array(texts)
        lowercased = from_binary_array(pc.ascii_lower(texts))[0]
        tokens = find_word_spans(
            lowercased,
            text_offsets,
            is_alphanumeric(data),
            singles=_PUNCTUATION.take(data),
        )
        n_digits = _count_between(_DIGITS.take(data), tokens.starts, tokens.ends)
        kinds = _kinds(tokens, data[tokens.starts], n_digits)
        text_indices = offsets_to_row_indices(tokens.offsets)
        is_anchor = (
            (n_digits > 0) | (kinds == ord("@")) | (kinds == _DOT) | (kinds == _TITLE)
        )

        anchors = np.flatnonzero(is_anchor)
        radius = MAX_SPAN_TOKENS + _CONTEXT_TOKENS
        coverage_deltas = np.zeros(len(kinds) + 1, np.int64)
        np.add.at(
            coverage_deltas,
            np.maximum(anchors - radius, tokens.offsets[text_indices[anchors]]),
            1,
        )
        np.add.at(
            coverage_deltas,
            np.minimum(anchors + radius, tokens.offsets[text_indices[anchors] + 1]),
            -1,
        )
        selected = np.flatnonzero(np.cumsum(coverage_deltas))
        self.texts = text_indices[selected]
        self.offsets = run_offsets(selected - np.arange(len(selected)) + self.texts)

        starts = tokens.starts[selected]
        ends = tokens.ends[selected]
        prev_ends = tokens.ends[selected - 1]
        is_text_start = selected == tokens.offsets[self.texts]
        is_line_start = is_text_start | (
            _count_between(data == ord("\n"), prev_ends, starts) > 0
        )
        text_starts = text_offsets[self.texts]
        is_continuation = data & 0xC0 == 0x80
        self.starts = (
            starts - text_starts - _count_between(is_continuation, text_starts, starts)
        )
        self.ends = (
            ends - text_starts - _count_between(is_continuation, text_starts, ends)
        )

        kinds = kinds[selected]
        n_digits = n_digits[selected]
        byte_lengths = ends - starts
        length_buckets = byte_lengths.clip(0, 20), byte_lengths.clip(0, 24) // 8
        shapes = (
            kinds | np.select([kinds == _NUMBER, kinds == _MIXED], length_buckets) << 8
        )
        gaps = np.select(
            [is_line_start, prev_ends < starts], [_NEW_LINE, _SPACED], _JOINED
        )
        self._windows = offsets_to_row_indices(self.offsets)
        # The last entry of each array is a sentinel for positions outside a window.
        self._kinds = np.append(kinds, _NOTHING)
        self._shapes = np.append(shapes, _NOTHING)
        self._gaps = np.append(gaps, _NEW_LINE)
        self._digits = np.append(n_digits, 0)
        self._is_anchor = np.append(is_anchor[selected], False)

    def _beside(
        self, token_indices: np.ndarray, distances: np.ndarray | int
    ) -> np.ndarray:
        """Return the token indices at the given signed distances, or -1 outside the window."""
        neighbours = token_indices + distances
        windows = self._windows[token_indices]
        in_window = (neighbours >= self.offsets[windows]) & (
            neighbours < self.offsets[windows + 1]
        )
        return np.where(in_window, neighbours, -1)

    def _cue_before(self, first_tokens: np.ndarray) -> np.ndarray:
        cues = np.zeros(len(first_tokens), np.int64)
        for distance in range(-_CONTEXT_TOKENS, 0):
            kinds = self._kinds[self._beside(first_tokens, distance)]
            cues = np.where(kinds > _TITLE, kinds, cues)
        return cues

    def candidates(self, last_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the candidate spans ending at `last_tokens`, and their features.

        The mask is indexed by (token, length - 1); the feature matrix has one row per candidate.
        """
        first_tokens = self._beside(last_tokens[:, None], -np.arange(MAX_SPAN_TOKENS))
        kinds = self._kinds[first_tokens]
        gaps = np.roll(self._gaps[first_tokens], 1, axis=1)
        gaps[:, 0] = _JOINED
        is_punctuation = _PUNCTUATION.take(kinds)
        is_candidate = (
            (first_tokens >= 0)
            & np.logical_or.accumulate(self._is_anchor[first_tokens], axis=1)
            & ~np.logical_or.accumulate(gaps == _NEW_LINE, axis=1)
            & ~is_punctuation[:, :1]
            & (~is_punctuation | (kinds == ord("+")) | (kinds == ord("(")))
        )

        def sum_spans(values: np.ndarray, cap: int | None = None) -> np.ndarray:
            sums = np.cumsum(values, axis=1)[is_candidate]
            return sums if cap is None else np.minimum(sums, cap)

        def hash_spans(values: np.ndarray) -> np.ndarray:
            return sum_spans(
                combine_hashes(
                    (values << 2 | gaps).astype(np.uint64), np.arange(MAX_SPAN_TOKENS)
                )
            )

        rows, length_indices = np.nonzero(is_candidate)
        first = first_tokens[is_candidate]
        last = last_tokens[rows]
        left = self._beside(first, -1)
        far_left = self._beside(first, -2)
        right = self._beside(last, 1)
        far_right = self._beside(last, 2)
        n_ats = sum_spans((kinds == ord("@")) | (kinds == _AT), 2)
        n_dots = sum_spans((kinds == ord(".")) | (kinds == _DOT), 4)
        n_words = sum_spans(~is_punctuation & (kinds != _NUMBER), 3)
        n_spaces = sum_spans(gaps == _SPACED, 6)
        n_digits = sum_spans(self._digits[first_tokens], 24)
        shape_hashes = hash_spans(self._shapes[first_tokens])
        kind_hashes = hash_spans(kinds)
        features = (
            (shape_hashes,),
            (kind_hashes,),
            (length_indices, n_spaces),
            (n_digits, n_words),
            (n_ats, n_dots, n_words),
            (n_ats, n_spaces, sum_spans(kinds == _DOT, 2)),
            (self._kinds[first], self._shapes[last]),
            (self._cue_before(first),),
            (self._gaps[first], self._kinds[left]),
            (
                self._gaps[first],
                self._kinds[left],
                self._gaps[left],
                self._kinds[far_left],
            ),
            (self._gaps[right], self._kinds[right]),
            (
                self._gaps[right],
                self._kinds[right],
                self._gaps[far_right],
                self._kinds[far_right],
            ),
        )
        return is_candidate, np.column_stack(
            [_hash_feature(*feature) for feature in enumerate(features)]
        )
