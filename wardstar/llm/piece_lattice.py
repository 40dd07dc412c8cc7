"""Vectorized SentencePiece tokenization using Viterbi search over a suffix-array-based lattice.

The strings are concatenated and indexed, and each occurrence of a vocabulary piece becomes an edge
from its start to its end position. Edges are sorted by position and relaxed, so that each position
keeps its best incoming edge.

For a unigram model, an edge's weight is its piece's score. A BPE model has no additive score, but a
sequence of pieces is the BPE encoding of a string if and only if each adjacent pair is the BPE
encoding of its own text. An edge therefore scores 0 if it forms such a pair with its predecessor
and -inf otherwise, so the same search reproduces the SentencePiece ids for both model types.
"""

import math
import sys
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wardstar.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from wardstar.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from wardstar.llm.suffix_array import SuffixArray

# SentencePiece scores an unknown character this much below its rarest piece.
_UNKNOWN_PENALTY = 10.0

_SEPARATOR = sys.maxunicode + 1
_LABEL_BITS, _LENGTH_BITS = 22, 10
_NO_LABEL = (1 << _LABEL_BITS) - 1
_MAX_LENGTH = (1 << _LENGTH_BITS) - 1
_MAX_CACHED_PAIRS = 1 << 18
_SEGMENT_COUNT_THRESHOLD = 24
_EDGES_PER_BATCH = 1 << 16


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


class _ViterbiSearch:
    """Viterbi search over a lattice, where `score_fn` scores a packed (previous, current) label pair.

    The lattice splits into independent segments at positions that no edge crosses. Edges are sorted
    by end offset within their segment, longest first, so each step is vectorized across segments.
    """

    def __init__(
        self,
        size: int,
        starts: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        score_fn: Callable[[int], float],
    ):
        positions = np.arange(size + 1)
        max_ends = np.zeros(size + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, starts + lengths)
        self._is_cut = np.maximum.accumulate(max_ends) <= positions
        depths = positions - np.append(
            0, np.maximum.accumulate(positions * self._is_cut)[:-1]
        )
        self._by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._steps = run_offsets(depths[self._by_depth])
        ranks = np.empty_like(positions)
        ranks[self._by_depth] = positions
        self._edges = ranks[starts + lengths] << _LENGTH_BITS | _MAX_LENGTH - lengths
        self._edges <<= _LABEL_BITS
        self._edges |= labels
        self._edges.sort()
        self._worth = score_fn
        self._best = np.full(size + 1, -np.inf)
        self._last_label = np.full(size + 1, _NO_LABEL)
        self._last_start = positions - 1

    def _unpacked(
        self, first: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edges = self._edges[first:stop]
        ends = self._by_depth[edges >> _LENGTH_BITS + _LABEL_BITS]
        return (
            ends - _MAX_LENGTH + (edges >> _LABEL_BITS & _MAX_LENGTH),
            ends,
            edges & _NO_LABEL,
        )

    def _relax_together(
        self, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray
    ) -> None:
        prev_labels = np.where(
            self._is_cut[starts], _NO_LABEL, self._last_label[starts]
        )
        codes, pairs = pd.factorize(prev_labels << _LABEL_BITS | labels)
        scores = np.fromiter(map(self._worth, pairs.tolist()), float, len(pairs))[codes]
        scores += np.where(self._is_cut[starts], 0, self._best[starts])
        group_offsets = run_offsets(ends)
        best = np.maximum.reduceat(scores, group_offsets[:-1])
        tied = np.flatnonzero(scores == np.repeat(best, np.diff(group_offsets)))
        argmax = tied[np.searchsorted(tied, group_offsets[:-1])]
        pos = ends[argmax]
        self._best[pos], self._last_label[pos], self._last_start[pos] = (
            best,
            labels[argmax],
            starts[argmax],
        )

    def _relax_in_turn(
        self, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray
    ) -> None:
        arrays = self._is_cut, self._best, self._last_label, self._last_start
        is_cut, best, last_label, last_start = map(memoryview, arrays)
        for start, end, label in zip(starts.tolist(), ends.tolist(), labels.tolist()):
            prev_score, prev_label = (
                (0, _NO_LABEL) if is_cut[start] else (best[start], last_label[start])
            )
            if (
                score := prev_score + self._worth(prev_label << _LABEL_BITS | label)
            ) > best[end]:
                best[end], last_label[end], last_start[end] = score, label, start

    def best_path(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and labels of the edges on the best path, from left to right."""
        # Once only a few long segments remain, a scalar loop is faster than a vectorized step.
        vectorized_steps = self._steps[
            np.append(True, np.diff(self._steps) > _SEGMENT_COUNT_THRESHOLD)
        ]
        bounds = np.unique(
            np.searchsorted(self._edges, vectorized_steps << _LENGTH_BITS + _LABEL_BITS)
        )
        for first, stop in pairwise(bounds):
            self._relax_together(*self._unpacked(first, stop))
        for first in range(bounds[-1], len(self._edges), _EDGES_PER_BATCH):
            self._relax_in_turn(*self._unpacked(first, first + _EDGES_PER_BATCH))

        on_path = np.zeros(len(self._best), bool)
        positions = np.flatnonzero(self._is_cut & (self._last_label != _NO_LABEL))
        while len(positions):
            on_path[positions] = True
            positions = self._last_start[positions]
            positions = positions[~self._is_cut[positions]]
        return np.flatnonzero(on_path), self._last_label[on_path]


class PieceLattice:
    """Lattice-based tokenizer for a SentencePiece model.

    An edge's label is a piece id or, for an out-of-vocabulary character, the vocabulary size plus
    its code point.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = np.array(model.ids_of(NORMAL))
        self._score_of = {
            model.pieces[piece_id]: model.scores[piece_id] for piece_id in self._ids
        }
        self._patterns = _to_code_points("".join(self._score_of))
        self._lengths = np.array([len(piece) for piece in self._score_of])
        self._scores = [*model.scores, min(self._score_of.values()) - _UNKNOWN_PENALTY]
        self._byte_ids = np.array(
            sorted(model.ids_of(BYTE), key=model.pieces.__getitem__)
        )
        (self._unknown_id,) = model.ids_of(UNKNOWN)
        score_fn = self._merge_pair if model.merges else self._piece_score
        self._pair_worth = lru_cache(_MAX_CACHED_PAIRS)(score_fn)

    def _spelling(self, label: int) -> str:
        pieces = self._model.pieces
        return pieces[label] if label < len(pieces) else chr(label - len(pieces))

    def _merge_pair(self, pair: int) -> float:
        """Return 0 if applying BPE to the pair's text reproduces the same pieces, else -inf."""
        labels = divmod(pair, 1 << _LABEL_BITS)
        expected = [self._spelling(label) for label in labels if label != _NO_LABEL]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self._score_of.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            merge_idx = scores.index(max(scores))
            if scores[merge_idx] == -math.inf:
                break
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return 0.0 if symbols == expected else -math.inf

    def _piece_score(self, pair: int) -> float:
        return self._scores[min(pair & _NO_LABEL, len(self._scores) - 1)]

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and label of each piece occurrence and unknown character."""
        index = SuffixArray(text, int(self._lengths.max()))
        patterns, starts = index.occurrences(
            self._patterns, lengths_to_offsets(self._lengths)
        )
        lengths = self._lengths[patterns]
        is_unknown = text != _SEPARATOR
        is_unknown[starts[lengths == 1]] = False
        return (
            np.append(starts, np.flatnonzero(is_unknown)),
            np.append(lengths, np.ones(is_unknown.sum(), np.int64)),
            np.append(self._ids[patterns], len(self._model.pieces) + text[is_unknown]),
        )

    def encode(self, strings: pa.StringArray) -> pa.ListArray:
        """Encode each normalized string as a list of piece ids."""
        bounds = lengths_to_offsets(pc.utf8_length(strings).to_numpy())
        code_points = _to_code_points(from_binary_array(strings)[0].tobytes().decode())
        text = np.insert(code_points, bounds[1:], _SEPARATOR)
        ends, labels = _ViterbiSearch(
            len(text), *self._edges(text), self._pair_worth
        ).best_path()
        is_unknown = labels >= len(self._model.pieces)
        n_ids = np.ones(len(labels), np.int64)
        if len(self._byte_ids):
            utf8_chars = [
                self._spelling(label).encode() for label in labels[is_unknown].tolist()
            ]
            n_ids[is_unknown] = [len(char_bytes) for char_bytes in utf8_chars]
            fallback = self._byte_ids[np.frombuffer(b"".join(utf8_chars), np.uint8)]
        else:
            n_ids[1:][is_unknown[1:] & is_unknown[:-1] & (np.diff(ends) == 1)] = 0
            fallback = self._unknown_id
        ids = np.repeat(labels, n_ids).astype(np.int32)
        ids[np.repeat(is_unknown, n_ids)] = fallback
        first_edges = np.searchsorted(ends, bounds + np.arange(len(bounds)))
        return to_list_array(ids, lengths_to_offsets(n_ids)[first_edges])
