"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    """A contiguous token sequence shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def _iter_window_hashes(
    tokens: list[int | None], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each window with no marked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    rolling_hash = n_unmarked = 0
    for end, token in enumerate(tokens):
        if token is None:
            rolling_hash = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing_term = (
            tokens[end - length] * outgoing_weight if n_unmarked > length else 0
        )
        rolling_hash = (rolling_hash * _BASE + token - outgoing_term) % _MODULUS
        if n_unmarked >= length:
            yield end - length + 1, rolling_hash


def _find_longest_matches(
    pattern: list[int | None], text: list[int | None], min_length: int
) -> list[Tile]:
    """Find the longest unmarked matches of at least `min_length`. Both lists must end in `None`."""
    starts_by_hash = defaultdict(list)
    for p, window_hash in _iter_window_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(p)
    matches = []
    for t, window_hash in (
        _iter_window_hashes(text, min_length) if starts_by_hash else ()
    ):
        for p in starts_by_hash.get(window_hash, ()):
            if pattern[p - 1] is not None and pattern[p - 1] == text[t - 1]:
                continue
            length = 0
            while (
                pattern[p + length] is not None
                and pattern[p + length] == text[t + length]
            ):
                length += 1
            if length > min_length:
                matches, min_length = [], length
            if length == min_length:
                matches.append(Tile(p, t, length))
    return sorted(matches)


def greedy_string_tiling(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Greedily select the longest non-overlapping matches of at least `min_match` tokens.

    Ties are broken by earliest position in the pattern, then in the text. A `None` token never
    matches, so tiled tokens are marked by setting them to `None`.
    """
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while (
        matches := _find_longest_matches(pattern, text, search_length)
    ) or search_length > min_match:
        if not matches:
            search_length = max(search_length // 2, min_match)
        for tile in matches:
            p, t, length = tile
            # Earlier tiles are at least as long, so any overlap includes an endpoint of this tile.
            if None not in (
                pattern[p],
                pattern[p + length - 1],
                text[t],
                text[t + length - 1],
            ):
                pattern[p : p + length] = text[t : t + length] = [None] * length
                tiles.append(tile)
    return tiles
