"""A suffix array that finds all occurrences of many short patterns at once."""

import numpy as np

from wardstar.llm.arrays import is_run_start, concat_ranges


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first `depth` symbols.

    The initial keys pack as many symbols as fit; each further sort doubles the prefix length.
    """
    n = len(symbols)
    bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = min(63 // bits, depth)
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        keys <<= bits
        keys |= padded[shift : shift + n]
    order = np.argsort(keys)
    while prefix_length < depth:
        ranks = np.zeros(n + prefix_length, np.int64)
        ranks[order] = np.cumsum(is_run_start(keys[order]))
        keys = ranks[:n] << 31 | ranks[prefix_length:]
        # The keys are already nearly sorted, which speeds up the stable sort.
        order = order[np.argsort(keys[order], kind="stable")]
        prefix_length *= 2
    return order


class SuffixArray:
    """An index over a sequence of non-negative integers, for patterns of length up to `depth`."""

    def __init__(self, text: np.ndarray, depth: int):
        # Symbols are dense ranks starting at 1. 0 is end padding; -1 marks values not in the text.
        present = np.append(np.bincount(text) > 0, False)
        self._symbol_of = np.where(present, np.cumsum(present), -1).astype(np.int32)
        symbols = self._symbol_of.take(text)
        self._order = _sort_suffixes(symbols, depth)
        self._symbols = np.append(symbols, np.zeros(depth, np.int32))

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, position: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose symbol at `position` is at least the target."""
        while (active := low < high).any():
            middle = (low + high) >> 1
            is_below = (
                self._symbols.take(self._order.take(middle, mode="clip") + position)
                < targets
            )
            low = np.where(active & is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low

    def occurrences(
        self, patterns: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match. Patterns must be non-empty.

        Binary searches narrow each pattern's suffix range one symbol at a time.
        """
        symbols = self._symbol_of.take(patterns, mode="clip")
        lengths = np.diff(offsets)
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(self._order))
        for position in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > position) & (low < high))
            targets = symbols[offsets[active] + position]
            low[active] = self._bisect(low[active], high[active], position, targets)
            high[active] = self._bisect(
                low[active], high[active], position, targets + 1
            )
        return (
            np.repeat(np.arange(len(lengths)), high - low),
            self._order[concat_ranges(low, high - low)],
        )
