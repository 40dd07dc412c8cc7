"""BagMinHash (Ertl, 2018): signatures whose collision rate estimates weighted Jaccard similarity.

Weights are discretized into unit levels. Each level of each element has a Poisson process, whose
points are assigned to random signature components. A bag includes the levels up to its weights, and
each component keeps its earliest point. Two bags then match in a component if and only if the
earliest point of their union belongs to a level they share.

Levels are not enumerated individually. Their processes are merged into one per doubling of the
weight, and a merged process is bisected only while its first point is within the time horizon. The
cost per element is thus logarithmic in its weight, and usually one random number for weight 1.
"""

from collections.abc import Iterator

import numpy as np

from wardstar.llm.arrays import (
    combine_hashes,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

_BAGS_PER_BATCH = 128


def _sample_exponential(seeds: np.ndarray) -> np.ndarray:
    return -np.log(((seeds >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53)


def _find_active_levels(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and first arrival time of levels active within the horizon."""
    n_doublings = np.frexp(weights - 1)[1] + 1
    index = np.repeat(np.arange(len(elements)), n_doublings)
    high = 1 << concat_ranges(0, n_doublings)
    low = high >> 1
    # A process covers the levels in (`low`, `high`]. The sum of the bounds uniquely identifies it.
    seeds = combine_hashes(elements[index], low + high)
    times = _sample_exponential(seeds) / (high - low)
    levels = []
    while len(index):
        is_active = (times <= horizons[index]) & (low < weights[index])
        is_leaf = is_active & (high - low == 1)
        levels.append((index[is_leaf], seeds[is_leaf], times[is_leaf]))
        split = np.flatnonzero(is_active & ~is_leaf)
        middle = (low[split] + high[split]) >> 1
        in_lower_half = mix64(seeds[split]) & np.uint64(1) == 0
        index = np.tile(index[split], 2)
        low = np.concatenate([low[split], middle])
        high = np.concatenate([middle, high[split]])
        seeds = combine_hashes(elements[index], low + high)
        # One half inherits the point. The process is memoryless, so the other restarts at its time.
        delays = _sample_exponential(seeds) / (high - low)
        times = np.tile(times[split], 2) + np.where(
            np.concatenate([in_lower_half, ~in_lower_half]), 0, delays
        )
    return tuple(np.concatenate(parts) for parts in zip(*levels))


def _generate_points(
    bags: np.ndarray, seeds: np.ndarray, times: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bag, hash and arrival time of points within the horizon, in doubling blocks."""
    yield bags, combine_hashes(seeds, 0), times
    n_drawn = 1
    while len(bags):
        hashes = combine_hashes(seeds[:, None], np.arange(n_drawn, 2 * n_drawn))
        arrivals = times[:, None] + np.cumsum(_sample_exponential(hashes), axis=1)
        in_horizon = arrivals <= horizons[bags][:, None]
        yield np.repeat(bags, in_horizon.sum(axis=1)), hashes[in_horizon], arrivals[
            in_horizon
        ]
        active = in_horizon[:, -1]
        bags = bags[active]
        seeds = seeds[active]
        times = arrivals[active, -1]
        n_drawn = 2 * n_drawn


def _compute_batch_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    bag_ids = offsets_to_row_indices(offsets)
    total_weights = row_sums(weights, offsets)
    signatures = np.zeros(len(total_weights) * size, np.uint64)
    min_times = np.full(len(signatures), np.inf)
    # Most bags fill every component within this horizon. The rest are retried with it doubled.
    horizons = size * (np.log(size) + 2.5) / np.maximum(total_weights, 1)
    unfinished = total_weights > 0
    while unfinished.any():
        pending = np.flatnonzero(unfinished[bag_ids])
        index, seeds, first_times = _find_active_levels(
            elements[pending], weights[pending], horizons[bag_ids[pending]]
        )
        for bags, hashes, times in _generate_points(
            bag_ids[pending[index]], seeds, first_times, horizons
        ):
            slots = bags * size + (mix64(hashes) % np.uint64(size)).view(np.int64)
            np.minimum.at(min_times, slots, times)
            is_earliest = times == min_times[slots]
            signatures[slots[is_earliest]] = hashes[is_earliest]
        unfinished &= np.isinf(min_times).reshape(-1, size).any(axis=1)
        horizons *= 2
    return signatures.reshape(-1, size)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute `size` hashes for each bag of distinct hashed elements with positive integer weights.

    Each signature depends only on its own bag. An empty bag has an all-zero signature.
    """
    signatures = np.empty((len(offsets) - 1, size), np.uint64)
    for start in range(0, len(signatures), _BAGS_PER_BATCH):
        bounds = offsets[start : start + _BAGS_PER_BATCH + 1]
        batch = slice(bounds[0], bounds[-1])
        rows = _compute_batch_signatures(
            elements[batch], weights[batch], bounds - bounds[0], size
        )
        signatures[start : start + _BAGS_PER_BATCH] = rows
    return signatures
