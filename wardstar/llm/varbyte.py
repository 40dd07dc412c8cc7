"""Byte-aligned variable-length integer encoding with separate control bytes.

The layout is Stream VByte (Lemire, Kurz and Rupp, 2018). Each value takes one to four little-endian
data bytes. One control byte stores the four two-bit width codes of a group, starting at the lowest
bits. Each row is zero-padded to a whole number of groups, so rows can be sliced and concatenated.
"""

import numpy as np
import pyarrow as pa

from wardstar.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary_array,
)

GROUP_SIZE = 4

_WIDTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
# Lookup tables by control byte: the group's data size, and which of its 16 bytes are stored.
_GROUP_BYTES = _WIDTHS.sum(axis=1)
_STORED_BYTE_MASKS = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 4 * GROUP_SIZE)


def _compute_padded_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the non-padding slots and the row offsets, measured in groups."""
    group_offsets = lengths_to_offsets(-(-lengths // GROUP_SIZE))
    value_mask = np.ones(group_offsets[-1] * GROUP_SIZE, bool)
    value_mask[
        concat_ranges(group_offsets[:-1] * GROUP_SIZE + lengths, -lengths % GROUP_SIZE)
    ] = False
    return value_mask, group_offsets


def encode(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Encode each row of unsigned 32-bit values as control bytes and data bytes."""
    value_mask, group_offsets = _compute_padded_layout(lengths)
    padded = np.zeros(len(value_mask), "<u4")
    padded[value_mask] = values
    width_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(width_codes[i::GROUP_SIZE] << 2 * i for i in range(GROUP_SIZE))
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )
    data_offsets = lengths_to_offsets(
        row_sums(_GROUP_BYTES.take(control), group_offsets)
    )
    return to_binary_array(control, group_offsets), to_binary_array(data, data_offsets)


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode consecutive rows into a flat array, looking up byte positions by control byte."""
    padded = np.zeros(len(control) * GROUP_SIZE, "<u4")
    padded.view(np.uint8)[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = (
        data
    )
    return padded[_compute_padded_layout(lengths)[0]]
