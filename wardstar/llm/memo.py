"""Cache token ids to avoid re-encoding words, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardstar.llm.arrays import from_list_array, to_binary_array, to_list_array

MEMO_BYTES = 16 << 20


class ChunkCache:
    """Encodes texts chunk by chunk, keeping each chunk's token ids in a size-bounded cache."""

    def __init__(self, encode_chunks: Callable[[pa.StringArray], pa.ListArray]):
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text.

        `split_mask` marks the bytes before which a text can be split without changing its ids.
        """
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = from_list_array(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return to_list_array(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def _ids_of(self, distinct_chunks: pa.BinaryArray) -> pa.ListArray:
        # Frequent chunks tend to be cached early, so evict the newer half.
        while self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_chunks.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
                len(misses)
            )
            self._chunks = pa.concat_arrays([self._chunks, misses])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_chunks(misses.cast(pa.string()))]
            )
        return self._ids.take(cache_indices)
