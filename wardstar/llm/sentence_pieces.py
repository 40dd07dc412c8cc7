"""SentencePiece encoding and decoding of a text column.

The SentencePiece library is only used for normalization. `piece_lattice` tokenizes the words in
each batch that are not already in the worker's cache. No shuffle is required.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from wardstar.llm.arrays import from_binary_array, from_list_array, to_binary_array
from wardstar.llm.memo import ChunkCache
from wardstar.llm.piece_lattice import PieceLattice
from wardstar.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    WORD_BOUNDARY_MARKER,
    PieceModel,
)
from wardstar.llm.tasks import (
    select_id_and_text,
    map_text_column,
    slice_by_size,
    slice_text_by_bytes,
)
from wardstar.sources.shipping import ship_library

# SentencePiece's surface form for an out-of-vocabulary piece.
_UNKNOWN_SURFACE = " ⁇ "

_TEXT_BATCH_SIZE = 2 << 20
_INDEX_BATCH_SIZE = 1 << 18


def _get_surface_form(piece: str, piece_type: int) -> bytes:
    if piece_type == NORMAL:
        return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
    if piece_type == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return b"" if piece_type == CONTROL else _UNKNOWN_SURFACE.encode()


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word boundary markers that do not directly follow another marker."""
    lead, second, third = WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(data == lead)
    markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
    is_word_start = np.zeros(len(data), bool)
    is_word_start[
        markers[np.diff(markers, prepend=0) != len(WORD_BOUNDARY_MARKER.encode())]
    ] = True
    return is_word_start


class PieceCodec:
    """Batch encoder and decoder built from a serialized SentencePiece model."""

    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._lattice = PieceLattice(model)
        self._memo = ChunkCache(self._encode_chunks)
        has_multiword_pieces = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in model.pieces
        )
        self._by_words = (
            WORD_BOUNDARY_MARKER in model.pieces and not has_multiword_pieces
        )
        self._n_pieces = len(model.pieces)
        self._is_visible = np.array(model.types) != CONTROL
        # The second half of the table decodes a text's first visible piece, without the dummy prefix.
        unprefixed = [
            piece.removeprefix(WORD_BOUNDARY_MARKER * model.adds_prefix)
            for piece in model.pieces
        ]
        surfaces = map(_get_surface_form, model.pieces + unprefixed, model.types * 2)
        self._surfaces = pa.array(surfaces, pa.binary())

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        batches = slice_text_by_bytes(chunks, _INDEX_BATCH_SIZE, row_bytes=1)
        return pa.concat_arrays(
            [self._lattice.encode(chunks[batch]) for batch in batches]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        data, offsets = from_binary_array(normalized)
        split_mask = (
            _mark_word_starts(data) if self._by_words else np.zeros(len(data), bool)
        )
        return self._memo.encode(data, offsets, split_mask)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes."""
        ids, offsets = from_list_array(id_lists)
        if not np.all((ids >= 0) & (ids < self._n_pieces)):
            raise ValueError(f"Piece ids must lie between 0 and {self._n_pieces - 1}.")
        visible = np.append(np.flatnonzero(self._is_visible.take(ids)), len(ids))
        first_visible = visible[np.searchsorted(visible, offsets[:-1])]
        surface_indices = ids.copy()
        surface_indices[first_visible[first_visible < offsets[1:]]] += self._n_pieces
        data, bounds = from_binary_array(self._surfaces.take(surface_indices))
        return to_binary_array(data, bounds[offsets])


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)


class SentencePieces:
    """SentencePiece column functions, backed by a local model file broadcast to the executors."""

    def __init__(self, spark: SparkSession, model_file: str):
        content = Path(model_file).read_bytes()
        PieceModel.parse(content)
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, text: Column | str) -> Column:
        """Encode each text without truncation or BOS/EOS ids. Null and empty texts yield no ids.

        Unknown characters use byte fallback, or the unknown id if the model has no byte pieces.
        """
        content = self._content

        def encode_batch(texts: pa.Array) -> pa.Array:
            return _load_codec(content.value).encode(texts)

        return map_text_column(text, encode_batch, "array<int>", _TEXT_BATCH_SIZE)

    def decode(self, ids: Column | str) -> Column:
        """Decode each list of ids to text, treating null lists as empty.

        Out-of-range ids raise an error. Invalid UTF-8 sequences are replaced with U+FFFD.
        """
        content = self._content

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for rows in slice_by_size(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                ):
                    yield _load_codec(content.value).decode(id_lists[rows])

        ship_library()
        return make_valid_utf8(arrow_udf(decode_batches, "binary")(ids).cast("string"))

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `piece_ids`, `n_pieces` and `round_trips` per row, keeping duplicates.

        `round_trips` is true if the ids decode to the original text. It is false if the model's
        normalizer alters the text, or if the text contains the word boundary marker U+2581.
        """
        content = self._content

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _load_codec(content.value).encode(texts)
            decoded = _load_codec(content.value).decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return_type = "struct<ids: array<int>, decoded: binary>"
        return (
            select_id_and_text(docs)
            .withColumn(
                "coded",
                map_text_column(
                    "text", encode_and_decode, return_type, _TEXT_BATCH_SIZE
                ),
            )
            .selectExpr(
                "doc_id",
                "coded.ids AS piece_ids",
                "bigint(size(coded.ids)) AS n_pieces",
                "coded.decoded = binary(text) AS round_trips",
            )
        )
