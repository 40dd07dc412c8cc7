"""Parse the vocabulary, scores and model type from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

WORD_BOUNDARY_MARKER = "▁"

# Piece types, model types and field numbers of SentencePiece's `ModelProto` message.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_ADD_DUMMY_PREFIX = 3

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_WIRE_TYPE_SIZES[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id. Scores are merge priorities if `merges`, else log-probabilities."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    merges: bool
    adds_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting models with user-defined or unused pieces."""
        fields = list(_iter_fields(content))
        entries = [
            dict(_iter_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer = dict(_iter_fields(dict(fields).get(_TRAINER_SPEC, b"")))
        normalizer = dict(_iter_fields(dict(fields).get(_NORMALIZER_SPEC, b"")))
        types = [entry.get(_PIECE_TYPE, NORMAL) for entry in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or set(types) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "This is no unigram or BPE model, or it has user-defined pieces."
            )
        return cls(
            pieces=[entry[_PIECE_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            types=types,
            merges=model_type == _BPE,
            adds_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
        )

    def ids_of(self, piece_type: int) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id for piece_id, type_ in enumerate(self.types) if type_ == piece_type
        ]
