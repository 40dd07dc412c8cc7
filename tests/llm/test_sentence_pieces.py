"""Tests for SentencePiece encoding and decoding against the reference SentencePiece library."""

import random
import struct
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, odd_rows, table
from tests.support import collect_rows
from wardstar.llm import queries
from wardstar.llm.arrays import lengths_to_offsets
from wardstar.llm.sentence_pieces import PieceCodec, SentencePieces
from wardstar.llm.suffix_array import SuffixArray
from wardstar.llm.tables import DOCUMENTS


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def build_model_proto(
    piece_scores: dict[str, float], model_type: int, piece_type: int = 1
) -> bytes:
    """Serialize a SentencePiece model protobuf with the given pieces, field by field."""

    def encode_length_delimited(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, type_id: int) -> bytes:
        return encode_length_delimited(
            1,
            encode_length_delimited(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, type_id),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*entry, piece_type) for entry in piece_scores.items()),
    ]
    specs = encode_length_delimited(
        2, bytes([24, model_type])
    ) + encode_length_delimited(3, encode_length_delimited(1, b"identity"))
    return b"".join(pieces) + specs


@pytest.mark.parametrize("n_symbols", [1, 3, 5000])
def test_suffix_array_finds_all_occurrences(n_symbols):
    rng = random.Random(n_symbols)
    text = rng.choices(range(n_symbols), k=300) * 2
    patterns = [text[start : start + rng.randint(1, 16)] for start in range(0, 600, 7)]
    patterns += [[10**6], [text[-1], 10**6], [*text[-3:], 0]]
    offsets = lengths_to_offsets([len(pattern) for pattern in patterns])
    actual = SuffixArray(np.array(text), 16).occurrences(
        np.concatenate(patterns), offsets
    )
    assert sorted(zip(*actual)) == [
        (pattern_index, start)
        for (pattern_index, pattern), start in product(
            enumerate(patterns), range(len(text))
        )
        if text[start : start + len(pattern)] == pattern
    ]


def test_codec_matches_library_on_random_texts(model_file, library):
    rng = random.Random(1)
    parts = [*"aet  \n=-.0é語🙂▁\x00ᚠ", "the", "tion", "<s>", " " * 17, "----"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)]
    codec = PieceCodec(Path(model_file).read_bytes())
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).cast(pa.string()).to_pylist() == library.decode(
        ids.to_pylist()
    )


def test_encoding_matches_library_on_very_long_words(model_file, library):
    texts = ["a" * 200_001, "".join(random.Random(3).choices("aeinrst", k=100_000))]
    ids = PieceCodec(Path(model_file).read_bytes()).encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize(
    "extra", [[], ["a▁b", "ad"]], ids=["within words", "across words"]
)
def test_encoding_matches_library_with_custom_vocabularies(model_type, extra):
    rng = random.Random(2)
    multi_char_pieces = [
        "".join(chars) for n in (2, 3) for chars in product("▁ab", *["abc"] * (n - 1))
    ]
    pieces = [*"▁abc", *rng.sample(multi_char_pieces, 24), *extra]
    model_proto = build_model_proto(
        {piece: -rng.randint(9, 999) / 64 for piece in pieces}, model_type
    )
    texts = [
        "".join(rng.choices("aabbc  dé", k=rng.randint(0, 25))) for _ in range(1000)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert PieceCodec(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_models_and_out_of_range_ids():
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(build_model_proto({"a": -1}, 1, piece_type=4))
    with pytest.raises(ValueError, match="between 0 and 1"):
        PieceCodec(build_model_proto({"a": -1}, 1)).decode(pa.array([[2]]))


def test_encode_documents_matches_library_and_flags_round_trip_failures(
    spark, small_data, model_file, library
):
    rows = (
        collect_rows(DOCUMENTS.read(spark, small_data), "doc_id", "text")
        + odd_rows()
        + [(-1, "a▁b")]
    )
    actual = collect_rows(
        SentencePieces(spark, model_file).encode_documents(documents(spark, rows))
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert Counter((row[0], tuple(row[1]), *row[2:]) for row in actual) == Counter(
        (doc_id, tuple(ids), len(ids), doc_id != -1) for doc_id, ids in expected
    )


def test_encodes_and_decodes_columns(spark, model_file, library):
    tokenizer = SentencePieces(spark, model_file)
    id_lists = [
        None,
        [],
        [1, *library.encode("Hi there"), 2],
        [0],
        [library.piece_to_id("<0xC3>")],
    ]
    ids_df = table(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded = sorted(collect_rows(ids_df.select("n", tokenizer.decode("ids"))))
    assert [text for _, text in decoded] == ["", "", "Hi there", " ⁇ ", "�"]
    docs = documents(spark, [(1, " é\n")])
    assert collect_rows(docs.select(tokenizer.decode(tokenizer.encode("text")))) == [
        (" é\n",)
    ]
    assert tokenizer.encode_documents(documents(spark, [])).isEmpty()
