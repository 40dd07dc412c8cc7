"""Tests that token files round-trip the token ids produced by the `tokenizers` library."""

import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import documents, odd_rows, generate_text
from tests.support import collect_rows
from wardstar.llm import queries
from wardstar.llm.tables import DOCUMENTS
from wardstar.llm.token_files import read_token_files, write_token_files
from wardstar.llm.tokenizing import TextEncoder


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return queries.get_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    encode = Tokenizer.from_file(vocabulary).encode

    def encode_with_eos(text: str | None, end_id: int = 0) -> np.ndarray:
        return np.array(
            [*encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )

    return encode_with_eos


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_random_texts(name):
    rng = random.Random(1)
    path = queries.get_tokenizer_path(name)
    parts = [
        *"ast   \n\n\t'.,<|1éЖ×語🙂\x00\x1c\x85\xa0 　",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(5000)]
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"))
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_order_across_files(
    spark, tmp_path, vocabulary, ids_of, end_id
):
    rows = (
        [(n * 7 % 100 - 50, generate_text(n)) for n in range(100)]
        + odd_rows()
        + [(3, "same id")]
    )
    write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary, end_id, 150_000
    )
    actual = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
    doc_ids, starts, lengths, ids = zip(*actual)

    assert len(list(tmp_path.glob("*.svb"))) > 2
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    expected = ((doc_id, ids_of(text, end_id)) for doc_id, text in rows)
    assert Counter(zip(doc_ids, lengths, ids)) == Counter(
        (doc_id, len(token_ids), token_ids.tobytes()) for doc_id, token_ids in expected
    )


def test_sample_tokens_are_ranked_by_frequency_and_average_under_two_bytes(
    spark, small_data, tmp_path, ids_of
):
    rows = sorted(collect_rows(DOCUMENTS.read(spark, small_data), "doc_id", "text"))
    ids = [ids_of(text) for _, text in rows]
    starts = list(accumulate(map(len, ids), initial=0))
    assert sorted(
        collect_rows(queries.token_file_checksums(spark, small_data, str(tmp_path)))
    ) == [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    ]
    counts = Counter(np.sort(np.concatenate(ids)).tolist()).most_common()
    ranks = (
        spark.read.parquet(str(tmp_path / "ranks"))
        .orderBy("rank")
        .filter("occurrences > 0")
    )
    assert collect_rows(ranks, "token_id", "occurrences") == counts
    assert sum(path.stat().st_size for path in tmp_path.glob("*.svb")) < 2 * starts[-1]


def test_reading_truncated_file_raises(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, [(1, "text")]), str(tmp_path), vocabulary)
    next(tmp_path.glob("*.svb")).write_bytes(b"")
    with pytest.raises(PythonException, match="does not hold the ids"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_writes_no_token_files(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert (
        not list(tmp_path.glob("*.svb"))
        and read_token_files(spark, str(tmp_path)).isEmpty()
    )
