"""Compact binary storage for token ids, ranked by frequency and encoded in one to four bytes each.

A folder holds `.svb` files and two Parquet tables. `ranks` maps each rank to its token id. `files`
is the manifest, written last, which lists each file with its starting token offset. A file is a
sequence of blocks. All numbers are little-endian, and a block of `n` documents has this layout:

    "SVB1", then n, control size and data size    4 bytes and 3 x uint64
    document ids, then their token counts         2 x n x int64
    null mask for the document ids                n bytes
    control bytes, then data bytes                the ranks, encoded with `varbyte`
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from wardstar.llm import varbyte
from wardstar.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    to_binary_array,
)
from wardstar.llm.storage import SharedFolder, make_unique_filename
from wardstar.llm.tasks import select_id_and_text, map_batches, iter_rows, sliced
from wardstar.llm.tokenizing import text_encoder
from wardstar.sources.scratch import materialize

IDS_PER_FILE = 8 << 20

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sQQQ")
_ENCODE_BATCH_BYTES = 4 << 20
_RANKS_SCHEMA = "rank bigint, token_id bigint, occurrences bigint"
_FILES_SCHEMA = "file string, n_documents bigint, n_tokens bigint"


def _tokenize(
    definition: Broadcast,
    end_id: int,
    width: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, limit=_ENCODE_BATCH_BYTES):
        ids, offsets = from_list_array(
            text_encoder(definition.value).encode(batch["text"])
        )
        ids_with_eos = np.insert(ids.astype(width), offsets[1:], end_id)
        byte_offsets = (offsets + np.arange(len(offsets))) * width.itemsize
        yield batch.select(["doc_id"]).append_column(
            "ids", to_binary_array(ids_with_eos.view(np.uint8), byte_offsets)
        )


def _count_ids(
    n_ids: int, width: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in sliced(batches, "ids"):
        counts += np.bincount(
            from_binary_array(batch["ids"])[0].view(width), minlength=n_ids
        )
    yield pa.record_batch({"token_id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _collect_token_counts(
    tokenized_df: DataFrame, n_ids: int, width: np.dtype
) -> np.ndarray:
    count_partition = partial(_count_ids, n_ids, width)
    partial_counts_df = map_batches(
        tokenized_df.select("ids"), count_partition, "token_id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_ranks(
    rank_of: np.ndarray, width: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "ids"):
        id_bytes, byte_offsets = from_binary_array(batch["ids"])
        lengths = np.diff(byte_offsets) // width.itemsize
        control, data = varbyte.encode(rank_of.take(id_bytes.view(width)), lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "control": control,
                "data": data,
            }
        )


def _block(batch: pa.RecordBatch) -> bytes:
    control = from_binary_array(batch["control"])[0]
    data = from_binary_array(batch["data"])[0]
    sections = (
        batch["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        batch["n_tokens"].to_numpy().astype("<i8"),
        batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
        control,
        data,
    )
    header = _HEADER.pack(_MAGIC, len(batch), len(control), len(data))
    return header + b"".join(section.tobytes() for section in sections)


def _write_file(
    folder: SharedFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = sliced(batches, "data")
    if (first := next(blocks, None)) is None:
        return
    name = make_unique_filename(".svb")
    n_documents = 0
    n_tokens = 0
    with folder.create(name) as file:
        for batch in chain([first], blocks):
            file.write(_block(batch))
            n_documents += len(batch)
            n_tokens += int(batch["n_tokens"].to_numpy().sum())
    yield pa.record_batch(
        {"file": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Write each document's untruncated token ids, followed by `end_id`, by ascending `doc_id`.

    Texts are tokenized once. The most frequent token id in the corpus gets rank 0, and ties go to
    the smaller id. A null or empty text produces only `end_id`. Null document ids sort first, and
    rows with duplicate ids are all written, ordered deterministically by content. An empty table
    produces no token files. The folder must not already contain token files.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    n_ids = max(text_encoder(definition).n_ids, end_id + 1)
    width = np.min_scalar_type(n_ids - 1)
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), end_id, width
    )
    tokenized_df = map_batches(
        select_id_and_text(docs), tokenize, "doc_id bigint, ids binary"
    )
    tokenized_df = materialize(tokenized_df, compression="zstd")

    counts = _collect_token_counts(tokenized_df, n_ids, width)
    ids_by_rank = np.argsort(-counts, kind="stable")
    ranks = {
        "rank": np.arange(n_ids),
        "token_id": ids_by_rank,
        "occurrences": counts[ids_by_rank],
    }
    spark.createDataFrame(pa.table(ranks)).write.parquet(f"{folder}/ranks")

    encoded_df = map_batches(
        tokenized_df,
        partial(_encode_ranks, np.argsort(ids_by_rank).astype(np.uint32), width),
        "doc_id bigint, n_tokens bigint, control binary, data binary",
    ).withColumns(
        {"content": xxhash64("control", "data"), "origin": spark_partition_id()}
    )
    # Include the source partition id in the key so that duplicate rows can be split across files.
    sort_keys = "doc_id", "content", "origin"
    n_files = int(counts.sum()) // ids_per_file + 1
    sorted_df = encoded_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    manifest_df = map_batches(
        sorted_df, partial(_write_file, SharedFolder(spark, folder)), _FILES_SCHEMA
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    materialize(manifest_df).withColumn("start", start).write.parquet(f"{folder}/files")


def _read_files(
    folder: SharedFolder, id_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in iter_rows(batches):
        start = entry["start"]
        with folder.open(entry["file"]) as file:
            while header := file.read(_HEADER.size):
                magic, n, *sizes = _HEADER.unpack(header)
                if magic != _MAGIC:
                    raise ValueError(f"{entry['file']} is not a token file.")
                doc_ids, lengths = np.frombuffer(file.read(16 * n), "<i8").reshape(2, n)
                null_mask = np.frombuffer(file.read(n), bool)
                control, data = (
                    np.frombuffer(file.read(size), np.uint8) for size in sizes
                )
                ids = id_of.take(varbyte.decode(control, data, lengths))
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=null_mask),
                        "start": start + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": to_binary_array(
                            ids.view(np.uint8), offsets * ids.itemsize
                        ),
                    }
                )
                start += offsets[-1]
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"{entry['file']} does not hold the ids that were written to it."
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for each document in a folder of token files.

    `start` is the document's global token offset. `ids` is a binary column of little-endian
    unsigned 32-bit integers, readable with `numpy.frombuffer`. A truncated file raises an error.
    """
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    ids_by_rank = ranks["token_id"].to_numpy().astype("<u4")
    manifest_df = spark.read.schema(f"{_FILES_SCHEMA}, start bigint").parquet(
        f"{folder}/files"
    )
    return map_batches(
        manifest_df.repartition(max(manifest_df.count(), 1)),
        partial(_read_files, SharedFolder(spark, folder), ids_by_rank),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
