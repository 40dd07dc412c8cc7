"""Score a corpus with a distributed, unpruned n-gram language model.

A single scan tokenizes the texts and stores them as token blocks. Each block fetches the global
counts of its own n-grams (see `count_exchange`), builds its part of the backoff automaton (see
`automaton`) and traverses it. No machine holds the full model, nothing is broadcast and no text is
shuffled.

Counts are requested one order at a time. An n-gram cannot occur in another block unless its prefix
and suffix do, so most higher-order n-grams are counted locally. Words and n-grams are identified by
64-bit hashes.
"""

import io
import secrets
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wardstar.llm.arrays import lengths_to_offsets, pack, row_sums, unpack
from wardstar.llm.automaton import BackoffAutomaton, Ngrams, ngrams_by_order
from wardstar.llm.count_exchange import (
    FAN_OUT,
    REQUEST_SCHEMA,
    exchange_counts,
    build_requests,
    decode_totals,
)
from wardstar.llm.storage import SharedFolder
from wardstar.llm.tasks import (
    map_batches,
    map_groups,
    releasing_shuffles,
    sliced,
    spread,
    clean_text,
)
from wardstar.llm.words import split_on_whitespace
from wardstar.sources.scratch import materialize, make_scratch_path

NGRAM_ORDER = 3
BLOCK_TOKENS = 900_000

_END_KEY = 0
_SCORES_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " unigram_score double, score double"
)


@dataclass(frozen=True)
class _Block:
    """Complete documents concatenated into `tokens`, which index into the sorted `word_keys`."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    trains: np.ndarray
    lengths: np.ndarray
    word_keys: np.ndarray
    tokens: np.ndarray

    def save(self, folder: SharedFolder) -> int:
        """Write the block under a new random id and return that id."""
        deltas = np.diff(self.word_keys, prepend=np.uint64(0))
        packed = {"word_keys": pack(deltas), "tokens": pack(self.tokens)}
        arrays = vars(self) | {
            name: np.frombuffer(data, np.uint8) for name, data in packed.items()
        }
        block_id = secrets.randbits(63)
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        with folder.create(f"{block_id}.npz") as file:
            file.write(buffer.getbuffer())
        return block_id

    @classmethod
    def load(cls, folder: SharedFolder, block_id: int) -> "_Block":
        arrays = dict(np.load(io.BytesIO(folder.read(f"{block_id}.npz"))))
        arrays["word_keys"] = np.cumsum(unpack(arrays["word_keys"]))
        arrays["tokens"] = unpack(arrays["tokens"]).astype(np.int32)
        return cls(**arrays)


class _NgramCounts(NamedTuple):
    """N-grams, their training counts, and a mask of those that may also occur in other blocks."""

    grams: Ngrams
    totals: np.ndarray
    asked: np.ndarray


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    words = split_on_whitespace(pc.ascii_lower(batch["text"]))
    return (
        batch["doc_id"].fill_null(0).to_numpy().copy(),
        batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
        batch["trains"].to_numpy(zero_copy_only=False),
        np.diff(words.offsets) + 1,
        np.insert(words.hashes(), words.offsets[1:], _END_KEY),
    )


def _store_blocks(
    folder: SharedFolder, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_block(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        *doc_columns, hashes = map(np.concatenate, zip(*chunks))
        tokens, word_keys = pd.factorize(hashes, sort=True)
        block = _Block(*doc_columns, word_keys, tokens)
        train_tokens = block.lengths[block.trains].sum()
        return pa.record_batch(
            {"sender": [block.save(folder)], "train_tokens": [train_tokens]}
        )

    pending = []
    for chunk in map(_tokenize_batch, sliced(batches, limit=block_tokens)):
        pending.append(chunk)
        if sum(len(hashes) for *_, hashes in pending) >= block_tokens:
            yield write_block(pending)
            pending = []
    if pending:
        yield write_block(pending)


def _count_ngrams_by_order(
    block: _Block, replies: pa.Table, order: int
) -> Iterator[_NgramCounts]:
    """Yield the block's n-gram counts for each order. Totals are global for orders with replies."""
    train_mask = np.repeat(block.trains, block.lengths)
    occurs_elsewhere = np.ones(1, bool)
    for n, ngrams in enumerate(
        ngrams_by_order(block.tokens, block.word_keys, order), 1
    ):
        requested = (
            occurs_elsewhere[ngrams.histories] & occurs_elsewhere[ngrams.suffixes]
        )
        totals = ngrams.count(train_mask)
        occurs_elsewhere = np.zeros(len(requested), bool)
        if order_replies := replies.filter(pc.field("topic") == n):
            totals[requested], occurs_elsewhere[requested] = decode_totals(
                order_replies
            )
        yield _NgramCounts(ngrams, totals, requested)


def _request_counts(
    folder: SharedFolder, n: int, n_parts: int, replies: pa.Table
) -> pa.Table:
    sender = replies["sender"][0].as_py()
    *_, (ngrams, counts, requested) = _count_ngrams_by_order(
        _Block.load(folder, sender), replies, n
    )
    return build_requests(sender, n, ngrams.keys[requested], counts[requested], n_parts)


def _score_block(
    folder: SharedFolder, order: int, n_tokens: int, n_words: int, replies: pa.Table
) -> pa.Table:
    block = _Block.load(folder, replies["sender"][0].as_py())
    counts_by_order = (
        (c.grams, c.totals) for c in _count_ngrams_by_order(block, replies, order)
    )
    word_counts, _ = decode_totals(replies.filter(pc.field("topic") == 1))
    root_total = n_tokens + n_words + 1
    offsets = lengths_to_offsets(block.lengths)
    automaton = BackoffAutomaton(counts_by_order, order, block.tokens[-1], root_total)
    unigram_weights = np.log10((word_counts + 1) / root_total)
    return pa.table(
        {
            "doc_id": pa.array(block.doc_ids, mask=block.lacks_id),
            "trains": block.trains,
            "n_tokens": block.lengths,
            "n_known": row_sums((word_counts > 0)[block.tokens], offsets, np.int64),
            "train_tokens": np.full(len(block.lengths), n_tokens),
            "unigram_score": row_sums(unigram_weights[block.tokens], offsets),
            "score": row_sums(automaton.traverse(block.tokens), offsets),
        }
    )


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = NGRAM_ORDER,
    block_tokens: int = BLOCK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where `trains` is true, then score the full text of every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null
    or empty text has only the end token. Each output row has `doc_id`, `trains`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens` (total training tokens), and the text's
    log10 probability under the add-one unigram model (`unigram_score`) and the automaton (`score`).

    Duplicate rows are counted and scored separately. Null ids are preserved, and a null `trains` is
    treated as false. With no training rows, every score is 0. To score one corpus with a model
    trained on another, pass their union.
    """
    spark = docs.sparkSession
    folder = SharedFolder(spark, make_scratch_path(spark, "token-blocks"))
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(trains, lit(False)).alias("trains"),
        clean_text("text").alias("text"),
    )
    store = partial(_store_blocks, folder, block_tokens)
    blocks = materialize(
        map_batches(texts, store, "sender bigint, train_tokens bigint")
    )
    n_blocks, n_tokens = blocks.selectExpr(
        "greatest(count(*), 1)", "sum(train_tokens)"
    ).first()
    n_parts = min(n_blocks, fan_out)
    # Topic 0 is a placeholder with no counts, so each block has a row before its first reply.
    replies = blocks.selectExpr("sender", "0L AS topic")

    def map_blocks(func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return map_groups(
            spread(replies, n_blocks, "sender").groupBy("sender"), func, schema
        )

    for n in range(1, order + 1):
        requests = map_blocks(
            partial(_request_counts, folder, n, n_parts), REQUEST_SCHEMA
        )
        with releasing_shuffles(spark):
            order_replies = materialize(
                exchange_counts(requests, n_blocks, n_parts, fan_out)
            )
        replies = replies.unionByName(order_replies, allowMissingColumns=True)
    n_words = round(replies.where("topic = 1").agg(F.sum("share")).first()[0] or 0)
    return map_blocks(
        partial(_score_block, folder, order, n_tokens or 0, n_words), _SCORES_SCHEMA
    )
