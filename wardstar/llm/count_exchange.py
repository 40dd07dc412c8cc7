"""Aggregate key counts across a corpus and send each block the totals for its own keys.

Each sender range-partitions its sorted 64-bit keys and sends each partition, compressed with its
local counts, to the task that aggregates it. The reply lists totals in request order, so keys are
sent only once. A key appears once per sender regardless of frequency, which avoids partition skew.
Counts are encoded as a *tally*: twice the count, plus one if multiple senders are known to have
the key.

A sender writes to at most `FAN_OUT` partitions, and a task reads from at most about as many
senders, which keeps messages large and tasks small at any scale. With more senders, relays merge
each group's requests and forward them over finer partitions: a butterfly all-reduce using shuffles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from wardstar.llm.arrays import lengths_to_offsets, pack, row_sums, run_offsets, unpack
from wardstar.llm.tasks import map_groups
from wardstar.sources.scratch import materialize

FAN_OUT = 256

REQUEST_SCHEMA = "sender bigint, topic bigint, part bigint, keys binary, tallies binary"
_REPLY_SCHEMA = "sender bigint, topic bigint, part bigint, tallies binary, share double"


def _build_messages(
    sender: int, topic: int, keys: np.ndarray, tallies: np.ndarray, n_parts: int
) -> pa.Table:
    partition_ids = (
        (keys >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
    ).view(np.int64)
    bounds = run_offsets(partition_ids)
    runs = list(map(slice, bounds, bounds[1:]))
    key_deltas = (np.diff(keys[run], prepend=np.uint64(0)) for run in runs)
    return pa.table(
        {
            "sender": np.full(len(runs), sender),
            "topic": np.full(len(runs), topic),
            "part": partition_ids[bounds[:-1]],
            "keys": pa.array(map(pack, key_deltas), pa.binary()),
            "tallies": pa.array([pack(tallies[run]) for run in runs], pa.binary()),
        }
    )


def build_requests(
    sender: int, topic: int, keys: np.ndarray, counts: np.ndarray, n_parts: int
) -> pa.Table:
    """Build one request per non-empty range partition. `keys` must be sorted and distinct."""
    return _build_messages(sender, topic, keys, 2 * counts, n_parts)


def _decode_counts(messages: pa.Table) -> np.ndarray:
    parts = [
        unpack(packed) for packed in messages.sort_by("part")["tallies"].to_pylist()
    ]
    return np.concatenate(parts).view(np.int64)


def decode_totals(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's total and whether other senders have it, for one sender and topic."""
    tallies = _decode_counts(replies)
    return tallies >> 1, tallies & 1 == 1


class _MergedRequests:
    """Requests from multiple senders for one partition, aggregated by key."""

    def __init__(self, messages: pa.Table):
        keys = [
            np.cumsum(unpack(key_deltas)) for key_deltas in messages["keys"].to_pylist()
        ]
        self._addresses = messages.select(["sender", "topic", "part"])
        self._offsets = lengths_to_offsets([len(sender_keys) for sender_keys in keys])
        self._counts, is_shared = np.divmod(_decode_counts(messages), 2)
        self.keys, self._places = np.unique(np.concatenate(keys), return_inverse=True)
        self.tallies = (np.bincount(self._places, 1 + is_shared) > 1).astype(np.int64)
        np.add.at(self.tallies, self._places, 2 * self._counts)

    def replies(self, tallies: np.ndarray) -> pa.Table:
        reply_tallies = tallies[self._places]
        packed = pa.array(
            map(pack, np.split(reply_tallies, self._offsets[1:-1])), pa.binary()
        )
        shares = row_sums(
            self._counts / np.maximum(reply_tallies >> 1, 1), self._offsets
        )
        return self._addresses.append_column("tallies", packed).append_column(
            "share", [shares]
        )


def _reply_to_requests(messages: pa.Table) -> pa.Table:
    merged = _MergedRequests(messages)
    return merged.replies(merged.tallies)


def _forward_requests(n_parts: int, messages: pa.Table) -> pa.Table:
    merged = _MergedRequests(messages)
    relay = messages["relay"][0].as_py()
    topic = messages["topic"][0].as_py()
    return _build_messages(relay, topic, merged.keys, merged.tallies, n_parts)


def _relay_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
    return _MergedRequests(messages).replies(_decode_counts(replies))


def exchange_counts(
    messages: DataFrame, n_senders: int, n_parts: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Reply to each message that `build_requests` made with `n_parts`. See `decode_totals`.

    `share` is the sum over keys of the fraction of each total that this request contributed. Across
    all replies for a topic, shares thus sum to the number of distinct keys with a non-zero count.
    """
    if n_senders <= fan_out:
        return map_groups(
            messages.groupBy("topic", "part"), _reply_to_requests, _REPLY_SCHEMA
        )
    n_relays = -(-n_senders // fan_out)
    split_factor = min(n_relays, fan_out)
    routed_requests = materialize(
        messages.withColumn("relay", pmod("sender", lit(n_relays)))
    )
    request_groups = routed_requests.groupBy("topic", "part", "relay")
    relay_requests = map_groups(
        request_groups,
        partial(_forward_requests, n_parts * split_factor),
        REQUEST_SCHEMA,
    )
    replies = materialize(
        exchange_counts(relay_requests, n_relays, n_parts * split_factor, fan_out)
    )
    reply_groups = replies.groupBy("topic", expr(f"part div {split_factor}"), "sender")
    return request_groups.cogroup(reply_groups).applyInArrow(
        _relay_replies, _REPLY_SCHEMA
    )
