"""Exact Jaccard comparison of bags within candidate groups, partitioned into size-bounded cells.

Candidate pairs are never materialized as rows. Each cell compares a probe block with a target block
and emits only the edges needed to connect similar bags. Even a skewed group holding a third of the
corpus just splits into more cells.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardstar.llm.arrays import from_list_array, lengths_to_offsets
from wardstar.llm.tasks import map_batches
from wardstar.operators.joins import SkewAwareLookup
from wardstar.sources.scratch import materialize

BLOCK_ELEMENTS = 1 << 18

# Prevents rounding error from rejecting a similarity exactly equal to the threshold.
ROUNDING_TOLERANCE = 1e-9

_MIN_LOAD = 256
_EDGES_PER_BATCH = 1 << 16
_CELL_KEYS = "team", "probe_block", "target_block"


def _find_cell_edges(
    members: list[tuple], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form a spanning forest of a cell's similar bags.

    Targets must precede probes in `members`.
    """
    _, probe_flags, labels, bags = zip(*members)
    n_targets = probe_flags.count(False)
    labels = np.array(labels)
    sizes = np.array([len(bag) for bag in bags])
    offsets = lengths_to_offsets(sizes)
    codes, uniques = pd.factorize(np.concatenate(bags))
    target_codes = codes[: offsets[n_targets]]
    in_probe = np.zeros(len(uniques), np.int32)
    for probe in range(n_targets, len(bags)):
        label, probe_codes = labels[probe], codes[offsets[probe] : offsets[probe + 1]]
        label_differs = labels[:n_targets] != label
        if label_differs.any():
            in_probe[probe_codes] = 1
            overlap = np.add.reduceat(in_probe.take(target_codes), offsets[:n_targets])
            in_probe[probe_codes] = 0
            is_similar = overlap + ROUNDING_TOLERANCE >= threshold * (
                sizes[probe] + sizes[:n_targets] - overlap
            )
            matched_labels = np.unique(labels[:n_targets][is_similar & label_differs])
            labels[np.isin(labels, matched_labels)] = label
            yield from ((label, target_label) for target_label in matched_labels)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        elements, offsets = from_list_array(batch["bag"])
        cell_keys = zip(*(batch[name].to_pylist() for name in _CELL_KEYS))
        bags = np.split(elements, offsets[1:-1])
        yield from zip(
            cell_keys, batch["probes"].to_pylist(), batch["label"].to_pylist(), bags
        )


def _compare_cells(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        return pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    edges = []
    for _, members in groupby(_members(batches), itemgetter(0)):
        edges.extend(_find_cell_edges(list(members), threshold))
        if len(edges) >= _EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges = []
    yield to_record_batch(edges)


def find_similarity_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between labels that connect each probe to all similar targets in its group.

    `members` has `team` (the group key), `node`, `label`, `weight` and `probes` (false for targets).
    `bags` maps each `node` to its `bag`, a non-empty set of `weight` hashes.
    """
    members = materialize(members)
    load = f"greatest(weight, {_MIN_LOAD})"
    block_counts = members.groupBy("team").agg(
        expr(f"sum(IF(probes, {load}, 0)) div {BLOCK_ELEMENTS} + 1 AS n_probe_blocks"),
        expr(f"sum(IF(probes, 0, {load})) div {BLOCK_ELEMENTS} + 1 AS n_target_blocks"),
    )
    large_groups = SkewAwareLookup(
        materialize(block_counts.where("n_probe_blocks + n_target_blocks > 2")),
        ["team"],
    )
    assignments = (
        large_groups.attach(members)
        .fillna(1, ["n_probe_blocks", "n_target_blocks"])
        .selectExpr(
            "*",
            "pmod(xxhash64(node), IF(probes, n_probe_blocks, n_target_blocks)) AS own",
            "explode(sequence(0, IF(probes, n_target_blocks, n_probe_blocks) - 1)) AS met",
        )
        .selectExpr(
            "team",
            "IF(probes, own, met) AS probe_block",
            "IF(probes, met, own) AS target_block",
            "probes",
            "node",
            "label",
        )
    )
    cells = (
        assignments.join(bags, "node")
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "probes")
    )
    return map_batches(
        cells, partial(_compare_cells, threshold), "one bigint, other bigint"
    )
