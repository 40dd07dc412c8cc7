"""Exact nearest neighbours by cosine similarity, for sparse vectors of positive counts.

Vectors are clustered around centroids fitted on a bounded sample, and each cluster is split into
blocks of bounded size. Each item first finds its top k matches in its own block; the lowest of
those similarities is its threshold (`floor`). By the triangle inequality on angles, a cluster's
centroid and radius bound the similarity of its members, so clusters that cannot meet the threshold
are pruned before any rows are replicated. The remaining blocks are searched with matrix products
that return only a few rows per item, so the full set of candidate pairs is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from wardstar.operators.joins import SkewAwareLookup
from wardstar.sources.scratch import materialize
from wardstar.sources.shipping import ship_library

BLOCK_SIZE = 4096
DECIMAL_PLACES = 6

# Limits for centroid fitting. They affect performance, never the result.
_MAX_CENTROIDS = 512
_SAMPLES_PER_CENTROID = 32
_CENTROID_FEATURES = 1024

_CENTROIDS_PER_BLOCK = 2
_FIT_ITERATIONS = 10
_BATCH_ROWS = 512
_ANGLE_TOLERANCE = 1e-6
_BLOCK_KEYS = "cluster", "block"
_MATCH_SCHEMA = "item string, peer string, similarity double"


def _to_dense_matrix(profiles: pd.DataFrame, features: pd.Index) -> np.ndarray:
    matrix = np.zeros((len(profiles), len(features)))
    row_idx = np.repeat(np.arange(len(profiles)), profiles.features.map(len))
    col_idx = features.get_indexer(np.concatenate(profiles.features.to_list()))
    is_known = col_idx >= 0
    matrix[row_idx[is_known], col_idx[is_known]] = np.concatenate(
        profiles.counts.to_list()
    )[is_known]
    return matrix


def _find_top_k_matches(
    k: int, items: pd.DataFrame, peers: pd.DataFrame
) -> pd.DataFrame:
    """Return the k most similar peers for each item."""
    peers = peers.sort_values("item")
    features = pd.Index(np.concatenate(peers.features.to_list())).unique()
    peer_ids = peers["item"]
    peer_matrix = _to_dense_matrix(peers, features)
    results = []
    for start in range(0, len(items), _BATCH_ROWS):
        batch = items[start : start + _BATCH_ROWS]
        products = _to_dense_matrix(batch, features) @ peer_matrix.T
        self_idx = pd.Index(peer_ids).get_indexer(batch["item"])
        products[self_idx >= 0, self_idx[self_idx >= 0]] = 0
        scaled_sims = np.floor(
            products / np.outer(batch["norm"], peers["norm"]) * 10**DECIMAL_PLACES + 0.5
        )
        # Encode rounded similarity and the peer id tie-breaker in a single integer score.
        scores = np.where(products > 0, scaled_sims + 1, 0) * len(peers) - np.arange(
            len(peers)
        )
        top_k = np.argpartition(-scores, min(k, len(peers)) - 1, axis=1)[:, :k]
        row_idx, col_idx = np.nonzero(np.take_along_axis(scores, top_k, axis=1) > 0)
        matches = {
            "item": batch["item"].to_numpy()[row_idx],
            "peer": peer_ids.to_numpy()[top_k[row_idx, col_idx]],
            "similarity": scaled_sims[row_idx, top_k[row_idx, col_idx]]
            / 10**DECIMAL_PLACES,
        }
        results.append(pd.DataFrame(matches))
    return pd.concat(results)


@dataclass(frozen=True)
class _Centres:
    """Cluster centroids, as unit vectors over the most frequent features."""

    features: pd.Index
    vectors: np.ndarray

    @classmethod
    def fit(cls, sample: pd.DataFrame, n_centroids: int) -> "_Centres":
        """Run a few iterations of spherical k-means with farthest-first initialization."""
        feature_counts = pd.Series(
            np.concatenate(sample.features.to_list())
        ).value_counts()
        features = feature_counts.index[:_CENTROID_FEATURES]
        points = _to_dense_matrix(sample, features)
        points = points[points.any(axis=1)]
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        vectors = np.empty((n_centroids, len(features)))
        max_similarity = np.zeros(len(points))
        for i in range(n_centroids):
            vectors[i] = points[max_similarity.argmin()]
            max_similarity = np.maximum(max_similarity, points @ vectors[i])
        for _ in range(_FIT_ITERATIONS):
            labels = (points @ vectors.T).argmax(axis=1)
            sums = pd.DataFrame(points).groupby(labels).sum().to_numpy()
            vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        return cls(features, vectors)

    def _angles(self, profiles: pd.DataFrame) -> np.ndarray:
        products = _to_dense_matrix(profiles, self.features) @ self.vectors.T
        return np.arccos(np.minimum(products / profiles["norm"].to_numpy()[:, None], 1))

    def assign(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add each profile's nearest `cluster` and its `angle` to that centroid."""
        for profiles in batches:
            angles = self._angles(profiles)
            yield profiles.assign(
                cluster=angles.argmin(axis=1), angle=angles.min(axis=1)
            )

    def aim(
        self, radii: np.ndarray, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        """Add `targets`, the candidate clusters that could meet a profile's similarity `floor`."""
        for profiles in batches:
            max_angle = (
                np.arccos(profiles["floor"].to_numpy())[:, None] + _ANGLE_TOLERANCE
            )
            is_candidate = self._angles(profiles) - radii <= max_angle
            yield profiles.assign(targets=list(map(np.flatnonzero, is_candidate)))


def _match_within_blocks(blocked_df: DataFrame, k: int) -> DataFrame:
    def find_matches(block: pd.DataFrame) -> pd.DataFrame:
        return _find_top_k_matches(k, block, block)

    return blocked_df.groupBy(*_BLOCK_KEYS).applyInPandas(find_matches, _MATCH_SCHEMA)


def _match_across_blocks(
    queries: DataFrame, blocked_df: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Match queries to their candidate blocks, salting hot blocks and replicating them per salt."""

    def find_matches(items: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        return _find_top_k_matches(k, items, peers) if len(items) else pd.DataFrame()

    n_salts = expr(f"(count(*) - 1) div {block_size} + 1 AS n_shifts")
    salt_lookup = SkewAwareLookup(
        materialize(queries.groupBy(*_BLOCK_KEYS).agg(n_salts)), _BLOCK_KEYS
    )
    item_salt = "pmod(xxhash64(item), n_shifts)"
    all_salts = "explode(sequence(0, n_shifts - 1))"
    salted_queries = (
        salt_lookup.attach(queries)
        .withColumn("shift", expr(item_salt))
        .drop("n_shifts")
    )
    salted_peers = (
        salt_lookup.attach(blocked_df, "inner")
        .withColumn("shift", expr(all_salts))
        .drop("n_shifts")
    )
    cogrouped = salted_queries.groupBy(*_BLOCK_KEYS, "shift").cogroup(
        salted_peers.groupBy(*_BLOCK_KEYS, "shift")
    )
    return cogrouped.applyInPandas(find_matches, _MATCH_SCHEMA)


def _find_blocked_matches(
    profiles: DataFrame, n_items: int, k: int, block_size: int
) -> DataFrame:
    """Return each item's top k matches from its own block and from every candidate block."""
    n_centroids = min(
        _CENTROIDS_PER_BLOCK * math.ceil(n_items / block_size), _MAX_CENTROIDS
    )
    sample = profiles.orderBy(xxhash64("item")).limit(
        n_centroids * _SAMPLES_PER_CENTROID
    )
    centroids = _Centres.fit(sample.toArrow().to_pandas(), n_centroids)
    schema = f"{profiles.schema.toDDL()}, cluster int, angle double"
    clustered_df = materialize(profiles.mapInPandas(centroids.assign, schema))

    radii = np.full(len(centroids.vectors), -np.inf)
    n_blocks = [1] * len(centroids.vectors)
    cluster_stats = clustered_df.groupBy("cluster").agg(count("*"), F.max("angle"))
    for cluster, size, radius in cluster_stats.collect():
        radii[cluster], n_blocks[cluster] = radius, math.ceil(size / block_size)
    blocks_in_cluster = lit(n_blocks)[col("cluster")]
    blocked_df = clustered_df.withColumn(
        "block", pmod(F.hash("item"), blocks_in_cluster)
    )
    local_matches = materialize(_match_within_blocks(blocked_df, k))

    threshold = expr(
        f"IF(count(*) < {k}, 0, min(similarity) - 1E-{DECIMAL_PLACES}) AS floor"
    )
    threshold_df = blocked_df.join(
        local_matches.groupBy("item").agg(threshold), "item", "left"
    ).fillna(0, "floor")
    schema = f"{threshold_df.schema.toDDL()}, targets array<int>"
    queries = (
        materialize(threshold_df.mapInPandas(partial(centroids.aim, radii), schema))
        .withColumn("home", struct(*_BLOCK_KEYS))
        .withColumn("cluster", explode("targets"))
        .withColumn("block", explode(sequence(lit(0), blocks_in_cluster - 1)))
        .where(col("home") != struct(*_BLOCK_KEYS))
        .select(*profiles.columns, *_BLOCK_KEYS)
    )
    return local_matches.unionByName(
        _match_across_blocks(queries, blocked_df, k, block_size)
    )


def nearest_by_cosine(
    counts: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each item's k nearest neighbours among the items that share a feature with it.

    `counts` must be materialized, with one row per `item` and non-null `feature`, and a positive
    `count`. The result has `item`, `peer`, `similarity` rounded to `DECIMAL_PLACES`, and `rank`.
    Ties are broken by ascending `peer`.
    """
    ship_library()
    entries = counts.groupBy("item").agg(
        expr("collect_list(struct(count, feature)) AS entries"),
        expr("sqrt(sum(pow(count, 2))) AS norm"),
    )
    profiles = materialize(
        entries.selectExpr(
            "item", "norm", "entries.feature AS features", "entries.count AS counts"
        )
    )
    n_items = profiles.count()
    if n_items > block_size:
        matches = _find_blocked_matches(profiles, n_items, k, block_size)
    else:
        matches = _match_within_blocks(
            profiles.selectExpr("*", "0 AS cluster", "0 AS block"), k
        )
    rank_window = Window.partitionBy("item").orderBy(desc("similarity"), "peer")
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
