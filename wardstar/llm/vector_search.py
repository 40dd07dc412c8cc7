"""Exact top-k search by integer inner product, over a forest of M-trees.

Vectors are hash-partitioned evenly into trees of bounded size, whose pages are stored as a table.
Each task searches one tree for one block of queries, and the per-tree results are then ranked
globally for each query. Partitioning ignores vector values, so even a vector shared by a third of
the rows causes no skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from wardstar.llm.arrays import from_list_array, to_list_array
from wardstar.llm.metric_tree import MetricTree
from wardstar.llm.tasks import map_groups, spread
from wardstar.sources.scratch import materialize
from wardstar.sources.shipping import ship_library

SCALE = 1024
VECTORS_PER_TREE = 1 << 14
QUERY_BLOCK_SIZE = 1 << 14

_QUERY_BATCH_SIZE = 512
_PAGES_SCHEMA = (
    "tree bigint, page bigint, vec_id bigint, vector array<bigint>,"
    " parent_distance double, radius double, child bigint"
)
_RESULTS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int = SCALE) -> Column:
    """Map each component to floor(scale * x), or to null if it is null, non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a null-free vector whose products fit in 64 bits; add row ids."""
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = typed.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return materialize(valid.withColumn("row", monotonically_increasing_id()))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("row"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return expr(f"explode(sequence(0L, {n_buckets - 1}L))")


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    ragged = [from_list_array(column) for column in columns]
    width = max(np.diff(offsets).max() for _, offsets in ragged)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, (values, offsets) in zip(matrices, ragged):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices


def _build_tree(rows: pa.Table) -> pa.Table:
    tree = MetricTree.build(
        rows["vec_id"].to_numpy(), *_to_padded_matrices(rows["vector"])
    )
    n_entries, width = tree.vector.shape
    vectors = to_list_array(tree.vector.ravel(), np.arange(n_entries + 1) * width)
    tree_ids = np.full(n_entries, rows["tree"][0].as_py())
    return pa.table({"tree": tree_ids} | vars(tree) | {"vector": vectors})


def _search_tree(k: int, entries: pa.Table, queries: pa.Table) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if len(entries) and len(queries):
        entries = entries.sort_by("page")
        vectors, query_vectors = _to_padded_matrices(
            entries["vector"], queries["vector"]
        )
        scalar_columns = "page", "vec_id", "parent_distance", "radius", "child"
        tree = MetricTree(
            vector=vectors,
            **{name: entries[name].to_numpy() for name in scalar_columns},
        )
        row_ids = queries["row"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        for batch in np.array_split(
            np.arange(len(query_ids)), -(-len(query_ids) // _QUERY_BATCH_SIZE)
        ):
            top_k = tree.search(query_vectors[batch], query_ids[batch], k)
            hit_mask = top_k.found()
            query_indices = batch[np.nonzero(hit_mask)[0]]
            results.append(
                [
                    row_ids[query_indices],
                    query_ids[query_indices],
                    top_k.ids[hit_mask],
                    top_k.scores[hit_mask],
                ]
            )
    return pa.table(
        list(np.hstack(results)), names=["query", "query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class VectorIndex:
    """An M-tree forest held as a table of entries, which can be persisted and reused."""

    pages: DataFrame
    n_trees: int

    @classmethod
    def build(
        cls, vectors: DataFrame, vectors_per_tree: int = VECTORS_PER_TREE
    ) -> "VectorIndex":
        """Build an index from the columns `vec_id` and `vector` (an array of integers).

        Rows are skipped if the id, the vector or any component is null, or if the vector's norm is
        2**31 or more. Vectors may differ in dimension; missing components are treated as 0.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        n_trees = valid_vectors.count() // vectors_per_tree + 1
        tree_groups = spread(
            valid_vectors.withColumn("tree", _hash_bucket(n_trees)), n_trees, "tree"
        ).groupBy("tree")
        return cls(
            materialize(map_groups(tree_groups, _build_tree, _PAGES_SCHEMA)), n_trees
        )

    def search(
        self, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK_SIZE
    ) -> DataFrame:
        """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

        Queries use the same schema and validity rules as indexed rows. Rows with the query's own id
        are excluded, and ties go to the smaller id. If there are fewer than `k` candidates, all are
        returned. Neither candidates nor queries are deduplicated.
        """
        ship_library()
        valid_queries = _filter_valid_vectors(queries)
        n_blocks = valid_queries.count() // query_block + 1
        entries = self.pages.withColumn("block", _explode_buckets(n_blocks))
        blocks = valid_queries.withColumns(
            {"block": _hash_bucket(n_blocks), "tree": _explode_buckets(self.n_trees)}
        )
        tree_groups, query_groups = (
            spread(df, self.n_trees * n_blocks, "tree", "block").groupBy(
                "tree", "block"
            )
            for df in (entries, blocks)
        )
        candidates = tree_groups.cogroup(query_groups).applyInArrow(
            partial(_search_tree, k), _RESULTS_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)
