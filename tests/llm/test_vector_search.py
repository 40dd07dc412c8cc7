"""Tests for the M-tree and distributed search against brute-force inner product search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import table
from tests.support import collect_rows
from wardstar.llm import queries
from wardstar.llm.metric_tree import MetricTree
from wardstar.llm.tables import EMBEDDINGS
from wardstar.llm.vector_search import VectorIndex, quantize


def brute_force_search(
    query_rows: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = (row for row in rows if row[0] != query_id)
        top_k = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def vectors(spark, rows):
    return table(spark, "vec_id bigint, vector array<bigint>", rows)


@pytest.mark.parametrize("n_rows", [1, 2, 5, 257, 600])
@pytest.mark.parametrize(
    "largest", [1, 1000, 10**9], ids=["ties", "plain", "beyond doubles"]
)
def test_tree_search_matches_brute_force(n_rows, largest):
    rng = np.random.default_rng(n_rows)
    matrix = rng.integers(-largest, largest + 1, (n_rows, 3))
    ids = rng.permutation(n_rows) - 9
    top_k = MetricTree.build(ids, matrix, capacity=4).search(matrix[:25], ids[:25], k=6)
    hit_indices = np.argwhere(top_k.found())
    actual = [
        (ids[q], pos + 1, top_k.ids[q, pos], top_k.scores[q, pos])
        for q, pos in hit_indices
    ]
    rows = list(zip(ids.tolist(), matrix.tolist()))
    assert sorted(actual) == brute_force_search(rows[:25], rows, 6)


def test_search_prunes_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    ids = np.arange(8192)
    matrix = rng.integers(-1000, 1000, (64, 8))[ids % 64] + rng.integers(
        -30, 30, (8192, 8)
    )
    top_k = MetricTree.build(ids, matrix, capacity=16).search(
        matrix[:100], ids[:100], k=10
    )
    assert top_k.n_products < 0.2 * 100 * len(ids)


def test_edge_case_rows_match_brute_force_across_trees_and_query_blocks(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-9, 9, (200, 4)).tolist()))
    rows += [(n, [5, 5, 5, 5]) for n in range(200, 300)]
    rows += [
        (300, []),
        (310, [0, 0, 0, 0]),
        (320, [40]),
        *[(330, [1, 30, 3, 4, 5, 6])] * 2,
    ]
    invalid_rows = [(None, [99, 99]), (400, None), (410, [99, None]), (420, [2**40])]
    vectors_df = vectors(spark, rows + invalid_rows)
    result_df = VectorIndex.build(vectors_df, 40).search(
        vectors_df.filter("vec_id % 10 = 0"), 5, query_block=9
    )
    query_rows = [row for row in rows if row[0] % 10 == 0]
    assert sorted(collect_rows(result_df)) == brute_force_search(query_rows, rows, 5)


def test_few_or_no_candidates(spark):
    pair_df = vectors(spark, [(1, [2]), (2, [-3])])
    empty_df = vectors(spark, [])
    assert sorted(collect_rows(VectorIndex.build(pair_df).search(pair_df))) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert VectorIndex.build(empty_df).search(pair_df).isEmpty()
    assert VectorIndex.build(pair_df).search(empty_df).isEmpty()


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    values = [0.5, -0.0001, None, math.nan, math.inf, -math.inf, 1e30]
    embeddings_df = table(spark, "embedding array<float>", [(values,)])
    assert collect_rows(embeddings_df.select(quantize("embedding"))) == [
        ([512, -1, *[None] * 5],)
    ]


def test_nearest_vectors_match_brute_force_on_sample_data(spark, small_data):
    embeddings = collect_rows(EMBEDDINGS.read(spark, small_data))
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
    ]
    expected = brute_force_search([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert sorted(collect_rows(queries.nearest_vectors(spark, small_data))) == expected
