"""Tests for BagMinHash and near-duplicate clustering against exact pairwise similarities."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_rows, generate_text, words
from tests.support import collect_rows
from wardstar.llm import overlaps, queries
from wardstar.llm.arrays import mix64, lengths_to_offsets
from wardstar.llm.bag_minhash import compute_signatures
from wardstar.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from wardstar.llm.tables import DOCUMENTS


def similarity(left: Counter, right: Counter) -> float:
    intersection_size = sum(
        min(left[key], right[key]) for key in left.keys() & right.keys()
    )
    return intersection_size / (left.total() + right.total() - intersection_size)


def compute_bag_signatures(bags: list[Counter], signature_size: int) -> np.ndarray:
    elements = mix64(np.array([element for bag in bags for element in bag], np.uint64))
    weights = np.array([weight for bag in bags for weight in bag.values()], np.int64)
    return compute_signatures(
        elements,
        weights,
        lengths_to_offsets([len(bag) for bag in bags]),
        signature_size,
    )


def compute_reference_clusters(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    tokens_by_id = {doc_id: (text or "").lower().split() for doc_id, text in rows}
    bags = {
        doc_id: Counter(
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        )
        for doc_id, tokens in tokens_by_id.items()
    }
    clusters = {doc_id: doc_id for doc_id in bags}
    for left_id, right_id in combinations(bags, 2):
        low, high = sorted([clusters[left_id], clusters[right_id]])
        if low != high and similarity(bags[left_id], bags[right_id]) >= 0.8:
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


@pytest.mark.parametrize(
    "one, other",
    [
        (Counter({1: 1}), Counter({1: 3})),
        (Counter({1: 700, 2: 5}), Counter({1: 1000, 2: 6, 3: 90})),
        (Counter(range(900)), Counter(range(100, 1000))),
        (
            Counter({n: n % 7 + 1 for n in range(200)}),
            Counter({n: n % 11 + 1 for n in range(200)}),
        ),
        (Counter({1: 5}), Counter({2: 5})),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    size, expected = 20_000, similarity(one, other)
    signature_a, signature_b = compute_bag_signatures([one, other], size)
    assert (
        abs((signature_a == signature_b).mean() - expected)
        <= 4 * (expected * (1 - expected) / size) ** 0.5
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [Counter(random.Random(n).choices(range(50), k=n)) for n in range(300)]
    batch_signatures = compute_bag_signatures(bags, 32)
    assert not batch_signatures[0].any() and batch_signatures[1:].all()
    assert all(
        (compute_bag_signatures([bags[n]], 32) == batch_signatures[n]).all()
        for n in range(0, 300, 13)
    )


def test_sample_clusters_match_all_pairs_reference(spark, small_data):
    expected = compute_reference_clusters(
        collect_rows(DOCUMENTS.read(spark, small_data), "doc_id", "text")
    )
    actual = collect_rows(queries.near_duplicates(spark, small_data))
    assert sorted(actual) == sorted(
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_skewed_buckets_cluster_correctly_with_small_blocks_and_no_broadcasts(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(overlaps, "BLOCK_ELEMENTS", 4000)
    rng = random.Random(1)
    base_words = words(1, 120)
    shared_prefix = generate_text(2, 60)

    def generate_variant(n_edits: int) -> str:
        edit_positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"edit{i}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [generate_variant(rng.randint(1, 5)) for _ in range(150)]
    texts += [
        f"{shared_prefix} {generate_text(n, rng.randint(3, 30))}"
        for n in range(10, 110)
    ]
    texts += [
        " ".join(words(3, 400)[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += ["echo " * count for count in (20, 24, 40, 41, 90)] + [
        generate_text(4)
    ] * 150
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert dict(
        collect_rows(cluster_near_duplicates(documents(spark, rows)))
    ) == compute_reference_clusters(rows)


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    distinct_words = [f"w{n}" for n in range(104)]
    rows = [
        (1, " ".join(distinct_words)),
        (2, " ".join(distinct_words[:84]).upper()),
        (3, " ".join(distinct_words[21:])),
        (4, generate_text(-1, 200_000) + " and a new ending"),
        (5, generate_text(-1, 100_000) + " " + generate_text(5, 100_000)),
        (None, generate_text(-2)),
        *odd_rows(),
    ]
    docs = documents(spark, rows)
    duplicate_to_cluster = {2: 1, 9001: 9000, 9002: 9000, 9008: 4}
    expected_clusters = [
        (doc_id, duplicate_to_cluster.get(doc_id, doc_id)) for doc_id, _ in rows
    ]
    assert Counter(collect_rows(cluster_near_duplicates(docs))) == Counter(
        expected_clusters
    )
    expected_df = documents(
        spark, {row for row in rows if row[0] not in duplicate_to_cluster}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and Counter(
        collect_rows(deduplicated_df)
    ) == Counter(collect_rows(expected_df))


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
