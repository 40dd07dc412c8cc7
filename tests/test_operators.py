"""Tests for distributed operators against brute-force results, with hot keys and long chains."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.support import get_physical_plan, collect_rows
from wardstar.operators.communities import detect_bipartite_communities
from wardstar.operators.components import (
    components_by_shared_value,
    connected_components,
)
from wardstar.operators.grouping import collect_bounded, distinct_with_barrier
from wardstar.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    SkewAwareLookup,
    fits_broadcast,
)
from wardstar.operators.key_filter import BloomFilter
from wardstar.operators.neighbours import nearest_by_cosine
from wardstar.operators.numbering import assign_ids
from wardstar.operators.ranking import with_rank_by_count, with_sorted_positions
from wardstar.operators.versions import (
    get_superseding_changes,
    link_previous_versions,
    range_partition_versions,
)


@pytest.fixture
def table(spark):
    def create_df(columns: str, rows):
        return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns.split()))

    return create_df


def test_fits_broadcast_accounts_for_string_size_and_row_count(spark, configured):
    with configured({BROADCAST_LIMIT_SETTING: "10000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(100).selectExpr("repeat('x', 100) AS text")
        )
        assert not fits_broadcast(spark.range(1000))


def test_large_lookup_spreads_hot_key_across_partitions_and_is_null_safe(
    spark, table, no_broadcasts, configured
):
    skewed_df = spark.range(3200, numPartitions=32).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'new' ELSE 'hot' END AS k"
    )
    joined_df = SkewAwareLookup(table("k v", [("hot", 1), (None, 2)]), ["k"]).attach(
        skewed_df
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        rows = collect_rows(
            joined_df.selectExpr("k", "v", "spark_partition_id() AS task")
        )
    assert Counter(row[:2] for row in rows) == {
        ("hot", 1): 3198,
        (None, 2): 1,
        ("new", None): 1,
    }
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < len(rows) / 3
    )


def test_distinct_with_barrier_uses_hash_aggregate_before_string_max(spark):
    df = spark.range(9).selectExpr("id % 2 AS k", "STRING(id) AS text")
    plan = get_physical_plan(
        distinct_with_barrier(df, "k", "text").groupBy("k").agg({"text": "max"})
    )
    assert "HashAggregate" in plan


def test_new_ids_do_not_collide_with_existing_ids_from_any_source(spark):
    members_df = spark.range(20_000).selectExpr(
        "id AS member", "IF(id % 3 = 0, 0, id % 50) AS zone"
    )
    assigned_ids_df = assign_ids(
        members_df.filter("member < 9000"), "id", ["member"], "zone"
    )
    external_ids_df = members_df.filter("member >= 19000").selectExpr(
        "*", "INT(member) AS id"
    )
    new_df = members_df.filter("member BETWEEN 9000 AND 18999")
    existing_df = assigned_ids_df.unionByName(external_ids_df)
    ids = dict(
        collect_rows(
            assign_ids(existing_df.unionByName(new_df, True), "id", ["member"], "zone"),
            "member",
            "id",
        )
    )
    assert len(set(ids.values())) == 20_000 and min(ids.values()) > 0
    assert dict(collect_rows(existing_df, "member", "id")).items() <= ids.items()


def test_only_newer_changes_supersede_existing_versions(table):
    columns = "record_id changed_at change_id value"
    existing_df = table(
        columns,
        [
            (1, 5, 1, "a"),
            (1, 7, 2, "b"),
            (2, 7, 3, "c"),
            (3, None, None, "d"),
            (5, 1, 1, "e"),
        ],
    )
    changes_df = table(
        columns,
        [
            (1, 7, 4, "tie"),
            (1, 6, 9, "late"),
            (2, 7, 3, "c"),
            (3, 0, 5, "x"),
            (4, 0, 6, "y"),
        ],
    )
    result_df = get_superseding_changes(changes_df, existing_df).selectExpr(
        "record_id", "value", "previous.value AS was"
    )
    assert sorted(collect_rows(result_df)) == [
        (1, "tie", "b"),
        (3, "x", "d"),
        (4, "y", None),
    ]


def generate_edge_case_groups() -> dict[str | None, list[int]]:
    rng = random.Random(4)
    return {
        "crowded": [10**12 + rng.randint(0, 10**7) for _ in range(3000)]
        + [10**12 + 5 * 10**9],
        "wide": [round(rng.gauss(0, 1) * 10 ** rng.randint(0, 14)) for _ in range(500)],
        "equal": [7] * 400 + [8],
        None: [3, -3],
        "single": [0],
    }


def test_positions_and_dense_ranks_match_full_sort(table):
    groups = {
        str(key): sorted(values) for key, values in generate_edge_case_groups().items()
    }
    df = table(
        "k v", [(key, value) for key, values in groups.items() for value in values]
    )
    ranked_df = with_rank_by_count(with_sorted_positions(df, ["k"], "v"), ["k"], "v")
    expected = []
    for key, values in groups.items():
        ranks = {
            value: rank for rank, value in enumerate(sorted(set(values))[::-1], start=1)
        }
        expected += [
            (
                key,
                v,
                len(values),
                bisect_left(values, v),
                bisect_right(values, v) - 1,
                ranks[v],
            )
            for v in values
        ]
    assert Counter(collect_rows(ranked_df)) == Counter(expected)


def test_connected_components_handles_long_chain_hub_and_cycle(table):
    chain = random.Random(5).sample(range(100), 100)
    hub = list(range(1000, 3000))
    cycle = [5000, 5001, 5002]
    edges = [
        *zip(chain, chain[1:]),
        *((2000, node) for node in hub),
        *product(cycle, cycle),
        (9, 9),
        (7000, 7000),
    ]
    expected = {
        node: min(nodes)
        for nodes in (chain, hub, cycle)
        for node in nodes
        if node != min(nodes)
    }
    assert sorted(collect_rows(connected_components(table("a b", edges)))) == sorted(
        expected.items()
    )


def test_components_by_shared_value_distinguishes_members_from_values(table):
    pairs_df = table(
        "member shared", [("a", "x"), ("c", "x"), ("c", "y"), ("b", "y"), ("x", "a")]
    )
    components_df = components_by_shared_value(pairs_df, "member", "shared")
    assert sorted(collect_rows(components_df)) == [("b", "a"), ("c", "a")]


@pytest.mark.parametrize("block_size", [16, 1000])
def test_nearest_neighbours_match_brute_force(table, block_size):
    rng = random.Random(6)
    vectors = {
        f"item{i:03}": Counter(
            f"f{i % 7 * 3 + int(rng.expovariate(0.6))}" for _ in range(12)
        )
        for i in range(120)
    }
    vectors |= {f"twin{i}": Counter(f1=i + 1) for i in range(20)}
    vectors |= {
        "alone": Counter(own=1),
        "faint": Counter(rare=10**7, f3=1),
        "pair": Counter(rare=1),
    }

    def cosine_similarity(x: Counter, y: Counter) -> float:
        return round(
            sum(x[f] * y[f] for f in x)
            / math.hypot(*x.values())
            / math.hypot(*y.values()),
            6,
        )

    expected = []
    for item, vector in vectors.items():
        neighbours = sorted(
            (-cosine_similarity(vector, neighbour_vector), neighbour)
            for neighbour, neighbour_vector in vectors.items()
            if neighbour != item and vector & neighbour_vector
        )
        expected += [
            (item, neighbour, -score, rank)
            for rank, (score, neighbour) in enumerate(neighbours[:3], start=1)
        ]
    counts_df = table(
        "item feature count",
        [
            (item, *entry)
            for item, vector in vectors.items()
            for entry in vector.items()
        ],
    )
    assert sorted(collect_rows(nearest_by_cosine(counts_df, 3, block_size))) == sorted(
        expected
    )


def test_planted_communities_are_recovered(table):
    rng = random.Random(7)
    edges = [
        (
            f"{area_town}{area}",
            f"{site_town}{site}",
            rng.randint(20, 90) if area_town == site_town else rng.randint(1, 4),
        )
        for area_town, site_town, area, site in product(
            "xyz", "xyz", range(5), range(4)
        )
    ]
    towns_by_community = defaultdict(set)
    communities_df = detect_bipartite_communities(table("a b weight", edges))
    for a, b, a_community, b_community in collect_rows(
        communities_df, "a", "b", "a_community", "b_community"
    ):
        towns_by_community[a_community].add(a[0])
        towns_by_community[b_community].add(b[0])
    assert sorted(map(sorted, towns_by_community.values())) == [["x"], ["y"], ["z"]]


def test_communities_converge_to_local_modularity_optimum(table):
    weights = np.random.default_rng(3).integers(1, 9, (9, 12)) ** 3
    edges_df = table(
        "a b weight", [(a, b, weight) for (a, b), weight in np.ndenumerate(weights)]
    )
    result = np.array(
        sorted(collect_rows(detect_bipartite_communities(edges_df)))
    ).reshape(9, 12, 5)
    a_membership = np.eye(9, dtype=int)[result[:, 0, 3]]
    b_membership = np.eye(9, dtype=int)[result[0, :, 4]]
    modularity_matrix = weights * weights.sum() - np.outer(
        weights.sum(axis=1), weights.sum(axis=0)
    )
    for gains, membership in (
        (modularity_matrix @ b_membership, a_membership),
        (modularity_matrix.T @ a_membership, b_membership),
    ):
        assert ((gains * membership).sum(axis=1) == gains.max(axis=1)).all()


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert collect_bounded(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_versions_are_linked_across_partitions_for_hot_key_with_tied_timestamps(
    table, configured
):
    rows = [(7, 100, n) for n in range(3000)] + [
        (n % 40, n % 997, n) for n in range(3000, 4000)
    ]
    changes_df = table("record_id second change_id", rows + rows[::9]).selectExpr(
        "record_id", "timestamp_seconds(second) AS changed_at", "change_id"
    )
    expected, latest_change_ids = [], {}
    for record_id, _, change_id in sorted(rows):
        expected.append((record_id, change_id, latest_change_ids.get(record_id)))
        latest_change_ids[record_id] = change_id
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert Counter(collect_rows(link_previous_versions(changes_df))) == Counter(
            expected
        )
        assert (
            max(
                Counter(
                    collect_rows(range_partition_versions(changes_df), "run")
                ).values()
            )
            < 1000
        )


def test_size_limited_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, configured
):
    df = spark.range(50_000).selectExpr("nullif(id, 1) AS id")
    keys_df = df.filter("id % 10 = 0 OR id IS NULL")
    with configured({BROADCAST_LIMIT_SETTING: "20000"}):
        assert not fits_broadcast(keys_df)
        bloom_filter = BloomFilter(keys_df, "id")
    matched_rows = collect_rows(bloom_filter.passing(df))
    unmatched_rows = collect_rows(bloom_filter.ruled_out(df))
    assert Counter(matched_rows + unmatched_rows) == Counter(collect_rows(df))
    assert set(collect_rows(keys_df)) - set(matched_rows) == {(None,)}
    assert len(matched_rows) < 5000 + 0.05 * 45_000
    assert "Exchange hashpartitioning" not in get_physical_plan(
        bloom_filter.passing(df), "simple"
    )


def test_bloom_filter_skips_count_when_n_keys_is_given(spark, monkeypatch):
    keys_df = spark.range(100)
    monkeypatch.setattr(keys_df, "count", lambda: pytest.fail("The keys were counted."))
    assert sorted(
        collect_rows(BloomFilter(keys_df, "id", n_keys=100).passing(keys_df))
    ) == collect_rows(keys_df)
