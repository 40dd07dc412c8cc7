"""Tests that sketches and samples stay within their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import (
    assert_results_equal,
    load_encounters,
    create_input_df,
    record,
    make_records,
    collect_rows,
)
from wardstar.model.encounters import build_labelled_encounters
from wardstar.sources.tables import DISCHARGES
from wardstar.studies import estimates, queries


@pytest.fixture(scope="module")
def encounters(awkward_data):
    return load_encounters(
        awkward_data,
        "record_id, region, facility_name, age_label, apr_drg_code, cents,"
        " to_json((hospital, patient, clinical, admission))::VARCHAR AS combination",
    )


def test_distinct_combinations_are_estimated_within_five_percent(
    spark, awkward_data, encounters
):
    regions = {None: encounters, **dict(list(encounters.groupby("region")))}
    actual = {
        region: metrics
        for region, *metrics in collect_rows(
            queries.approx_unique_encounters(spark, awkward_data)
        )
    }
    assert actual == {
        region: [
            len(group),
            pytest.approx(group.combination.nunique(), rel=0.05, abs=3),
        ]
        for region, group in regions.items()
    }


def test_quantile_estimates_are_observed_costs_within_rank_error(
    spark, awkward_data, encounters
):
    costs = {
        name: np.sort(group.cents)
        for name, group in encounters.groupby("facility_name")
    }
    actual = collect_rows(queries.approx_cost_quantiles(spark, awkward_data))
    assert sorted(row[:2] for row in actual) == [
        (name, p) for name in sorted(costs) for p in (5, 25, 50, 75, 95, 99)
    ]
    for name, percentile, n, estimate in actual:
        ranks = np.flatnonzero(costs[name] == int(estimate * 100)) + 1
        assert n == len(costs[name])
        assert np.abs(ranks - n * percentile / 100).min() <= 0.002 * n + 1


def assert_frequency_estimates(estimated_counts: dict, exact_counts: dict) -> None:
    n = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= 0.001 * n} <= set(
        estimated_counts
    )
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.0005 * n
            and abs(estimate - exact_counts[key]) <= 0.0005 * n
        )


def test_finds_all_frequent_combinations(spark, awkward_data, encounters):
    estimated_counts = {
        row[:3]: row[3]
        for row in collect_rows(
            queries.approx_frequent_combinations(spark, awkward_data)
        )
    }
    assert_frequency_estimates(
        estimated_counts,
        encounters.groupby(["facility_name", "age_label", "apr_drg_code"])
        .size()
        .to_dict(),
    )


def test_finds_frequent_combinations_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 601 < 50 THEN id % 601 ELSE id END"
    )
    df = spark.range(300_000, numPartitions=3).selectExpr(
        f"STRING({name_expr}) AS facility_name",
        "'' AS age_group",
        "'1' AS apr_drg_code",
    )
    estimated_counts = dict(
        collect_rows(
            estimates.approx_frequent_combinations(df),
            "facility_name",
            "count_estimate",
        )
    )
    assert len(estimated_counts) == 51
    assert_frequency_estimates(
        estimated_counts, dict(collect_rows(df.groupBy("facility_name").count()))
    )


def test_frequent_combinations_handle_empty_partitions(spark, configured):
    with configured({"spark.sql.adaptive.enabled": "false"}):
        for count in (0, 2):
            df = build_labelled_encounters(create_input_df(spark, make_records(count)))
            actual = collect_rows(
                estimates.approx_frequent_combinations(df), "count_estimate"
            )
            assert actual == ([(count,)] if count else [])


def test_audit_sample_is_complete_weighted_and_unbiased(
    spark, awkward_data, encounters
):
    sample = queries.facility_audit_sample(spark, awkward_data).toArrow().to_pandas()
    facilities = encounters.sort_values("record_id").groupby("facility_name")
    population = encounters.assign(
        n=facilities.cents.transform("size"),
        by_id=facilities.record_id.rank(),
        by_cost=facilities.cents.rank("first"),
    )
    ranked_sample = sample.merge(
        population, on=["record_id", "facility_name"], validate="1:1"
    )

    assert (
        sample.groupby("facility_name").size().equals(facilities.size().clip(upper=50))
    )
    assert (
        len(ranked_sample) == len(sample)
        and (ranked_sample.total_costs * 100 == ranked_sample.cents).all()
    )
    assert np.allclose(
        ranked_sample.weight, ranked_sample.n / ranked_sample.n.clip(upper=50)
    )
    large_strata = ranked_sample[ranked_sample.n > 50]
    for rank in (large_strata.by_id, large_strata.by_cost):
        assert abs(((rank - 1) / (large_strata.n - 1)).mean() - 0.5) <= 1.5 / math.sqrt(
            len(large_strata)
        )


def test_audit_sample_is_independent_of_row_order(spark, small_data):
    staging = DISCHARGES.read(spark, small_data)
    shuffled = staging.repartition(5).sortWithinPartitions(desc("total_costs"))
    assert_results_equal(
        *(
            estimates.facility_audit_sample(build_labelled_encounters(df))
            for df in (shuffled, staging)
        )
    )


def test_different_seeds_produce_different_samples(spark):
    df = build_labelled_encounters(
        create_input_df(spark, [*make_records(200), record(facility_name="Birch")])
    )
    first, second = (
        set(collect_rows(estimates.facility_audit_sample(df, 5, seed), "record_id"))
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 6 and first != second
