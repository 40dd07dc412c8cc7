"""Check studies that have no SQL equivalent against reference computations on all encounters."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_results_equal,
    load_encounters,
    create_input_df,
    record,
    make_records,
    collect_rows,
)
from wardstar.model.encounters import build_labelled_encounters
from wardstar.model.totals import StagingTotals
from wardstar.sources.tables import DISCHARGES
from wardstar.studies import anomalies, equity, peers, queries


@pytest.fixture(scope="module")
def encounters(awkward_data):
    return load_encounters(
        awkward_data,
        "record_id, facility_name, race, severity_label, age_label, type_of_admission,"
        " payer_category, apr_drg_code, apr_severity_of_illness_code AS severity, apr_mdc_code,"
        " ccsr_diagnosis_code, zip_code_3_digits AS area, stay, cents",
    )


def test_stay_regression_matches_ordinary_least_squares(
    spark, awkward_data, encounters
):
    valid_cases = encounters.dropna(subset=["stay", "race"]).fillna(
        {"payer_category": "none"}
    )
    race_counts = valid_cases.race.value_counts()
    race_dummies = pd.get_dummies(valid_cases.race).drop(columns=race_counts.idxmax())
    covariates = pd.get_dummies(
        valid_cases[
            ["severity_label", "age_label", "type_of_admission", "payer_category"]
        ],
        drop_first=True,
    )
    design = np.column_stack([race_dummies, covariates, np.ones(len(valid_cases))])
    effects, (rss,), rank, _ = np.linalg.lstsq(design, valid_cases.stay)
    std_errors = np.sqrt(
        rss / (len(valid_cases) - rank) * np.linalg.inv(design.T @ design).diagonal()
    )

    expected = {race_counts.idxmax(): [race_counts.max(), True, 0, None]} | {
        race: [
            race_counts[race],
            False,
            pytest.approx(effect, abs=1e-9),
            pytest.approx(std_error, rel=1e-9),
        ]
        for race, effect, std_error in zip(race_dummies, effects, std_errors)
    }
    assert {
        race: stats
        for race, *stats in collect_rows(
            queries.adjusted_stay_regression(spark, awkward_data)
        )
    } == expected


def test_stay_regression_returns_null_for_non_estimable_values(spark):
    cases = [
        record(race="A", length_of_stay=2),
        record(race="B", length_of_stay=5),
        record(
            race="C", length_of_stay=9, type_of_admission="Seen with this race only"
        ),
    ]
    estimates_df = equity.adjusted_stay_regression(
        StagingTotals(create_input_df(spark, cases))
    )
    assert sorted(collect_rows(estimates_df)) == [
        ("A", 1, True, 0, None),
        ("B", 1, False, pytest.approx(3), None),
        ("C", 1, False, None, None),
    ]


def test_gap_intervals_match_normal_approximation(spark, awkward_data, encounters):
    expected = {}
    for label, cases in encounters.dropna(subset="stay").groupby("severity_label"):
        for race, group in cases.groupby("race"):
            group_stays = group.stay
            other_stays = cases.stay[cases.race != race]
            if min(len(group_stays), len(other_stays)) >= 100:
                gap = group_stays.mean() - cases.stay.mean()
                std_error = (
                    len(other_stays)
                    / len(cases)
                    * np.sqrt(
                        group_stays.var(ddof=0) / len(group_stays)
                        + other_stays.var(ddof=0) / len(other_stays)
                    )
                )
                bounds = (
                    pytest.approx(gap + sign * 1.96 * std_error, abs=0.5 * std_error)
                    for sign in (-1, 1)
                )
                expected[race, label] = (len(group_stays), pytest.approx(gap), *bounds)
    intervals = queries.equity_gap_intervals(spark, awkward_data).toArrow()
    assert {row[:2]: row[2:] for row in collect_rows(intervals)} == expected

    repartitioned_totals = StagingTotals(
        DISCHARGES.read(spark, awkward_data).repartition(5)
    )
    assert_results_equal(equity.equity_gap_intervals(repartitioned_totals), intervals)


def fit_least_squares_indexes(cases: pd.DataFrame) -> dict[str, float]:
    """Fit cost indexes for one connected component of facilities by dense weighted least squares."""
    grouped_log_costs = np.log(cases.cents).groupby(
        [cases.facility_name, cases.stratum]
    )
    group_stats = grouped_log_costs.agg(["mean", "size"]).reset_index()
    facility_dummies = pd.get_dummies(group_stats.facility_name)
    design = np.column_stack(
        [facility_dummies, pd.get_dummies(group_stats.stratum, drop_first=True)]
    ).astype(float)
    weighted_design_t = design.T * group_stats["size"].to_numpy()
    effects = np.linalg.solve(
        weighted_design_t @ design, weighted_design_t @ group_stats["mean"]
    )[: facility_dummies.shape[1]]
    mean_effect = np.average(effects, weights=cases.groupby("facility_name").size())
    return dict(zip(facility_dummies, np.exp(effects - mean_effect)))


def test_peer_clusters_are_deterministic_k_means_fixed_point(
    spark, awkward_data, encounters
):
    counts = pd.crosstab(
        encounters.facility_name, encounters.apr_mdc_code.fillna("missing")
    )
    counts = counts[counts.sum(axis=1) >= 100]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = queries.facility_peer_clusters(spark, awkward_data).toArrow()
    assignments = result.to_pandas().set_index("facility_name").sort_index()

    assert assignments.total_cases.equals(counts.sum(axis=1))
    assert set(assignments.cluster) == set(range(6))
    centroids = profiles.groupby(assignments.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, np.newaxis] - centroids, axis=2)
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster],
        atol=1e-9,
    )
    assert np.allclose(assignments.distance, distances.min(axis=1), atol=1e-9)

    repartitioned_totals = StagingTotals(
        DISCHARGES.read(spark, awkward_data).repartition(5)
    )
    assert_results_equal(peers.facility_peer_clusters(repartitioned_totals), result)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    cases = [
        *make_records(2, facility_name="A"),
        *make_records(3, facility_name="B"),
        record(facility_name="C", apr_mdc_code=None),
    ]
    clusters_df = peers.facility_peer_clusters(
        StagingTotals(create_input_df(spark, cases)), min_cases=1
    )
    (_, _, cluster_a, _), (_, _, cluster_b, _), (_, _, cluster_c, distance) = sorted(
        collect_rows(clusters_df)
    )
    assert cluster_a == cluster_b and {cluster_a, cluster_c} == {0, 1} and distance == 0


def test_flow_markets_locally_maximize_modularity(spark, awkward_data, encounters):
    valid_cases = encounters[encounters.area.fillna("") != ""]
    flows = pd.crosstab(valid_cases.area, valid_cases.facility_name)
    modularity_matrix = flows - np.outer(flows.sum(axis=1), flows.sum()) / len(
        valid_cases
    )
    members = queries.patient_flow_markets(spark, awkward_data).toArrow().to_pandas()
    areas, facilities = (
        rows.set_index("member").sort_index()
        for _, rows in members.groupby("member_type")
    )

    assert areas.market.nunique() > 1
    for nodes, opposite_nodes, edge_counts, edge_gains in (
        (areas, facilities, flows.T, modularity_matrix.T),
        (facilities, areas, flows, modularity_matrix),
    ):
        assert nodes.encounters.to_dict() == edge_counts.sum().to_dict()
        market_counts = edge_counts.groupby(opposite_nodes.market).sum()
        market_gains = edge_gains.groupby(opposite_nodes.market).sum()
        for name, row in nodes.iterrows():
            assert row.within_market_pct == pytest.approx(
                100 * market_counts.at[row.market, name] / row.encounters
            )
            assert market_gains.at[row.market, name] == pytest.approx(
                market_gains[name].max()
            )


def test_anomaly_scores_match_reference_formulas(spark, awkward_data, encounters):
    cases = encounters.set_index("record_id").sort_index()
    scores = queries.billing_anomaly_scores(spark, awkward_data).toArrow().to_pandas()
    scores = scores.set_index("record_id").sort_index()
    component_scores = scores.filter(regex="_score$").drop(columns="anomaly_score")
    assert scores.index.equals(cases.index) and (component_scores >= 0).all(axis=None)
    assert np.allclose(scores.anomaly_score, component_scores.sum(axis=1))
    assert (scores.main_reason + "_score").equals(component_scores.idxmax(axis=1))

    def compute_smoothed_mean(values: pd.Series) -> pd.Series:
        strata = values.groupby([cases.apr_drg_code, cases.severity], dropna=False)
        prior_weight = anomalies.PRIOR_CASES
        return (strata.transform("sum") + prior_weight * values.mean()) / (
            strata.transform("size") + prior_weight
        )

    log_cost = np.sign(cases.cents) * np.log1p(cases.cents.abs() / 100)
    variance = compute_smoothed_mean(log_cost**2) - compute_smoothed_mean(log_cost) ** 2
    assert np.allclose(
        scores.cost_score,
        (log_cost - compute_smoothed_mean(log_cost)) ** 2 / (2 * variance),
    )
    diagnosis_groups = cases.groupby(
        ["apr_drg_code", "ccsr_diagnosis_code"], dropna=False
    )
    frequency = diagnosis_groups.cents.transform("size")
    assert np.allclose(
        scores.diagnosis_score,
        np.log(frequency.groupby(cases.apr_drg_code).transform("max") / frequency),
    )


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    normal_cases = [
        record(
            total_costs=90 + n % 21,
            total_charges=290 + n % 23,
            length_of_stay=2 + n % 3,
        )
        for n in range(2000)
    ]
    anomalous_cases = [
        record(length_of_stay=3, total_charges=90_000),
        record(length_of_stay=3, total_costs=5000, total_charges=15_000),
        record(length_of_stay=3, ccsr_procedure_code="RARE"),
    ]
    scores_df = anomalies.billing_anomaly_scores(
        build_labelled_encounters(
            create_input_df(spark, anomalous_cases + normal_cases)
        )
    )
    top_scores_df = scores_df.orderBy("anomaly_score", ascending=False).limit(3)
    assert dict(collect_rows(top_scores_df, "record_id", "main_reason")) == {
        1: "markup",
        2: "cost",
        3: "procedure",
    }
