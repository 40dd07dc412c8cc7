"""Report edge cases, checked against manually calculated results."""

import pytest
from pyspark.sql.functions import col

from tests.support import create_input_df, record, make_records, collect_rows
from wardstar.functions.labels import OutcomeKeywords
from wardstar.model.loading import build_transient_star
from wardstar.model.star import Star
from wardstar.model.totals import StagingTotals, StarTotals
from wardstar.quality.validation import measure_profile
from wardstar.reports import clinical, demographics, market, outcomes, payer


@pytest.fixture
def totals(spark):
    return lambda *groups: StagingTotals(
        create_input_df(spark, [row for group in groups for row in group])
    )


def facilities(**volumes: int) -> list[dict]:
    return [
        row
        for name, count in volumes.items()
        for row in make_records(count, facility_name=name)
    ]


def test_market_leaders_use_dense_rank(totals):
    leaders_df = market.regional_market_leaders(
        totals(facilities(A=300, B=300, C=101, D=100)), max_rank=2
    )
    assert collect_rows(leaders_df, "facility_name", "regional_volume_rank") == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
    ]


def test_market_share_is_computed_after_volume_filter_and_before_rank_filter(totals):
    shares_df = market.regional_market_share(
        totals(facilities(A=300, B=100, C=99)), max_rank=1
    )
    assert collect_rows(shares_df, "facility_name", "market_share_pct") == [("A", 75.0)]


def test_quartile_boundaries_fall_in_outer_bands_and_single_facility_is_high_cost(
    totals,
):
    north_cases = [
        record(facility_name=cost, total_costs=cost) for cost in (30, 10, 50, 20, 40)
    ]
    bands_df = market.regional_cost_bands(
        totals(north_cases, [record(hospital_service_area="South")]), min_cases=1
    )
    expected = ["Low", "Low", "Mid", "High", "High", "High"]
    assert collect_rows(bands_df, "cost_position") == [
        (f"{band} Cost",) for band in expected
    ]


def test_daily_intensity_is_mean_of_ratios_excluding_zero_stays(totals):
    cases = [record(length_of_stay=stay) for stay in (1, 4, 0, None)]
    assert collect_rows(
        clinical.severity_benchmark(totals(cases)), "avg_daily_intensity"
    ) == [(62.5,)]


def test_repeating_decimals_averaging_half_a_cent_round_up(totals):
    stays_and_costs = ((3, "0.01"), (6, "0.02"), (9, "0.03"), (1, "0.01"))
    cases = [
        record(length_of_stay=stay, total_costs=cost) for stay, cost in stays_and_costs
    ]
    assert collect_rows(
        clinical.severity_benchmark(totals(cases)), "avg_daily_intensity"
    ) == [(0.01,)]


def test_procedure_rate_rounds_half_up(totals):
    benchmark_df = clinical.severity_benchmark(
        totals(make_records(23, ccsr_procedure_code="P"), make_records(57))
    )
    assert collect_rows(benchmark_df, "procedure_rate_pct") == [(28.8,)]


def test_spend_is_ranked_after_rounding_and_volume_before_limit(totals):
    costs_by_diagnosis = {
        "A": [1_004_000],
        None: [1_001_000],
        "C": [900_000],
        "D": [1, 1],
    }
    cases = [
        record(apr_drg_code=f"{name}", apr_drg_description=name, total_costs=cost)
        for name, costs in costs_by_diagnosis.items()
        for cost in costs
    ]
    ranking_df = clinical.diagnosis_financial_ranking(totals(cases), limit=3)
    expected = [("A", 1, 2), (None, 1, 2), ("C", 3, 2)]
    assert (
        collect_rows(ranking_df, "diagnosis", "financial_impact_rank", "volume_rank")
        == expected
    )


def test_diagnosis_description_can_come_from_excluded_record(totals):
    cases = [
        record(apr_drg_description="A"),
        record(apr_drg_description="B", total_costs=None),
    ]
    conditions_df = outcomes.mortality_by_condition(totals(cases), min_cases=1)
    assert collect_rows(conditions_df, "diagnosis", "total_cases") == [("B", 1)]


def test_surgical_premium_is_zero_without_medical_cases(totals):
    comparison_df = clinical.surgical_vs_medical(
        totals([record(ccsr_procedure_code="P")])
    )
    assert collect_rows(comparison_df, "case_type", "surgical_cost_premium") == [
        ("Surgical", 0.0)
    ]


def test_null_payer_cases_count_only_in_benchmark(totals):
    case_totals = totals(
        [record(total_costs=100), record(total_costs=300, payment_typology_1=None)]
    )
    assert collect_rows(payer.payer_concentration(case_totals), "market_share_pct") == [
        (100.0,)
    ]
    assert collect_rows(payer.payer_cost_variance(case_totals)) == [
        ("Medicare", 100.0, 200.0, -50.0)
    ]
    assert payer.facility_payer_mix(case_totals, min_cases=2).isEmpty()


def test_cost_variance_is_null_when_benchmark_is_zero(totals):
    case_totals = totals(
        [record(total_costs=5), record(total_costs=-5, payment_typology_1=None)]
    )
    assert collect_rows(payer.payer_cost_variance(case_totals)) == [
        ("Medicare", 5.0, 0.0, None)
    ]


def test_stay_benchmark_includes_null_race(totals):
    case_totals = totals(
        make_records(100, length_of_stay=4),
        make_records(100, length_of_stay=2, race=None),
    )
    expected = [("Race A", "Low-Moderate Severity", 100, 4.0, 3.0, 1.0)]
    assert collect_rows(demographics.severity_adjusted_equity(case_totals)) == expected


def test_outcomes_overlap_and_only_demographic_report_is_case_insensitive(totals):
    dispositions = ("EXPIRED", "Skilled Nursing Home", "Home or Self Care", None)
    case_totals = totals([record(patient_disposition=text) for text in dispositions])
    rate_columns = ("mortality_rate_pct", "home_discharge_rate_pct")
    assert collect_rows(
        demographics.demographic_outcomes(case_totals), "mortality_rate_pct"
    ) == [(25.0,)]
    assert collect_rows(outcomes.facility_scorecard(case_totals, 1), *rate_columns) == [
        (0.0, 50.0)
    ]
    assert collect_rows(
        outcomes.post_acute_transfers(case_totals, 1), "snf_transfer_pct"
    ) == [(25.0,)]
    keywords = OutcomeKeywords(death="EXPIRED", home="Home or")
    assert collect_rows(
        outcomes.facility_scorecard(case_totals, 1, words=keywords), *rate_columns
    ) == [(25.0, 25.0)]


def test_scorecard_breaks_ties_by_name_and_groups_facilities_across_regions(totals):
    case_totals = totals(
        facilities(C=2, B=2, A=1),
        [record(facility_name="A", hospital_service_area="South")],
    )
    scorecard_df = outcomes.facility_scorecard(case_totals, min_cases=2, limit=2)
    assert collect_rows(scorecard_df, "facility_name") == [("A",), ("B",)]


def test_incomplete_fact_rows_are_validated_but_excluded_from_reports(spark):
    base_star = build_transient_star(create_input_df(spark, make_records(3)))
    star = Star(
        base_star.dimensions,
        base_star.fact.withColumn("has_complete_data", col("record_id") > 1),
    )
    assert collect_rows(
        payer.payer_concentration(StarTotals(star)), "total_encounters"
    ) == [(2,)]
    assert collect_rows(measure_profile(star.fact), "total_rows") == [(3,)]
