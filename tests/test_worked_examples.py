"""Test queries against hand-calculated results on a dataset with four encounter profiles."""

from datetime import date

import pytest

from tests.support import (
    make_change,
    create_input_df,
    write_input_rows,
    make_records,
    collect_rows,
)
from wardstar.model.totals import StagingTotals
from wardstar.quality.privacy import small_cell_exposure
from wardstar.registry import all_queries
from wardstar.sources.store import TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES
from wardstar.studies.case_mix import mortality_funnel_limits

QUERIES = all_queries()

LOW = "Low-Moderate Severity"
HIGH = "High Severity"

# 100 encounters per profile. All have total charges of 300 and APR-DRG code 101.
SAMPLE_DISCHARGES = [
    *make_records(
        100, facility_name="A", discharge_year=2021, total_costs=100, length_of_stay=2
    ),
    *make_records(
        100,
        facility_name="A",
        hospital_county="Hill",
        total_costs=260,
        length_of_stay=4,
        type_of_admission="Elective",
        ccsr_procedure_code="P1",
        patient_disposition="Skilled Nursing Home",
        zip_code_3_digits=200,
        emergency_department_indicator="N",
    ),
    *make_records(
        100,
        facility_name="A",
        hospital_county="Hill",
        total_costs=600,
        length_of_stay=6,
        apr_severity_of_illness_code=3,
        patient_disposition="Expired",
        race="Race B",
    ),
    *make_records(
        100,
        facility_name="B",
        permanent_facility_id="002",
        total_costs=300,
        length_of_stay=6,
        patient_disposition="Left",
        race="Race B",
        payment_typology_1="Medicaid",
        age_group="30-49",
        apr_drg_description="Group 1",
    ),
]
SAMPLE_CHANGES = [
    make_change(1, 1, "void", "2024-01-31"),
    make_change(2, 1, "replace", "2024-02-01", total_costs=50),
]

EXPECTED_RESULTS = {
    "admission_outcomes": [
        ("Elective", 100, 25, 260, 100),
        ("Emergency", 300, 75, 333.33, 33.3),
    ],
    "top_combinations": [
        ("A", "30-49", "Group one", 300, 320),
        ("B", "30-49", "Group one", 100, 300),
    ],
    "measure_profile": [(400, 300, 300, 300, 100, 600, 315, 50, 100, 66.25)],
    "adhoc_star_sql": [
        ("North", "30-49", HIGH, "Medicare", 100, 100, 60_000),
        ("North", "30-49", LOW, "Medicaid", 100, 100, 30_000),
        ("North", "30-49", LOW, "Medicare", 200, 100, 36_000),
    ],
    "flat_encounter_export WHERE record_id = 301": [
        (301, "North", "B", "30-49", "F", "Race B", "Group one", LOW, "Medicaid")
        + ("Emergency", "Left", True, 2022, 6, 300)
    ],
    "encounter_cube WHERE rolled_up IN (11, 15)": [
        (11, None, 2021, None, None, 100, 1, 10_000, 2, 0),
        (11, None, 2022, None, None, 300, 2, 116_000, 16 / 3, 100),
        (15, None, None, None, None, 400, 2, 126_000, 4.5, 100),
    ],
    "hospital_history": [
        ("001", 2021, 2021, "A", "Lake", "North", 100),
        ("001", 2022, None, "A", "Hill", "North", 200),
        ("002", 2022, None, "B", "Lake", "North", 100),
    ],
    "month_end_restatements": [
        (date(2024, 1, 1), 2021, 99, 9_900, -1, -100),
        (date(2024, 1, 1), 2022, 300, 116_000, 0, 0),
        (date(2024, 2, 1), 2021, 99, 9_900, -1, -100),
        (date(2024, 2, 1), 2022, 301, 116_050, 1, 50),
    ],
    "code_description_conflicts": [
        ("apr_drg", "101", 2, 400, "Group one", 300, "Group one")
    ],
    "yearly_category_drift WHERE column_name > 'p'": [
        ("patient_disposition", 2022, 3, 1, 1),
        ("payment_typology_1", 2022, 1, 0, 1 / 3),
        ("race", 2022, 1, 0, 2 / 3),
        ("type_of_admission", 2022, 1, 0, 1 / 3),
    ],
    "regional_concentration": [
        ("North", 2021, 1, 100, 10_000, "A", 100, None, None),
        ("North", 2022, 2, 300, 50_000 / 9, "A", 200 / 3, 2, 430 / 300),
    ],
    "facility_yearly_trend": [
        ("North", "A", 2021, 100, 100, 1, None, None, None),
        ("North", "A", 2022, 200, 430, 1, 100, 330, 0),
        ("North", "B", 2022, 100, 300, 2, None, None, None),
    ],
    "patient_origin_shares": [
        ("100", "A", 200, 200 / 3, 200 / 3, 200 / 3),
        ("100", "B", 100, 100 / 3, 100, 100),
        ("200", "A", 100, 100, 100 / 3, 100),
    ],
    "case_mix_adjusted_equity": [
        ("Race A", 200, 3, -1.5, -1, 0),
        ("Race B", 200, 6, 1.5, 1, 0),
    ],
    "exclusive_disposition_mix": [
        ("A", "Expired", 100, 100 / 3, 600, 6),
        ("A", "Home", 100, 100 / 3, 100, 2),
        ("A", "Skilled Nursing", 100, 100 / 3, 260, 4),
        ("B", "Other", 100, 100, 300, 6),
    ],
    "risk_adjusted_outcomes": [
        ("A", 300, 100, 100, 1, 100, 200 / 3, 1.5),
        ("B", 100, 0, 0, None, 0, 100 / 3, 0),
    ],
    "mortality_funnel_limits": [("A", 300, 1, 0.902**2, 1.098**2, "Within")],
    "case_mix_adjusted_cost": [
        ("North", "A", 300, 320, 980 / 3, 980 / 945, 960 / 980),
        ("North", "B", 100, 300, 280, 280 / 315, 300 / 280),
    ],
    "like_for_like_surgical_premium": [(LOW, 100, 100, 60, 50)],
    "severity_cost_decomposition": [
        (None, 100, 300, 600 / 220, 1.5, 100 / 55),
        ("101", 100, 300, 600 / 220, 1.5, 100 / 55),
    ],
    "spend_growth_decomposition": [("North", 2022, 106_000, 20_000, 0, 86_000)],
}

# Sort keys for each stored report. A leading minus means descending order.
SORT_ORDERS = {
    "regional_market_leaders": "region regional_volume_rank",
    "regional_cost_bands": "region avg_cost",
    "regional_market_share": "region regional_rank",
    "severity_benchmark": "severity_label",
    "diagnosis_financial_ranking": "financial_impact_rank",
    "payer_concentration": "-total_spend_millions",
    "payer_cost_variance": "-pct_variance",
    "facility_payer_mix": "-total_cases facility_name",
    "demographic_outcomes": "age_group gender",
    "severity_adjusted_equity": "severity_label -los_variance",
    "admission_outcomes": "-home_discharge_rate_pct",
    "mortality_by_condition": "-mortality_rate_pct",
    "facility_scorecard": "mortality_rate_pct facility_name",
    "post_acute_transfers": "-snf_transfer_pct facility_name",
}


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("ledger")
    write_input_rows(data_dir, DISCHARGES, SAMPLE_DISCHARGES)
    write_input_rows(data_dir, CHANGES, SAMPLE_CHANGES)
    return str(data_dir)


@pytest.fixture(scope="module")
def stored_reports(spark, sample_data, tmp_path_factory) -> TableStore:
    output_dir = str(tmp_path_factory.mktemp("reports"))
    QUERIES["analysis_run"](spark, sample_data, output_dir)
    return TableStore(spark, output_dir)


@pytest.mark.parametrize("question", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, ledger, question):
    name, _, condition = question.partition(" WHERE ")
    result = QUERIES[name](spark, ledger).filter(condition or "true")
    expected = [pytest.approx(row, abs=1e-9) for row in EXPECTED_RESULTS[question]]
    assert collect_rows(result.orderBy(*result.columns)) == expected


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_stored_report_is_sorted(stored_reports, name):
    report = stored_reports.read_in_order(name).toArrow()
    keys = SORT_ORDERS[name].split()
    order = [
        (key.lstrip("-"), "descending" if key[0] == "-" else "ascending")
        for key in keys
    ]
    assert report.num_rows > 2 and report.equals(report.sort_by(order))


def test_small_cells_are_counted_by_hospital(spark):
    records = [
        *make_records(11),
        *make_records(8, gender="M"),
        *make_records(1, gender=None),
    ]
    exposure_df = small_cell_exposure(StagingTotals(create_input_df(spark, records)))
    assert collect_rows(exposure_df) == [("Alder General", 20, 9, 1, 45, 3 / 20)]


def test_extreme_mortality_outlier_does_not_mask_other_outliers(spark):
    records = [
        record
        for facility, deaths in enumerate([250, 70, *[20] * 20])
        for record in make_records(
            deaths, facility_name=facility, patient_disposition="Expired"
        )
        + make_records(1000 - deaths, facility_name=facility)
    ]
    funnel_df = mortality_funnel_limits(StagingTotals(create_input_df(spark, records)))
    assert sorted(
        collect_rows(funnel_df.filter("position = 'Above'"), "facility_name")
    ) == [("0",), ("1",)]
