"""Empty-input tests for queries that iterate or depend on an intermediate result."""

import pytest

from tests.support import INPUT_TABLES, write_input_rows, collect_rows
from wardstar.registry import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def no_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_input_rows(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_stay_regression",
        "billing_anomaly_scores",
        "case_mix_adjusted_cost",
        "corrected_fields",
        "discharge_destination_model",
        "facility_peer_clusters",
        "month_end_restatements",
        "patient_flow_markets",
        "similar_facilities",
        "stream_extract_load",
        "stream_reporting_gaps",
        "summary_incremental_refresh",
    ],
)
def test_empty_input_returns_no_rows(spark, no_data, name):
    assert QUERIES[name](spark, no_data).collect() == []


def test_empty_star_schema_returns_one_row_per_selection(spark, no_data):
    selections = QUERIES["layout_fact"](spark, no_data)
    assert collect_rows(selections, "encounters", "total_costs") == [(0, None)] * 5
