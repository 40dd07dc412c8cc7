"""Tests for the physical plan properties that report performance depends on at scale."""

import re

import pytest

from tests.support import get_physical_plan
from wardstar.model.totals import StagingTotals
from wardstar.reports import market
from wardstar.reports.catalog import REPORTS
from wardstar.studies.markets import regional_concentration


@pytest.fixture
def executed_plan(spark, small_data, configured):
    """Return a function that runs an analysis and returns its final adaptive (AQE) plan."""

    def get_executed_plan(analysis) -> str:
        with configured({"spark.sql.maxMetadataStringLength": "10000"}):
            result_df = analysis(StagingTotals.read(spark, small_data))
            result_df.collect()
            return get_physical_plan(result_df, "simple").split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_prunes_columns_pushes_down_filters_and_runs_in_jvm(
    spark, small_data, report
):
    plan = get_physical_plan(report.compute(StagingTotals.read(spark, small_data)))
    assert "ccsr_procedure_description" not in plan
    assert "IsNotNull(apr_drg_code)" in plan
    assert "partial_count" in plan
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))
    if report.group != "market":
        assert plan.count("total_costs:string") == 1
        assert plan.count("apr_drg_code:string") == 1


@pytest.mark.parametrize(
    "analysis",
    [
        market.regional_market_leaders,
        market.regional_cost_bands,
        market.regional_market_share,
        regional_concentration,
    ],
)
def test_market_analysis_scans_once_and_avoids_full_region_sort(
    executed_plan, analysis
):
    plan = executed_plan(analysis)
    assert plan.count("total_costs:string") == 1
    is_limited_before_shuffle = re.search(r"WindowGroupLimit .* Partial", plan)
    is_ranked_in_bins = re.search(
        r"rank\(mean#\d+\) windowspecdefinition\(region#\d+, _bin", plan
    )
    assert is_limited_before_shuffle or is_ranked_in_bins


def test_filters_do_not_reparse_amounts(executed_plan):
    filters = re.findall(r" Filter .*", executed_plan(market.regional_market_leaders))
    assert filters and not any("RLIKE" in condition for condition in filters)
