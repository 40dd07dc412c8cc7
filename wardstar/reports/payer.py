"""Payer reports: market share, cost variance and payer mix by hospital."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from wardstar.functions.exact import rounded_percent, rounded_ratio
from wardstar.model.totals import Totals, count_cases_where, roll_up
from wardstar.operators.grouping import with_group_sums
from wardstar.reports.figures import mean_cost, percent_of_cases, spend_millions

# Output column for each payer category in `facility_payer_mix`.
MIX_COLUMNS = {
    "Medicare": "medicare_pct",
    "Medicaid": "medicaid_pct",
    "Private": "private_pct",
    "Self-Pay": "self_pay_pct",
    "Government": "government_pct",
    "Other": "other_pay_pct",
}

_HAS_PAYER = "payer_category IS NOT NULL"


def payer_concentration(totals: Totals) -> DataFrame:
    """Return each payer category's volume, unit cost, spend and share of encounters with a payer."""
    payers = with_group_sums(
        totals.by("payer_category").filter(_HAS_PAYER), [], "all", "cases"
    )
    return payers.orderBy(desc("cost_cents"), "payer_category").select(
        "payer_category",
        expr("cases AS total_encounters"),
        rounded_percent("cases", "all_cases", 2).alias("market_share_pct"),
        mean_cost().alias("avg_unit_cost"),
        spend_millions().alias("total_spend_millions"),
    )


def payer_cost_variance(totals: Totals) -> DataFrame:
    """Compare each payer category's mean cost with the overall mean, which includes null payers."""
    payers = with_group_sums(
        totals.by("payer_category"), [], "all", "cases", "cost_cents"
    )
    # Scale both means to a common denominator to avoid intermediate rounding.
    payer_cost = "cost_cents * all_cases"
    benchmark = "all_cost_cents * cases"
    return (
        payers.filter(_HAS_PAYER)
        .select(
            "payer_category",
            mean_cost().alias("avg_cost"),
            rounded_ratio("all_cost_cents", "100 * all_cases", 2).alias("benchmark"),
            rounded_percent(f"{payer_cost} - {benchmark}", benchmark, 2).alias(
                "pct_variance"
            ),
        )
        .orderBy(desc("pct_variance"), "payer_category")
    )


def facility_payer_mix(
    totals: Totals, min_cases: int = 500, limit: int = 20
) -> DataFrame:
    """Return the payer mix of the largest hospitals, excluding encounters without a payer."""
    payer = col("payer_category")
    facilities = roll_up(
        totals.by("facility_name", "payer_category").filter(_HAS_PAYER),
        ["facility_name"],
        *(
            count_cases_where(payer == category).alias(name)
            for category, name in MIX_COLUMNS.items()
        ),
    )
    return (
        facilities.filter(col("cases") >= min_cases)
        .orderBy(desc("cases"), "facility_name")
        .limit(limit)
        .select(
            "facility_name",
            expr("cases AS total_cases"),
            *(percent_of_cases(name, 1).alias(name) for name in MIX_COLUMNS.values()),
        )
    )
