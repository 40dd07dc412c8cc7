"""Outcome reports: mortality, home discharges and skilled nursing transfers.

These rates are unadjusted and mostly reflect a hospital's case mix. See
`wardstar.studies.case_mix` for adjusted rates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from wardstar.functions.labels import (
    OUTCOME_KEYWORDS,
    OutcomeKeywords,
    disposition_contains,
)
from wardstar.model.totals import Totals
from wardstar.reports.figures import mean_cost, mean_stay, percent_of_cases


def mortality_by_condition(
    totals: Totals,
    min_cases: int = 100,
    limit: int = 15,
    words: OutcomeKeywords = OUTCOME_KEYWORDS,
) -> DataFrame:
    """Return the conditions with the highest mortality rate, with their mean cost."""
    return (
        totals.by(
            "diagnosis", "severity_label", deaths=disposition_contains(words.death)
        )
        .filter(col("cases") >= min_cases)
        .select(
            "diagnosis",
            "severity_label",
            expr("cases AS total_cases"),
            percent_of_cases("deaths", 2).alias("mortality_rate_pct"),
            mean_cost().alias("avg_cost_per_case"),
        )
        .orderBy(
            desc("mortality_rate_pct"), asc_nulls_last("diagnosis"), "severity_label"
        )
        .limit(limit)
    )


def facility_scorecard(
    totals: Totals,
    min_cases: int = 1000,
    limit: int = 20,
    words: OutcomeKeywords = OUTCOME_KEYWORDS,
) -> DataFrame:
    """Return the high-volume hospitals with the lowest mortality rate.

    Discharges to a nursing home count as home discharges.
    """
    facilities = totals.by(
        "facility_name",
        deaths=disposition_contains(words.death),
        home=disposition_contains(words.home),
    )
    return (
        facilities.filter(col("cases") >= min_cases)
        .select(
            "facility_name",
            expr("cases AS total_cases"),
            percent_of_cases("deaths", 2).alias("mortality_rate_pct"),
            percent_of_cases("home", 2).alias("home_discharge_rate_pct"),
            mean_stay().alias("avg_los"),
        )
        .orderBy("mortality_rate_pct", "facility_name")
        .limit(limit)
    )


def post_acute_transfers(
    totals: Totals,
    min_cases: int = 500,
    limit: int = 15,
    words: OutcomeKeywords = OUTCOME_KEYWORDS,
) -> DataFrame:
    """The hospitals that most often discharge to skilled nursing care."""
    return (
        totals.by("facility_name", transfers=disposition_contains(words.nursing))
        .filter(col("cases") >= min_cases)
        .select(
            "facility_name",
            expr("cases AS total_cases"),
            percent_of_cases("transfers", 1).alias("snf_transfer_pct"),
            mean_stay().alias("avg_los"),
        )
        .orderBy(desc("snf_transfer_pct"), "facility_name")
        .limit(limit)
    )
