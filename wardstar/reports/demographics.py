"""Demographic reports: outcomes by age, gender and admission type, and length of stay by race."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
)

from wardstar.functions.exact import rounded_percent, rounded_ratio
from wardstar.functions.labels import (
    OUTCOME_KEYWORDS,
    OutcomeKeywords,
    disposition_contains,
)
from wardstar.model.totals import Totals, count_cases_where, roll_up
from wardstar.operators.grouping import with_group_sums
from wardstar.reports.figures import mean_cost, mean_stay, percent_of_cases


def demographic_outcomes(
    totals: Totals, words: OutcomeKeywords = OUTCOME_KEYWORDS
) -> DataFrame:
    """Return volume, length of stay, mortality and home discharge rate by age group and gender.

    Unlike the other reports, this one matches dispositions case-insensitively.
    """
    group_totals = roll_up(
        totals.by("age_group", "gender", "patient_disposition"),
        ["age_group", "gender"],
        count_cases_where(disposition_contains(words.death, ignore_case=True)).alias(
            "deaths"
        ),
        count_cases_where(disposition_contains(words.home, ignore_case=True)).alias(
            "home"
        ),
    )
    return (
        with_group_sums(group_totals, [], "all", "cases")
        .select(
            "age_group",
            "gender",
            expr("cases AS total_cases"),
            rounded_percent("cases", "all_cases", 2).alias("pct_of_total"),
            mean_stay().alias("avg_los"),
            percent_of_cases("deaths", 2).alias("mortality_rate_pct"),
            percent_of_cases("home", 2).alias("home_discharge_pct"),
        )
        .orderBy("age_group", asc_nulls_last("gender"))
    )


def severity_adjusted_equity(totals: Totals, min_cases: int = 100) -> DataFrame:
    """Compare each race's mean length of stay with that of all patients at the same severity.

    The benchmark includes null races and groups below `min_cases`, which the output omits.
    `los_variance` is the difference between the two means, computed before rounding.
    """
    race_totals = with_group_sums(
        totals.by("race", "severity_label"), ["severity_label"], "peer", "days", "stays"
    )
    group_n = "CAST(stays AS DECIMAL(19,0))"
    peer_n = "CAST(peer_stays AS DECIMAL(19,0))"
    los_diff = rounded_ratio(
        f"days * {peer_n} - peer_days * {group_n}", f"{group_n} * {peer_n}", 2
    )
    return (
        race_totals.filter(isnotnull("race") & (col("cases") >= min_cases))
        .select(
            "race",
            "severity_label",
            expr("cases AS total_cases"),
            mean_stay(2).alias("group_avg_los"),
            rounded_ratio("peer_days", "peer_stays", 2).alias("benchmark_los"),
            los_diff.alias("los_variance"),
        )
        .orderBy("severity_label", desc_nulls_first("los_variance"), "race")
    )


def admission_outcomes(
    totals: Totals, words: OutcomeKeywords = OUTCOME_KEYWORDS
) -> DataFrame:
    """Return volume, mean cost and home discharge rate by admission type."""
    admission_totals = totals.by(
        "type_of_admission", home=disposition_contains(words.home)
    )
    return (
        with_group_sums(admission_totals, [], "all", "cases")
        .select(
            "type_of_admission",
            expr("cases AS total_cases"),
            rounded_percent("cases", "all_cases", 1).alias("pct_of_admissions"),
            mean_cost().alias("avg_cost"),
            percent_of_cases("home", 1).alias("home_discharge_rate_pct"),
        )
        .orderBy(desc("home_discharge_rate_pct"), "type_of_admission")
    )
