"""Clinical reports: cost and length of stay by severity, diagnosis and case type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lag, rank, zeroifnull

from wardstar.functions.exact import rounded_ratio
from wardstar.functions.labels import (
    OUTCOME_KEYWORDS,
    OutcomeKeywords,
    disposition_contains,
)
from wardstar.model.totals import Totals, count_cases_where, roll_up
from wardstar.reports.figures import (
    mean_cost,
    mean_stay,
    percent_of_cases,
    spend_millions,
)

# Sum daily costs in billionths of a cent so that exact half cents round correctly after division.
_PARTS_PER_CENT = 10**9


def severity_benchmark(totals: Totals) -> DataFrame:
    """Return mean cost, length of stay, daily cost and procedure rate by severity label.

    Daily cost is the mean of each case's cost per day, not total cost divided by total days.
    Cases with the same length of stay share a divisor, so one division per length is enough.
    """
    scaled_daily_cost = f"try_divide(cost_cents * {_PARTS_PER_CENT}, length_of_stay)"
    severity_totals = roll_up(
        totals.by("severity_label", "length_of_stay", "has_procedure"),
        ["severity_label"],
        expr(f"sum({scaled_daily_cost}) AS daily_parts"),
        count_cases_where(col("length_of_stay") != 0).alias("daily_cases"),
        count_cases_where(col("has_procedure")).alias("procedures"),
    )
    divisor = f"CAST(daily_cases AS DECIMAL(19,0)) * {100 * _PARTS_PER_CENT}"
    return severity_totals.select(
        "severity_label",
        expr("cases AS total_cases"),
        mean_cost().alias("avg_cost"),
        mean_stay().alias("avg_los"),
        rounded_ratio("daily_parts", divisor, 2).alias("avg_daily_intensity"),
        percent_of_cases("procedures", 1).alias("procedure_rate_pct"),
    ).orderBy("severity_label")


def diagnosis_financial_ranking(totals: Totals, limit: int = 20) -> DataFrame:
    """Return the top conditions by spend, with their overall ranks by rounded spend and volume."""
    conditions = totals.by("diagnosis", "severity_label").select(
        "diagnosis",
        expr("severity_label AS severity"),
        expr("cases AS total_cases"),
        mean_cost().alias("avg_cost"),
        spend_millions().alias("total_spend_millions"),
    )
    rank_measures = {
        "financial_impact_rank": "total_spend_millions",
        "volume_rank": "total_cases",
    }
    ranks = {
        name: rank().over(Window.orderBy(desc(measure))).cast("bigint")
        for name, measure in rank_measures.items()
    }
    return (
        conditions.withColumns(ranks)
        .orderBy("financial_impact_rank", asc_nulls_last("diagnosis"), "severity")
        .limit(limit)
    )


def surgical_vs_medical(
    totals: Totals, words: OutcomeKeywords = OUTCOME_KEYWORDS
) -> DataFrame:
    """Compare cases with and without a procedure. The cost premium uses the rounded means."""
    case_types = totals.by(
        "has_procedure", home=disposition_contains(words.home)
    ).withColumn("mean_cents", rounded_ratio("cost_cents", "cases", 0))
    medical_mean = lag("mean_cents").over(Window.orderBy("has_procedure"))
    return case_types.select(
        expr("IF(has_procedure, 'Surgical', 'Medical') AS case_type"),
        expr("cases AS total_cases"),
        expr("mean_cents / 100 AS avg_cost"),
        mean_stay().alias("avg_los"),
        percent_of_cases("home", 2).alias("home_discharge_rate"),
        zeroifnull((col("mean_cents") - medical_mean) / 100).alias(
            "surgical_cost_premium"
        ),
    )
