"""Case-mix-adjusted comparisons. A *stratum* is a set of clinically similar encounters.

Each study scans the encounters once, aggregating by comparison group and stratum. Stratum
benchmarks are summed from those aggregates, which avoids an encounter-level self-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from wardstar.functions.exact import ratio
from wardstar.functions.labels import (
    HIGH_SEVERITY,
    LOW_SEVERITY,
    OUTCOME_KEYWORDS,
    disposition_contains,
    exclusive_outcome,
    first_match,
)
from wardstar.model.totals import Totals, roll_up, with_prior_year
from wardstar.operators.grouping import (
    sum_columns,
    with_group_sums,
    with_large_group_sums,
)
from wardstar.operators.quantiles import percentiles
from wardstar.sources.scratch import materialize

CLINICAL_STRATUM = ("apr_drg_code", "apr_severity_code")


def exclusive_disposition_mix(totals: Totals) -> DataFrame:
    """Break down each hospital's discharges into mutually exclusive outcomes."""
    dispositions_df = totals.by("facility_name", "patient_disposition")
    outcomes_df = roll_up(
        dispositions_df.withColumn("outcome", exclusive_outcome()),
        ["facility_name", "outcome"],
    )
    return with_group_sums(outcomes_df, ["facility_name"], "facility", "cases").select(
        "facility_name",
        "outcome",
        expr("cases AS total_cases"),
        ratio("100 * cases", "facility_cases").alias("share_pct"),
        ratio("cost_cents", "100 * cases").alias("avg_cost"),
        ratio("days", "stays").alias("avg_los"),
    )


def risk_adjusted_outcomes(totals: Totals, min_cases: int = 100) -> DataFrame:
    """Compare each hospital's observed and expected deaths and nursing transfers.

    Expected counts apply the rates across all hospitals for the same diagnosis group, severity
    and age group (indirect standardisation).
    """
    stratum_keys = (*CLINICAL_STRATUM, "age_group")
    totals_df = totals.by(
        "facility_name",
        *stratum_keys,
        deaths=disposition_contains(OUTCOME_KEYWORDS.death),
        transfers=disposition_contains(OUTCOME_KEYWORDS.nursing),
    )
    facilities_df = (
        with_large_group_sums(
            totals_df, stratum_keys, "stratum", "cases", "deaths", "transfers"
        )
        .groupBy("facility_name")
        .agg(
            *sum_columns("cases", "deaths", "transfers"),
            expr("sum(cases * (stratum_deaths / stratum_cases)) AS expected_deaths"),
            expr(
                "sum(cases * (stratum_transfers / stratum_cases)) AS expected_transfers"
            ),
        )
    )
    return facilities_df.filter(col("cases") >= min_cases).select(
        "facility_name",
        expr("cases AS total_cases"),
        "deaths",
        "expected_deaths",
        ratio("deaths", "expected_deaths").alias("death_ratio"),
        "transfers",
        "expected_transfers",
        ratio("transfers", "expected_transfers").alias("transfer_ratio"),
    )


def mortality_funnel_limits(
    totals: Totals, min_cases: int = 100, z: float = 1.96
) -> DataFrame:
    """Classify hospitals' risk-adjusted death ratios as `Above`, `Below` or `Within` control limits.

    The limits are `z` standard errors from 1 on the square-root scale, so they narrow with volume.
    They are widened for overdispersion across hospitals, which mostly reflects risk factors not
    captured in the records (Spiegelhalter, "Handling over-dispersion of performance
    indicators", 2005). Overdispersion is estimated from z-scores winsorised at the 10th and 90th
    percentiles, so that one extreme hospital cannot mask other outliers.
    """
    facilities_df = materialize(
        risk_adjusted_outcomes(totals, min_cases)
        .filter("expected_deaths > 0")
        .selectExpr(
            "*",
            "1 AS facilities",
            "2 * (sqrt(deaths) - sqrt(expected_deaths)) AS score",
        )
    )
    bounds = percentiles(
        facilities_df, ["facilities"], "score", {"low": 10, "high": 90}
    ).first()
    low, high = map(lit, (bounds.low, bounds.high) if bounds else (0.0, 0.0))
    scored_df = facilities_df.withColumn(
        "squares", F.pow(least(greatest("score", low), high), 2)
    )
    margin = (
        f"{z} * sqrt(greatest(all_squares / all_facilities, 1) / expected_deaths) / 2"
    )
    position_conditions = {
        "Above": expr("death_ratio > upper_limit"),
        "Below": expr("death_ratio < lower_limit"),
    }
    return (
        with_large_group_sums(scored_df, [], "all", "facilities", "squares")
        .selectExpr(
            "facility_name",
            "total_cases",
            "death_ratio",
            f"pow(greatest(1 - {margin}, 0), 2) AS lower_limit",
            f"pow(1 + {margin}, 2) AS upper_limit",
        )
        .withColumn("position", first_match(position_conditions, otherwise="Within"))
    )


def case_mix_adjusted_cost(totals: Totals, min_cases: int = 100) -> DataFrame:
    """Compute each hospital's `case_mix_index` and observed-to-expected `cost_ratio`.

    An encounter's expected cost is the mean cost for its diagnosis group, severity and year.
    """
    stratum_keys = (*CLINICAL_STRATUM, "discharge_year")
    totals_df = totals.by("region", "facility_name", *stratum_keys)
    facilities_df = (
        with_large_group_sums(totals_df, stratum_keys, "stratum", "cases", "cost_cents")
        .withColumn("stratum_mean", ratio("stratum_cost_cents", "100 * stratum_cases"))
        .groupBy("region", "facility_name")
        .agg(
            *sum_columns("cases", "cost_cents"),
            expr("sum(cases * stratum_mean) / sum(cases) AS expected_cost"),
        )
    )
    return (
        with_large_group_sums(facilities_df, [], "all", "cases", "cost_cents")
        .filter(col("cases") >= min_cases)
        .withColumn("avg_cost", ratio("cost_cents", "100 * cases"))
        .select(
            "region",
            "facility_name",
            expr("cases AS encounters"),
            "avg_cost",
            "expected_cost",
            ratio("expected_cost * 100 * all_cases", "all_cost_cents").alias(
                "case_mix_index"
            ),
            ratio("avg_cost", "expected_cost").alias("cost_ratio"),
        )
    )


def like_for_like_surgical_premium(totals: Totals) -> DataFrame:
    """Compare the cost and home discharge rate of surgical cases with matched medical cases.

    Cases are matched on diagnosis, severity and age group. Cases with no diagnosis are unmatched.
    """
    stratum_keys = (
        "severity_label",
        "ccsr_diagnosis_code",
        "apr_severity_code",
        "age_group",
    )
    totals_df = totals.by(
        *stratum_keys, "has_procedure", home=disposition_contains(OUTCOME_KEYWORDS.home)
    )
    cohort_filters = {
        "surgical": "has_procedure",
        "medical": "NOT has_procedure AND ccsr_diagnosis_code IS NOT NULL",
    }
    strata_df = totals_df.groupBy(*stratum_keys).agg(
        *(
            expr(f"sum({measure}) FILTER (WHERE {condition}) AS {cohort}_{measure}")
            for cohort, condition in cohort_filters.items()
            for measure in ("cases", "cost_cents", "home")
        )
    )

    def build_excess_expr(measure: str) -> str:
        medical_mean = f"DOUBLE(medical_{measure}) / medical_cases"
        return f"sum(surgical_{measure} - surgical_cases * ({medical_mean}))"

    matched_cases = "sum(IF(medical_cases IS NULL, 0, surgical_cases))"
    return (
        strata_df.filter("surgical_cases IS NOT NULL")
        .groupBy("severity_label")
        .agg(
            expr("sum(surgical_cases) AS surgical_cases"),
            expr(f"{matched_cases} AS matched_cases"),
            ratio(build_excess_expr("cost_cents"), f"100 * {matched_cases}").alias(
                "cost_premium"
            ),
            ratio(f"100 * {build_excess_expr('home')}", matched_cases).alias(
                "home_gap_pct"
            ),
        )
    )


def severity_cost_decomposition(totals: Totals) -> DataFrame:
    """Decompose the severity cost ratio into length-of-stay and daily cost ratios.

    Each ratio is high severity over low. The row with a null diagnosis group is the grand total.
    """
    totals_df = totals.by("apr_drg_code", "severity_label", "length_of_stay")
    positive_stays_df = totals_df.filter("length_of_stay > 0")
    rollup_df = positive_stays_df.rollup("apr_drg_code").agg(
        *(
            expr(
                f"sum({measure}) FILTER (WHERE severity_label = '{label}') AS {cohort}_{measure}"
            )
            for cohort, label in (("high", HIGH_SEVERITY), ("low", LOW_SEVERITY))
            for measure in ("cases", "cost_cents", "days")
        )
    )
    ratio_specs = {
        "cost_ratio": ("cost_cents", "cases"),
        "stay_ratio": ("days", "cases"),
        "daily_cost_ratio": ("cost_cents", "days"),
    }
    ratios = (
        ratio(
            f"DOUBLE(high_{numerator}) / high_{denominator}",
            f"DOUBLE(low_{numerator}) / low_{denominator}",
        ).alias(name)
        for name, (numerator, denominator) in ratio_specs.items()
    )
    return rollup_df.dropna(subset=["high_cases", "low_cases"]).select(
        "apr_drg_code", "high_cases", "low_cases", *ratios
    )


def spend_growth_decomposition(totals: Totals) -> DataFrame:
    """Decompose each region's year-over-year spend change into volume, mix and unit cost effects.

    Each year's cases are repriced at the prior year's mean cost for their diagnosis group, falling
    back to the region's overall prior-year mean for new groups.
    """
    totals_df = totals.by("region", "discharge_year", "apr_drg_code").filter(
        "discharge_year IS NOT NULL"
    )
    yearly_df = (
        with_prior_year(totals_df, ["region", "apr_drg_code"], "cases", "cost_cents")
        .withColumn("earlier_price", ratio("earlier_cost_cents", "earlier_cases"))
        .groupBy("region", "discharge_year")
        .agg(
            *sum_columns("cases", "cost_cents"),
            expr("coalesce(sum(cases * earlier_price), 0) AS known_cents"),
            expr("sum(IF(earlier_cases IS NULL, cases, 0)) AS new_cases"),
        )
    )
    return (
        with_prior_year(yearly_df, ["region"], "cases", "cost_cents")
        .filter("earlier_cases IS NOT NULL")
        .withColumn("earlier_mean", ratio("earlier_cost_cents", "100 * earlier_cases"))
        .withColumn("repriced", expr("known_cents / 100 + new_cases * earlier_mean"))
        .selectExpr(
            "region",
            "discharge_year",
            "DOUBLE(cost_cents - earlier_cost_cents) / 100 AS spend_change",
            "(cases - earlier_cases) * earlier_mean AS volume_effect",
            "repriced - cases * earlier_mean AS mix_effect",
            "DOUBLE(cost_cents) / 100 - repriced AS unit_cost_effect",
        )
    )
