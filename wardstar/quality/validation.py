"""Star schema validation reports. They are for manual review and never fail a build."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr, lit

from wardstar.functions.exact import exact_money_sum, exact_sum, rounded_ratio
from wardstar.model.dimensions import (
    DIMENSIONS,
    HOSPITAL,
    REQUIRED_DIMENSIONS,
    Dimension,
)
from wardstar.model.star import Star
from wardstar.model.totals import Totals
from wardstar.operators.grouping import sum_columns
from wardstar.operators.together import union_all
from wardstar.reports.figures import mean_cost
from wardstar.schemas import FACT, STAGING

# Display labels for the tables in the `row_counts` report.
ROW_COUNT_LABELS = {STAGING: "Staging Table", FACT: "Fact Table"}

# Measures to profile, keyed by output column suffix.
_MEASURES = {
    "charges": "total_charges",
    "costs": "total_costs",
    "cost_per_day": "cost_per_day",
}


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `total_rows` for each of the given tables."""
    return union_all(
        table.agg(lit(name).alias("table_name"), expr("count(*) AS total_rows"))
        for name, table in tables.items()
    )


def row_counts(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the row counts of the staging and fact tables."""
    return count_rows(
        {ROW_COUNT_LABELS[STAGING]: staging, ROW_COUNT_LABELS[FACT]: fact}
    )


def null_foreign_keys(fact: DataFrame) -> DataFrame:
    """Count nulls in each foreign key of the fact table. Only the payer key may validly be null."""
    foreign_keys = (dimension.id_column for dimension in DIMENSIONS)
    return fact.selectExpr(
        *(f"count_if({name} IS NULL) AS null_{name}" for name in foreign_keys)
    )


def duplicate_business_keys(
    dimensions: Mapping[Dimension, DataFrame], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Find duplicate business keys in each dimension, within each `group_columns` group.

    The output key column is named `hospital_key` for all five dimensions.
    """
    keys = union_all(
        table.selectExpr(
            *group_columns,
            f"'{dim.name}' AS table_name",
            f"{dim.key_column} AS hospital_key",
        )
        for dim, table in dimensions.items()
    )
    return keys.groupBy(*keys.columns).count().filter("count > 1")


def encounter_uniqueness(fact: DataFrame) -> DataFrame:
    """Count fact rows and distinct combinations of hospital, patient, clinical and admission ids.

    The counts can legitimately differ, since many discharges share the same demographics.
    """
    combinations = fact.groupBy(*(dim.id_column for dim in REQUIRED_DIMENSIONS)).count()
    return combinations.selectExpr(
        "coalesce(sum(count), 0) AS total_fact_rows", "count(*) AS unique_encounters"
    )


def measure_profile(fact: DataFrame) -> DataFrame:
    """Return the minimum, maximum and mean of charges, costs and cost per day."""
    in_cents = fact.selectExpr(
        *(
            f"CAST({column} * 100 AS BIGINT) AS {name}"
            for name, column in _MEASURES.items()
        )
    )
    aggregates, output_columns = [], []
    for name in _MEASURES:
        aggregates += [
            expr(f"min({name}) / 100 AS min_{name}"),
            expr(f"max({name}) / 100 AS max_{name}"),
            expr(f"count({name}) AS known_{name}"),
            exact_sum(name).alias(f"sum_{name}"),
        ]
        mean = rounded_ratio(f"sum_{name}", f"100 * known_{name}", 2)
        output_columns += [f"min_{name}", f"max_{name}", mean.alias(f"avg_{name}")]
    profile = in_cents.agg(expr("count(*) AS total_rows"), *aggregates)
    return profile.select("total_rows", *output_columns)


def top_combinations(totals: Totals, limit: int = 5) -> DataFrame:
    """Return the most frequent combinations of facility, age group and diagnosis group."""
    return (
        totals.by("facility_name", "age_group", "diagnosis")
        .orderBy(
            desc("cases"), "facility_name", "age_group", asc_nulls_last("diagnosis")
        )
        .limit(limit)
        .select(
            "facility_name",
            "age_group",
            expr("diagnosis AS apr_drg_description"),
            expr("cases AS encounter_count"),
            mean_cost().alias("avg_cost"),
        )
    )


def regional_control_totals(star: Star) -> DataFrame:
    """Return counts and exact sums by region and year for source-to-target reconciliation."""
    hospital_totals = star.fact.groupBy("hospital_id", "discharge_year").agg(
        expr("count(*) AS encounters"),
        expr("count_if(payment_id IS NULL) AS without_payer"),
        exact_money_sum("total_charges").alias("total_charges"),
        exact_money_sum("total_costs").alias("total_costs"),
    )
    return (
        hospital_totals.join(star.dimensions[HOSPITAL], "hospital_id")
        .groupBy(expr("hospital_service_area AS region"), "discharge_year")
        .agg(
            *sum_columns("encounters"),
            expr("count(*) AS hospitals"),
            *sum_columns("without_payer", "total_charges", "total_costs"),
        )
    )
