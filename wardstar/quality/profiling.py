"""Staging data profiles: dropped rows, duplicates and coding inconsistencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when

from wardstar.functions import numbers
from wardstar.functions.exact import cents_to_total_money
from wardstar.functions.keys import hash_record
from wardstar.functions.labels import first_match
from wardstar.model.dimensions import CLINICAL, HOSPITAL, PATIENT
from wardstar.model.encounters import is_encounter
from wardstar.operators.grouping import with_group_sums
from wardstar.operators.together import union_all
from wardstar.schemas import TEXT_COLUMNS

KEPT = "kept"

CODE_SYSTEMS = ("ccsr_diagnosis", "ccsr_procedure", "apr_drg", "apr_mdc")

# Columns whose exact values a cleaning rule or a report depends on.
DRIFT_COLUMNS = (
    "age_group",
    "race",
    "type_of_admission",
    "patient_disposition",
    "ccsr_procedure_code",
    "apr_drg_description",
    "apr_severity_of_illness_code",
    "payment_typology_1",
)

_AMOUNTS = ("total_charges", "total_costs")


def get_dropped_rows(staging: DataFrame) -> DataFrame:
    """Return the raw rows excluded from the fact table, with the first drop reason in `outcome`."""
    reasons = {
        "unreadable_amount": numbers.has_invalid_amount(),
        "missing_amount": ~numbers.has_both_amounts(),
        "no_facility_name": ~HOSPITAL.admits(),
        "no_age_group": ~PATIENT.admits(),
        "no_drg_code": ~CLINICAL.admits(),
    }
    outcome = first_match(reasons, otherwise="no_admission_type")
    return staging.filter(~is_encounter()).withColumn("outcome", outcome)


def dropped_row_reasons(staging: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count the `kept` rows and the dropped rows by reason for each facility ID.

    The kept count is the total minus the rows from `get_dropped_rows`, which avoids revalidating
    every row.
    """
    facility = "permanent_facility_id"
    all_rows = staging.selectExpr(facility, f"'{KEPT}' AS outcome", "1 AS rows")
    deltas = dropped.selectExpr(
        facility, f"stack(2, outcome, 1, '{KEPT}', -1) AS (outcome, rows)"
    )
    return (
        all_rows.unionByName(deltas)
        .groupBy(facility, "outcome")
        .agg(F.sum("rows").alias("total_rows"))
        .filter("total_rows > 0")
    )


def _most_frequent(column: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    return expr(f"min(struct(-count, {column})) FILTER (WHERE {column} IS NOT NULL)")[
        column
    ]


def _count_values(staging: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value in the given columns, identified by their `position` in `TEXT_COLUMNS`."""
    stack_args = ", ".join(f"{TEXT_COLUMNS.index(name)}, {name}" for name in columns)
    values = staging.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (position, value)"
    )
    return values.groupBy("position", "value").count()


def profile_columns(staging: DataFrame) -> DataFrame:
    """Return the null, empty and distinct counts, maximum length and mode of each raw column."""
    # Amounts have very high cardinality. Counting them separately keeps the hash table for the
    # other columns small and adds no I/O, because the two scans read disjoint columns.
    column_sets = (_AMOUNTS, [name for name in TEXT_COLUMNS if name not in _AMOUNTS])
    value_counts = [_count_values(staging, columns) for columns in column_sets]
    placeholders = staging.sparkSession.range(
        0, len(TEXT_COLUMNS), numPartitions=1
    ).selectExpr(
        "CAST(id AS INT) AS position", "CAST(NULL AS STRING) AS value", "0L AS count"
    )
    profile = (
        union_all([*value_counts, placeholders])
        .groupBy("position")
        .agg(
            expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
            expr("sum(IF(value = '', count, 0)) AS empty_rows"),
            expr("count(value) AS distinct_values"),
            expr("max(char_length(value)) AS max_length"),
            _most_frequent("value").alias("top_value"),
            expr("max(IF(value IS NULL, 0, count)) AS top_value_rows"),
        )
    )
    column_name = get(lit(list(TEXT_COLUMNS)), "position").alias("column_name")
    return profile.select(column_name, "*").drop("position")


def find_duplicate_discharges(discharges: DataFrame) -> DataFrame:
    """Find groups of records that match on all 33 columns, and the cost their duplicates add.

    Records are compared by hash, so only a 32-byte digest is shuffled instead of the long strings.
    """
    hashed = discharges.select(
        "record_id",
        "facility_name",
        hash_record(*TEXT_COLUMNS).alias("digest"),
        when(is_encounter(), numbers.half_cents("total_costs")).alias("cost_halves"),
    )
    groups = hashed.groupBy("digest", "facility_name", "cost_halves").agg(
        expr("min(record_id) AS first_record_id"),
        expr("max(record_id) AS last_record_id"),
        expr("count(*) AS copies"),
    )
    surplus_cost = cents_to_total_money(
        numbers.to_cents(col("cost_halves")) * expr("CAST(copies - 1 AS DECIMAL(19,0))")
    )
    return groups.filter("copies > 1").select(
        "first_record_id",
        "last_record_id",
        "copies",
        "facility_name",
        surplus_cost.alias("surplus_cost"),
    )


def code_description_conflicts(staging: DataFrame) -> DataFrame:
    """Find clinical codes with multiple descriptions, which split or mislabel groups in reports."""
    stack_args = ", ".join(
        f"'{name}', {name}_code, {name}_description" for name in CODE_SYSTEMS
    )
    description_counts = (
        staging.selectExpr(
            f"stack({len(CODE_SYSTEMS)}, {stack_args}) AS (code_system, code, description)"
        )
        .dropna()
        .groupBy("code_system", "code", "description")
        .count()
    )
    return (
        description_counts.groupBy("code_system", "code")
        .agg(
            expr("count(*) AS descriptions"),
            expr("sum(count) AS total_rows"),
            _most_frequent("description").alias("commonest_description"),
            expr("max(count) AS commonest_rows"),
            expr("max(description) AS greatest_description"),
        )
        .filter("descriptions > 1")
    )


def yearly_category_drift(
    staging: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure year-over-year drift in each column's value distribution.

    `drift` is the total variation distance between the two years' distributions, from 0 to 1.
    """
    value_counts = (
        staging.select(numbers.discharge_year().cast("bigint").alias("year"), *columns)
        .unpivot("year", list(columns), "column_name", "value")
        .groupBy("column_name", "year", "value")
        .count()
    )
    counts_with_totals = with_group_sums(
        value_counts, ["column_name", "year"], "year", "count"
    )
    # Emit each share twice: as `current` for its own year and as `earlier` for the next year.
    paired_shares = (
        counts_with_totals.selectExpr(
            "column_name",
            "value",
            "stack(2, year, count / year_count, 0D, year + 1, 0D, count / year_count)"
            " AS (year, current, earlier)",
        )
        .groupBy("column_name", "year", "value")
        .agg(expr("max(current) AS current"), expr("max(earlier) AS earlier"))
    )
    yearly_drift = paired_shares.groupBy("column_name", "year").agg(
        expr("count_if(earlier = 0) AS new_values"),
        expr("count_if(current = 0) AS lost_values"),
        expr("least(sum(abs(current - earlier)) / 2, 1) AS drift"),
        expr("max(current) > 0 AND max(earlier) > 0 AS has_both_years"),
    )
    return yearly_drift.filter("year IS NOT NULL AND has_both_years").selectExpr(
        "column_name",
        "CAST(year AS INT) AS discharge_year",
        "new_values",
        "lost_values",
        "drift",
    )
