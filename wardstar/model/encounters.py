"""Parse raw staging records into encounters.

An encounter is a discharge record with a facility, an age group, a diagnosis-related group, an
admission type, and both charges and costs. Records are not deduplicated.
"""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, struct, when

from wardstar.functions import labels, numbers
from wardstar.model.dimensions import REQUIRED_DIMENSIONS


def clean_amounts(staging: DataFrame, flag_column: str = "unreadable") -> DataFrame:
    """Parse charges and costs as decimals, and flag rows where either is invalid."""
    amounts = {
        name: numbers.parse_amount(name) for name in ("total_charges", "total_costs")
    }
    return staging.withColumns({**amounts, flag_column: numbers.has_invalid_amount()})


def clean_integers(staging: DataFrame, flag_column: str = "unreadable") -> DataFrame:
    """Parse length of stay and year as integers, and flag rows where either is invalid."""
    return staging.withColumns(
        {**_integer_columns(), flag_column: numbers.has_invalid_integer()}
    )


@cache
def _has_required_values() -> Column:
    return reduce(and_, (dimension.admits() for dimension in REQUIRED_DIMENSIONS))


@cache
def is_encounter() -> Column:
    """Return whether a staging row qualifies as an encounter. Never null."""
    return _has_required_values() & numbers.has_both_amounts()


@cache
def _integer_columns() -> dict[str, Column]:
    return {
        "length_of_stay": numbers.parse_length_of_stay(),
        "discharge_year": numbers.discharge_year(),
    }


@cache
def _amount_columns() -> dict[str, Column]:
    charges = numbers.half_cents("total_charges")
    cost = numbers.half_cents("total_costs")
    return {
        "_charges": numbers.to_cents(charges),
        "_cost": numbers.to_cents(cost),
        "_halves": cost,
    }


@cache
def _validate_amounts() -> Column:
    """Return a generator that emits the parsed amounts as columns, or null where out of range.

    Predicate pushdown inlines an expression into every filter on it, but stops at a generator.
    Exploding a single-element array ensures amounts are parsed once, however many filters use them.
    """
    charges_in_range, cost_in_range = (
        F.abs(name) <= numbers.MAX_CENTS for name in ("_charges", "_cost")
    )
    amounts = struct(
        when(charges_in_range, col("_charges")).alias("charge_cents"),
        when(cost_in_range, col("_cost")).alias("cost_cents"),
        when(cost_in_range, col("_halves")).alias("cost_halves"),
    )
    return inline(array(amounts))


@cache
def _measure_columns() -> dict[str, Column]:
    length_of_stay = col("length_of_stay")
    cents_per_day = when(
        length_of_stay > 0, numbers.to_cents(col("cost_halves"), length_of_stay)
    )
    return {
        "total_charges": numbers.cents_to_money("charge_cents"),
        "total_costs": numbers.cents_to_money("cost_cents"),
        "cost_per_day": numbers.cents_to_money(cents_per_day),
        "has_procedure": labels.has_procedure(),
        "has_complete_data": isnotnull("charge_cents") & isnotnull("cost_cents"),
    }


def with_measures(staging: DataFrame) -> DataFrame:
    """Replace raw measure strings with typed fact measures, keeping all staging rows.

    `charge_cents` and `cost_cents` also hold the amounts as integers, which are cheaper to sum.
    """
    parsed = staging.withColumns({**_integer_columns(), **_amount_columns()})
    return (
        parsed.select("*", _validate_amounts())
        .drop(*_amount_columns())
        .withColumns(_measure_columns())
    )


def filter_eligible_records(staging: DataFrame) -> DataFrame:
    """Keep rows with all required dimension values and add measures. Amounts may still be null."""
    return with_measures(staging.filter(_has_required_values()))


def parse_encounters(staging: DataFrame) -> DataFrame:
    """Return the staging rows that qualify as encounters, with parsed measures."""
    return filter_eligible_records(staging).filter("has_complete_data")


def encounters_from_cleaned(cleaned: DataFrame) -> DataFrame:
    """Build encounters with measures from rows processed by `clean_amounts` and `clean_integers`."""
    charges = numbers.to_half_cents(col("total_charges"))
    cost = numbers.to_half_cents(col("total_costs"))
    amounts = {
        "charge_cents": numbers.to_cents(charges),
        "cost_cents": numbers.to_cents(cost),
        "cost_halves": cost,
    }
    complete_records = cleaned.filter(_has_required_values()).dropna(
        subset=["total_charges", "total_costs"]
    )
    return complete_records.withColumns(amounts).withColumns(_measure_columns())


def parse_records(staging: DataFrame) -> DataFrame:
    """Parse measures for all staging rows and add the `is_encounter` flag."""
    is_valid = _has_required_values() & col("has_complete_data")
    return with_measures(staging).withColumn("is_encounter", is_valid)


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse measures for all change feed rows and add the `is_void` and `is_encounter` flags."""
    is_void = col("change_type") == "void"
    return parse_records(changes).withColumns(
        {"is_void": is_void, "is_encounter": ~is_void & col("is_encounter")}
    )


@cache
def _labels() -> dict[str, Column]:
    return {
        "region": labels.coalesce_unknown("hospital_service_area"),
        "age_group": labels.age_label(),
        "apr_severity_code": col("apr_severity_of_illness_code"),
        "severity_label": labels.severity_label(),
        "payer_category": labels.payer_category(),
        "is_emergency": labels.is_emergency(),
    }


def with_labels(df: DataFrame) -> DataFrame:
    """Add the dimension labels derived from each row's own values. Overwrites `age_group`."""
    return df.withColumns(_labels())


def build_labelled_encounters(staging: DataFrame) -> DataFrame:
    """Build typed, labelled encounters directly from staging, without a join."""
    return with_labels(parse_encounters(staging))
