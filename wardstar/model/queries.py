"""Queries that build the model's tables from the raw discharges in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.model import history, marts
from wardstar.model.dimensions import (
    ADMISSION,
    CLINICAL,
    DIMENSIONS,
    HOSPITAL,
    PATIENT,
    PAYMENT,
    Dimension,
    with_derived_sources,
)
from wardstar.model.encounters import (
    clean_amounts,
    clean_integers,
    with_labels,
    with_measures,
)
from wardstar.model.loading import build_transient_fact
from wardstar.model.totals import StagingTotals
from wardstar.operators.together import union_all
from wardstar.sources.store import TableStore
from wardstar.sources.tables import DISCHARGES


def clean_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's charges and costs as exact decimals, flagging unparseable values."""
    cleaned = clean_amounts(DISCHARGES.read(spark, data_dir))
    return cleaned.select("record_id", "total_charges", "total_costs", "unreadable")


def clean_stay_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's length of stay and year as integers, flagging unparseable values."""
    cleaned = clean_integers(DISCHARGES.read(spark, data_dir))
    return cleaned.select("record_id", "length_of_stay", "discharge_year", "unreadable")


def normalize_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized age group label for each record."""
    return with_labels(DISCHARGES.read(spark, data_dir)).select(
        "record_id", "age_group"
    )


def label_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record's severity as high, low-to-moderate or unknown."""
    return with_labels(DISCHARGES.read(spark, data_dir)).select(
        "record_id", "severity_label"
    )


def classify_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary payer category for each record."""
    return with_labels(DISCHARGES.read(spark, data_dir)).select(
        "record_id", "payer_category"
    )


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily cost and three flags for all records, even those not in the fact table."""
    return with_labels(with_measures(DISCHARGES.read(spark, data_dir))).select(
        "record_id",
        "cost_per_day",
        "has_procedure",
        "has_complete_data",
        "is_emergency",
    )


def business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's five hashed dimension business keys, which are stable across builds."""
    keys = (
        dimension.business_key().alias(dimension.key_column) for dimension in DIMENSIONS
    )
    return with_derived_sources(DISCHARGES.read(spark, data_dir)).select(
        "record_id", *keys
    )


def _build_dimension(
    dimension: Dimension, spark: SparkSession, data_dir: str
) -> DataFrame:
    return dimension.build(DISCHARGES.read(spark, data_dir)).drop("spellings")


def dim_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per combination of facility number, name, county and region."""
    return _build_dimension(HOSPITAL, spark, data_dir)


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per demographic combination, with normalized age labels."""
    return _build_dimension(PATIENT, spark, data_dir)


def dim_clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per diagnosis group, diagnosis and severity, with canonical descriptions."""
    return _build_dimension(CLINICAL, spark, data_dir)


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per primary payer, with its category."""
    return _build_dimension(PAYMENT, spark, data_dir)


def dim_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per combination of admission type, disposition and emergency flag."""
    return _build_dimension(ADMISSION, spark, data_dir)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate id and keys of every dimension row, for mapping ids between builds.

    Several rows can share a business key, so join on `member_digest`, which is unique per row.
    """
    json_options = "map('ignoreNullFields', 'false')"
    return union_all(
        _build_dimension(dim, spark, data_dir).selectExpr(
            f"'{dim.name}' AS table_name",
            f"{dim.id_column} AS surrogate_id",
            f"{dim.key_column} AS business_key",
            f"sha2(to_json(({', '.join(dim.identity)}), {json_options}), 256) AS member_digest",
        )
        for dim in DIMENSIONS
    )


def fact_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per encounter, with its five dimension ids and derived measures."""
    return build_transient_fact(DISCHARGES.read(spark, data_dir))


def flat_encounter_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export labelled encounters as one denormalized table and return the saved table."""
    flat_df = marts.flat_encounters(DISCHARGES.read(spark, data_dir))
    return TableStore.at(spark, output).save("flat_encounters", flat_df)


def encounter_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the cube by region, year, payer and severity, with all subtotals."""
    cube = marts.encounter_cube(StagingTotals.read(spark, data_dir))
    return TableStore.at(spark, output).save("encounter_cube", cube)


def hospital_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the version history of each facility's name, county and region."""
    versions = history.hospital_history(DISCHARGES.read(spark, data_dir))
    return TableStore.at(spark, output).save("hospital_history", versions)
