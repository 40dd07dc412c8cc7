"""Data quality checks that run on the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.model.dimensions import DIMENSIONS, REQUIRED_DIMENSIONS
from wardstar.model.encounters import parse_encounters
from wardstar.model.loading import build_transient_fact
from wardstar.model.totals import StagingTotals
from wardstar.quality import privacy, profiling, revisions, validation
from wardstar.sources.store import TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staging row count with the number of rows that qualify for the fact table."""
    staging = DISCHARGES.read(spark, data_dir)
    return validation.row_counts(staging, parse_encounters(staging))


def null_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and count the nulls in each of its five foreign keys."""
    return validation.null_foreign_keys(
        build_transient_fact(DISCHARGES.read(spark, data_dir))
    )


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that appear in more than one row of a dimension."""
    staging = DISCHARGES.read(spark, data_dir)
    return validation.duplicate_business_keys(
        {dim: dim.members(staging) for dim in DIMENSIONS}
    )


def encounter_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and compare its row count with its distinct foreign key combinations."""
    fact = build_transient_fact(DISCHARGES.read(spark, data_dir), REQUIRED_DIMENSIONS)
    return validation.encounter_uniqueness(fact)


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean of charges, costs and cost per day across all encounters."""
    return validation.measure_profile(
        parse_encounters(DISCHARGES.read(spark, data_dir))
    )


def top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent combinations of facility, age group and diagnosis group."""
    return validation.top_combinations(StagingTotals.read(spark, data_dir))


def dropped_row_reasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows excluded from the fact table and count each facility's rows by outcome."""
    staging = DISCHARGES.read(spark, data_dir)
    quarantine = TableStore.at(spark, output).save(
        "quarantine", profiling.get_dropped_rows(staging)
    )
    return profiling.dropped_row_reasons(staging, quarantine)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and distinct counts, maximum length and mode of all 33 raw columns."""
    return profiling.profile_columns(DISCHARGES.read(spark, data_dir))


def repeated_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source records and the cost they add to the fact table."""
    return profiling.find_duplicate_discharges(DISCHARGES.read(spark, data_dir))


def code_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinical codes with multiple descriptions."""
    return profiling.code_description_conflicts(DISCHARGES.read(spark, data_dir))


def yearly_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in categorical values, such as relabelled age groups."""
    return profiling.yearly_category_drift(DISCHARGES.read(spark, data_dir))


def corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each facility's changes update, populate or clear each column."""
    discharges = DISCHARGES.read(spark, data_dir)
    changes = CHANGES.read(spark, data_dir)
    return revisions.corrected_fields(discharges, changes)


def small_cell_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's encounters at risk of re-identification from patient demographics."""
    return privacy.small_cell_exposure(StagingTotals.read(spark, data_dir))
