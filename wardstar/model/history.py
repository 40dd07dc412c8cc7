"""SCD Type 2 history of facility attributes, for tracking renamed hospitals across years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, min_by, negate, struct, when

from wardstar.functions.numbers import discharge_year

_FACILITY = "permanent_facility_id"
_IDENTITY = ("facility_name", "hospital_county", "hospital_service_area")


def _get_yearly_identities(staging: DataFrame) -> DataFrame:
    """Return each facility's most frequent identity per year; ties sort ascending, nulls last."""
    variant_counts = (
        staging.filter(f"{_FACILITY} <> '' AND facility_name <> ''")
        .groupBy(_FACILITY, discharge_year().alias("year"), *_IDENTITY)
        .count()
        .filter("year IS NOT NULL")
    )
    tie_breakers = (expr for name in _IDENTITY for expr in (isnull(name), name))
    sort_key = struct(negate("count"), *tie_breakers)
    return variant_counts.groupBy(_FACILITY, "year").agg(
        min_by(struct(*_IDENTITY), sort_key).alias("identity"),
        F.sum("count").alias("rows"),
    )


def hospital_history(staging: DataFrame) -> DataFrame:
    """Return one row per facility id and range of years with the same name, county and region.

    A version is valid through the year before the next starts; the latest has a null `valid_to_year`.
    """
    year_window = Window.partitionBy(_FACILITY).orderBy("year")
    is_new_version = ~lag("identity").over(year_window).eqNullSafe(col("identity"))
    versions = (
        _get_yearly_identities(staging)
        .withColumn("start", when(is_new_version, col("year")))
        .withColumn("valid_from_year", F.max("start").over(year_window))
        .groupBy(_FACILITY, "valid_from_year", "identity")
        .agg(F.sum("rows").alias("total_rows"))
    )
    version_window = Window.partitionBy(_FACILITY).orderBy("valid_from_year")
    return versions.select(
        _FACILITY,
        "valid_from_year",
        (lead("valid_from_year").over(version_window) - 1).alias("valid_to_year"),
        "identity.*",
        "total_rows",
    )
