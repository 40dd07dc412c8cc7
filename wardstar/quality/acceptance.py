"""Strict validation: errors that cause a load to be rejected rather than cleaned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from wardstar.functions.numbers import has_invalid_amount, has_invalid_integer
from wardstar.model.dimensions import DIMENSIONS
from wardstar.model.encounters import is_encounter
from wardstar.quality.validation import duplicate_business_keys

FAULTS = ("malformed_lines", "bad_amount_rows", "bad_integer_rows", "clashing_keys")

COUNTS = ("staged_rows", *FAULTS, "encounters")


def count_faults(
    staging: DataFrame, malformed: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the `COUNTS` for a load, or for each group of `keys` treated as a separate load.

    An invalid amount is an error in any row. An invalid length of stay or year is an error only in
    rows that are loaded into the fact table.
    """
    encounter_flag = col("is_encounter")
    row_counts = (
        staging.withColumn("is_encounter", is_encounter())
        .groupBy(*keys)
        .agg(
            expr("count(*) AS staged_rows"),
            count_if(has_invalid_amount()).alias("bad_amount_rows"),
            count_if(encounter_flag & has_invalid_integer()).alias("bad_integer_rows"),
            count_if(encounter_flag).alias("encounters"),
        )
    )
    members = {dim: dim.members(staging, keys) for dim in DIMENSIONS}
    duplicates = duplicate_business_keys(members, keys).selectExpr(
        *keys, "1L AS clashing_keys"
    )
    return (
        row_counts.unionByName(duplicates, allowMissingColumns=True)
        .unionByName(
            malformed.selectExpr(*keys, "1L AS malformed_lines"),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNTS))
    )
