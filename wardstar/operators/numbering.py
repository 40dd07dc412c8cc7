"""Surrogate key generation without a global sort.

The positive 32-bit integers are split into equal ranges. Each row is hashed to a range, and each
range is numbered independently. Ids are therefore unique and do not depend on input order or
partitioning, but they are not consecutive.

Ranges are grouped into zones, and rows with the same value in a chosen column share a zone. Sorting
a fact table by id then co-locates those rows, and a filter on that column maps to a narrow id range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, count_if, expr, isnull, lit

ID_BITS = 31
ZONE_BITS = 6

_RANGES_PER_ZONE = 16
_IDS_PER_RANGE = (1 << (ID_BITS - ZONE_BITS)) // _RANGES_PER_ZONE


def assign_ids(
    df: DataFrame, id_column: str, key_columns: Sequence[str], zone_by: str
) -> DataFrame:
    """Assign an unused id to each row without one. Rows must be unique on `key_columns`."""
    if id_column not in df.columns:
        df = df.withColumn(id_column, lit(None).cast("int"))
    hashed_range = (
        f"pmod(xxhash64({zone_by}), {1 << ZONE_BITS}) * {_RANGES_PER_ZONE}"
        f" + pmod(hash({', '.join(key_columns)}), {_RANGES_PER_ZONE})"
    )
    range_index = expr(f"coalesce({id_column} div {_IDS_PER_RANGE}, {hashed_range})")
    running_window = (
        Window.partitionBy("_range")
        .orderBy(asc_nulls_last(id_column), *key_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    max_used_id = coalesce(
        F.max(id_column).over(running_window), expr(f"_range * {_IDS_PER_RANGE}")
    )
    checked_id_expr = (
        f"IF(_next div {_IDS_PER_RANGE} = _range, CAST(_next AS INT),"
        f" raise_error('No free {id_column} is left in a range of ids.'))"
    )
    return (
        df.withColumn("_range", range_index)
        .withColumn(
            "_next", max_used_id + count_if(isnull(id_column)).over(running_window)
        )
        .withColumn(id_column, expr(checked_id_expr))
        .drop("_range", "_next")
    )
