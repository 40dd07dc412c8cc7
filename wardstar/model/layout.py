"""The fact's layout on disk, which does the work that indexes would do in a database.

* Each year is a folder, so a selection by year opens no other year's files.
* Files hold tiles of the plane of hospital and clinical ids, and rows follow a Z-order curve
  within them. Pages are short, so Parquet's page index rules out nearly all of them for either id.
* Within a file, costs of the same order of magnitude lie together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftleft, shiftright

from wardstar.model.dimensions import Dimension
from wardstar.model.star import Star
from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.numbering import ID_BITS

PARTITION_COLUMNS = ("discharge_year",)

COST_TIERS = (10_000, 100_000)

# The fact is mostly 64-bit ids and amounts, which the default codec leaves half as large again.
WRITE_OPTIONS = {"parquet.page.row.count.limit": 1024, "compression": "zstd"}

_CLUSTERED_IDS = ("clinical_id", "hospital_id")
_TILE_BITS = 3
_CURVE_BITS = 10
_MAX_LISTED_IDS = 1000


def _z_order() -> Column:
    """The leading bits of the hospital id and the clinical id, interleaved."""
    terms = (
        f"shiftleft(shiftright({column}, {ID_BITS - _CURVE_BITS + bit}) & 1, {2 * bit + axis})"
        for axis, column in enumerate(_CLUSTERED_IDS)
        for bit in range(_CURVE_BITS)
    )
    return expr(" | ".join(terms))


def sort_fact(fact: DataFrame) -> DataFrame:
    """Sort fact rows for writing by `PARTITION_COLUMNS`, within the tasks that hold them."""
    tier = expr(
        " + ".join(f"CAST(total_costs >= {floor} AS INT)" for floor in COST_TIERS)
    )
    placed = fact.withColumn("_place", shiftleft(tier, 2 * _CURVE_BITS) + _z_order())
    return placed.sortWithinPartitions(*PARTITION_COLUMNS, "_place").drop("_place")


def cluster_fact(fact: DataFrame) -> DataFrame:
    """Shuffle and sort fact rows for writing by `PARTITION_COLUMNS`.

    Rebalancing needs no sampling pass over the input, and splits the tile of a very large hospital
    into files of the session's advisory partition size.
    """
    tile = {
        f"_{name}_band": shiftright(name, ID_BITS - _TILE_BITS)
        for name in _CLUSTERED_IDS
    }
    tiled = fact.withColumns(tile).hint("rebalance", *PARTITION_COLUMNS, *tile)
    return sort_fact(tiled).drop(*tile)


def filter_fact_by_dimension(
    star: Star, dimension: Dimension, condition: Column
) -> DataFrame:
    """The fact rows of the dimension's members that meet the condition.

    A short list of the members' ids, or else their span, goes to the scan as a filter, which is
    what lets it skip data.
    """
    key = dimension.id_column
    ids = star.dimensions[dimension].filter(condition).select(key)
    listed = [row[key] for row in ids.take(_MAX_LISTED_IDS + 1)]
    if len(listed) <= _MAX_LISTED_IDS:
        return star.fact.filter(col(key).isin(listed))
    low, high = ids.agg(F.min(key), F.max(key)).first()
    within = star.fact.filter(col(key).between(low, high))
    return SkewAwareLookup(ids, [key], null_safe=False).attach(within, "inner")
