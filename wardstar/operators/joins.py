"""Joins against lookup tables that are usually small but can grow with the data.

Adaptive query execution only detects a small side after shuffling the large one, so the lookup
table's size is estimated up front. The join evaluates it again, so materialize or cache it first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

BROADCAST_LIMIT_SETTING = "spark.wardstar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

NUM_SALTS = 128

_HOT_KEY_FRACTION = 0.002
_SAMPLE_FRACTION = 0.05
_BYTES_PER_ROW = 16


def _bytes_per_value(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    if isinstance(getattr(field.dataType, "elementType", None), NumericType):
        return f"24L + 8L * coalesce(array_size({field.name}), 0)"
    raise TypeError(f"Cannot measure the nested column {field.name}.")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated in-memory size fits the session's broadcast limit."""
    size_expr = " + ".join(_bytes_per_value(field) for field in table.schema)
    (size_bytes,) = table.selectExpr(
        f"coalesce(sum({_BYTES_PER_ROW} + {size_expr}), 0)"
    ).first()
    return size_bytes <= get_broadcast_limit(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the limit. Intended for joins without key skew."""
    return broadcast(table) if fits_broadcast(table) else table


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `rows`."""
    key_expr = f"struct({', '.join(keys)})"
    value_columns = (name for name in table.columns if name not in keys)
    keyed_table = table.selectExpr(f"{key_expr} AS _key", *value_columns)
    return rows.join(keyed_table, expr(f"{key_expr} = _key"), how).drop("_key")


def _find_hot_keys(rows: DataFrame, key: Column) -> list:
    """Return a bounded list of frequent key values, estimated from a sample of the rows."""
    sampled_keys = rows.select(key.alias("value")).sample(_SAMPLE_FRACTION, seed=0)
    return sampled_keys.freqItems(["value"], _HOT_KEY_FRACTION).first()[0]


class SkewAwareLookup:
    """A lookup table for joining to a large DataFrame whose join keys may be skewed.

    The table is broadcast if it fits, which avoids a shuffle. Otherwise both sides are shuffled:
    hot keys found by sampling are salted across `NUM_SALTS` tasks, and only their lookup rows are
    replicated. Null keys match each other if `null_safe` is set.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], null_safe: bool = True):
        self._table = table
        self._keys = list(keys)
        self._join = null_safe_join if null_safe else type(table).join
        self._is_small = fits_broadcast(table)

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup table's non-key columns to `rows` with a left or inner join."""
        if self._is_small:
            return self._join(rows, broadcast(self._table), self._keys, how)
        key_hash = xxhash64(
            *(col(key).cast(rows.schema[key].dataType) for key in self._keys)
        )
        salt_count = when(
            key_hash.isin(_find_hot_keys(rows, key_hash)), NUM_SALTS
        ).otherwise(1)
        salted = rows.withColumn("_salt", spark_partition_id() % salt_count)
        replicated = self._table.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        joined = self._join(
            salted, replicated.hint("merge"), [*self._keys, "_salt"], how
        )
        return joined.drop("_salt")
