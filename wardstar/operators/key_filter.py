"""Map-side pre-filtering for joins whose key set may be too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull

from wardstar.operators.joins import get_broadcast_limit
from wardstar.sources.scratch import materialize

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 32


class BloomFilter:
    """A Bloom filter over a key column, stored as a table of 64-bit words.

    There are no false negatives, but false positives must be removed by an exact join. Null keys
    never match. The table is capped at the broadcast limit, beyond which more keys raise the false
    positive rate. Pass `n_keys` to avoid counting the keys.
    """

    def __init__(self, keys: DataFrame, key: str, n_keys: int | None = None):
        n_keys = keys.count() if n_keys is None else n_keys
        max_words = get_broadcast_limit(keys.sparkSession) // _BYTES_PER_WORD
        n_words = max(1, min(n_keys // _KEYS_PER_WORD, max_words))
        hash_expr = (
            f"xxhash64(CAST({key} AS {keys.schema[key].dataType.simpleString()}))"
        )
        offsets = (
            f"INT(shiftright({hash_expr}, {6 * bit}) & 63)"
            for bit in range(_BITS_PER_KEY)
        )
        mask = expr(" | ".join(f"shiftleft(1L, {offset})" for offset in offsets))
        self._word = expr(
            f"pmod(shiftright({hash_expr}, {6 * _BITS_PER_KEY}), {n_words})"
        )
        self._passes = isnotnull(key) & mask.bitwiseAND(col("_bits")).eqNullSafe(mask)
        words = keys.groupBy(self._word.alias("_word")).agg(bit_or(mask).alias("_bits"))
        self._words = broadcast(materialize(words))

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        joined = df.join(self._words, self._word == col("_word"), "left")
        return joined.filter(condition).drop("_word", "_bits")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set."""
        return self._where(df, self._passes)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or definitely not in the key set."""
        return self._where(df, ~self._passes)
