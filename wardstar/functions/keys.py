"""Hash expressions for dimension business keys and record digests."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, md5, sha2, unhex, when


def business_key(*columns: Column | str) -> Column:
    """Return the MD5 hash of the concatenated columns, treating nulls as empty strings.

    The key is stable across builds but not unique: (`1`, `23`) collides with (`12`, `3`). Joins
    therefore use the underlying columns, and validation reports key collisions.
    """
    return md5(concat_ws("", *columns))


def encode_flag(flag: Column) -> Column:
    """Encode a boolean as `t` or `f` for use in a business key, preserving nulls."""
    return when(flag, "t").when(~flag, "f")


def hash_record(*columns: str) -> Column:
    """Return a SHA-256 digest of the string columns, for comparing records.

    The delimiter and null sentinel are two bytes that never occur in UTF-8. This prevents
    collisions between null and empty strings, and between values split at different boundaries.
    """
    values = ", ".join(f"coalesce({name}, STRING(X'FE'))" for name in columns)
    return unhex(sha2(expr(f"concat_ws(STRING(X'FF'), {values})"), 256))
