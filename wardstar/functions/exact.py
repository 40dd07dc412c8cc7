"""Exact sums and ratios that are deterministic regardless of partitioning.

Spark's `avg` rounds decimals to six places and averages integers in floating point; either can
change a result that lies on a rounding boundary. Money is therefore summed in integer cents and
each ratio is rounded once. Arguments are integer-valued SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardstar.functions.numbers import cents_to_money

TOTAL_MONEY_TYPE = "decimal(38,2)"

_SPLIT_BASE = 1_000_000


def exact_sum(int_expr: str) -> Column:
    """Sum an integer expression exactly, even if the total exceeds 64 bits.

    High and low digits go into two 64-bit sums, which is several times faster than one decimal sum.
    """
    high_sum = f"CAST(sum(({int_expr}) div {_SPLIT_BASE}) AS DECIMAL(19,0))"
    return expr(f"{high_sum} * {_SPLIT_BASE} + sum(({int_expr}) % {_SPLIT_BASE})")


def cents_to_total_money(cents: Column | str) -> Column:
    """Convert a total in cents to an exact decimal amount."""
    return cents_to_money(cents, TOTAL_MONEY_TYPE)


def exact_money_sum(amount: str) -> Column:
    """Return the exact sum of amounts with two decimal places."""
    return cents_to_total_money(exact_sum(f"CAST({amount} * 100 AS BIGINT)"))


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the exact ratio rounded half away from zero, as a double; null on division by zero.

    Integer division truncates to half units of the last decimal place, which is enough precision
    to round correctly.
    """
    scale = 10**decimals
    half_units = f"(CAST({numerator} AS DECIMAL(38,0)) * {2 * scale}) div nullif({denominator}, 0)"
    return expr(f"round({half_units} / 2) / {scale}")


def rounded_percent(part: str, total: str, decimals: int) -> Column:
    """Return `part` as a percentage of `total`, rounded like `rounded_ratio`."""
    return rounded_ratio(f"100 * ({part})", total, decimals)


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio of any two numbers, as a double; null on division by zero."""
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )
