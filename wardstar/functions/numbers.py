"""Parse amounts and integers from staged string columns. Unparseable values become null."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    rlike,
    shiftright,
    when,
)

STAGED_MONEY_TYPE = "decimal(24,8)"
MONEY_TYPE = "decimal(15,2)"
MAX_CENTS = 10**15 - 1

_DECIMAL_PATTERN = r"^\s*[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"

_ZERO_WITH_EXPONENT_PATTERN = r"^\s*[+-]?[0.]+[eE]"
_NEGATIVE_EXPONENT_PATTERN = r"[eE]-(\d+)"
_STAGED_SCALE = 8

# Fast path: nearly every amount looks like $1,234.50. Short strings in this format always parse
# and need no decimal arithmetic. Digits are listed because Java matches that faster than a range.
_DOLLARS_AND_CENTS_PATTERN = r"^[$,0123456789]+\.\d\d\z"
_MAX_AMOUNT_LENGTH = len("9999999999999.99")


@cache
def _strip_currency_formatting(column: str) -> Column:
    return replace(replace(column, lit("$")), lit(","))


@cache
def _is_dollars_and_cents(column: str) -> Column:
    return (octet_length(column) <= _MAX_AMOUNT_LENGTH) & rlike(
        column, lit(_DOLLARS_AND_CENTS_PATTERN)
    )


@cache
def _parse_decimal(column: str) -> Column:
    text = _strip_currency_formatting(column)
    # Short-circuit values that round to zero, as expanding an extreme exponent could stall a task.
    exponent = regexp_extract(text, _NEGATIVE_EXPONENT_PATTERN, 1).try_cast("double")
    rounds_to_zero = text.rlike(_ZERO_WITH_EXPONENT_PATTERN) | (
        exponent > length(column) + _STAGED_SCALE
    )
    number = when(rounds_to_zero, "0").otherwise(text)
    return when(text.rlike(_DECIMAL_PATTERN), number.try_cast(STAGED_MONEY_TYPE))


@cache
def has_amount(column: str) -> Column:
    """Check whether the value, ignoring `$` and `,`, parses and fits `MONEY_TYPE` once rounded."""
    is_valid = (
        _is_dollars_and_cents(column)
        | _parse_decimal(column).try_cast(MONEY_TYPE).isNotNull()
    )
    return isnotnull(column) & is_valid


def parse_amount(column: str) -> Column:
    """Parse an amount to eight decimal places."""
    fast_path = when(
        _is_dollars_and_cents(column),
        _strip_currency_formatting(column).try_cast(STAGED_MONEY_TYPE),
    )
    return fast_path.when(
        _parse_decimal(column).try_cast(MONEY_TYPE).isNotNull(), _parse_decimal(column)
    )


def to_half_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer half cents, truncating towards zero.

    This keeps enough precision to round to cents, even after dividing by an integer. See
    `to_cents`.
    """
    return (amount * 200).cast("bigint")


@cache
def half_cents(column: str) -> Column:
    """Parse an amount as integer half cents. See `to_half_cents`."""
    fast_path = (
        replace(_strip_currency_formatting(column), lit(".")).try_cast("bigint") * 2
    )
    fallback = to_half_cents(_parse_decimal(column))
    return when(_is_dollars_and_cents(column), fast_path).otherwise(fallback)


def to_cents(amount_half_cents: Column, divisor: Column | int = 1) -> Column:
    """Divide half cents by a positive integer and return cents, rounded half away from zero."""
    sign = shiftright(amount_half_cents, 63).bitwiseOR(1)
    divisor_col = lit(divisor).cast("bigint")
    return call_function("div", amount_half_cents + sign * divisor_col, divisor_col * 2)


def cents_to_money(cents: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Convert integer cents to an exact decimal amount."""
    return (expr("0.01") * (col(cents) if isinstance(cents, str) else cents)).cast(
        data_type
    )


def is_invalid_amount(column: str) -> Column:
    """Check whether an amount is malformed or out of range. Missing amounts are not invalid."""
    return (
        isnotnull(column)
        & ~has_amount(column)
        & (_strip_currency_formatting(column) != "")
    )


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_length_of_stay() -> Column:
    """Parse the length of stay. Top-coded values, marked with `+`, are parsed as their cap."""
    stay = col("length_of_stay")
    # Most stays are a single digit, and this check is much faster than a regex.
    is_one_digit = (octet_length(stay) == 1) & stay.between("0", "9")
    fallback = _parse_integer(replace(stay, lit("+")))
    return when(is_one_digit, stay.try_cast("int")).otherwise(fallback)


def discharge_year() -> Column:
    """Parse the discharge year as an integer."""
    return _parse_integer(col("discharge_year"))


def has_both_amounts() -> Column:
    """Check whether total charges and total costs are both present and valid."""
    return has_amount("total_charges") & has_amount("total_costs")


def has_invalid_amount() -> Column:
    """Check whether total charges or total costs are invalid."""
    return is_invalid_amount("total_charges") | is_invalid_amount("total_costs")


def has_invalid_integer() -> Column:
    """Check whether a non-null length of stay or year fails to parse as a 32-bit integer."""
    is_invalid_stay = isnotnull("length_of_stay") & parse_length_of_stay().isNull()
    is_invalid_year = isnotnull("discharge_year") & discharge_year().isNull()
    return is_invalid_stay | is_invalid_year
