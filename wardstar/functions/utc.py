"""Calendar arithmetic in UTC, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc, unix_micros

MICROS_PER_HOUR = 3_600_000_000


def period_number(timestamp: str, hours: int) -> Column:
    """Return the index of the epoch-aligned, `hours`-long period containing the timestamp."""
    micros = f"unix_micros({timestamp})"
    period_micros = hours * MICROS_PER_HOUR
    return expr(f"({micros} - pmod({micros}, {period_micros})) div {period_micros}")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(timestamp, 24).cast("int"))


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def is_later_by(end_ts: str, start_ts: str, hours: int) -> Column:
    """Check whether `end_ts` is more than `hours` hours after `start_ts`."""
    return unix_micros(end_ts) - unix_micros(start_ts) > hours * MICROS_PER_HOUR
