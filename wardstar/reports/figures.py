"""Rounded metrics shared by several reports, as column expressions over encounter totals."""

from pyspark.sql import Column

from wardstar.functions.exact import rounded_percent, rounded_ratio


def mean_cost() -> Column:
    """Return the mean cost per case, rounded to cents."""
    return rounded_ratio("cost_cents", "100 * cases", 2)


def mean_stay(scale: int = 1) -> Column:
    """Return the mean of the non-null lengths of stay, or null if there are none."""
    return rounded_ratio("days", "stays", scale)


def spend_millions() -> Column:
    """Return the total cost in millions, rounded to two decimal places."""
    return rounded_ratio("cost_cents", "100 * 1000000", 2)


def percent_of_cases(count_column: str, scale: int) -> Column:
    """Return `count_column` as a percentage of the group's cases."""
    return rounded_percent(count_column, "cases", scale)
