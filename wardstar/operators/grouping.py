"""Helpers for deduplication, group aggregation and bounded collection to the driver."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wardstar.operators.joins import SkewAwareLookup
from wardstar.sources.scratch import materialize


def distinct_with_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Select distinct combinations of the columns in a step the optimizer cannot eliminate.

    Spark drops a plain `distinct` followed by an aggregate like `max`. For strings, this replaces
    a fast hash aggregation with a sort of every input row. The filter on the count prevents that.
    """
    return df.groupBy(*columns).count().filter("count > 0").drop("count")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def with_group_sums(
    totals: DataFrame, group_keys: Sequence[str], prefix: str, *columns: str
) -> DataFrame:
    """Add `<prefix>_<name>`, each column's sum over a window partitioned by `group_keys`.

    This adds a benchmark to each row without a second pass. Each group runs in a single task, so
    use it only when group size is bounded by a list of codes or categories.
    """
    window = Window.partitionBy(*group_keys)
    return totals.withColumns(
        {f"{prefix}_{name}": F.sum(name).over(window) for name in columns}
    )


def with_large_group_sums(
    totals: DataFrame, group_keys: Sequence[str], prefix: str, *columns: str
) -> DataFrame:
    """Add the same columns as `with_group_sums` for unbounded groups, e.g. one row per facility."""
    materialized = materialize(totals)
    group_sums = materialized.groupBy(*group_keys).agg(
        *(F.sum(name).alias(f"{prefix}_{name}") for name in columns)
    )
    if group_keys:
        return SkewAwareLookup(materialize(group_sums), group_keys).attach(materialized)
    grand_totals = zip(group_sums.schema, group_sums.first())
    literals = {
        field.name: lit(value).cast(field.dataType) for field, value in grand_totals
    }
    return materialized.withColumns(literals)


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect rows as an Arrow table, raising `ValueError` if there are more than `limit`."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return table
