"""Ranking within groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, rank

from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.quantiles import logarithmic_bin
from wardstar.sources.scratch import materialize

_BINS_PER_E_FOLD = 1024


def with_sorted_positions(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add each value's `first_position` and `last_position` in its group, and the group size `n`.

    Positions are zero-based in ascending order, and the two differ when values tie. Rows are ranked
    within narrow value bins, then offset by the row count of the lower bins. Keys and values must
    not be null.
    """
    binned_df = df.withColumn("_bin", logarithmic_bin(value_column, _BINS_PER_E_FOLD))
    group_window = Window.partitionBy(*keys)
    bin_counts = binned_df.groupBy(*keys, "_bin").count()
    offsets = bin_counts.select(
        *keys,
        "_bin",
        (F.sum("count").over(group_window.orderBy("_bin")) - col("count") - 1).alias(
            "_offset"
        ),
        F.sum("count").over(group_window).alias("n"),
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_column)
    positions = {
        "first_position": col("_offset") + rank().over(bin_window),
        "last_position": col("_offset") + count("*").over(bin_window),
    }
    return (
        binned_df.join(offsets, [*keys, "_bin"])
        .withColumns(positions)
        .drop("_bin", "_offset")
    )


def with_rank_by_count(
    df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Add `rank`, the dense rank of each row within its group by descending count.

    Only distinct counts are ranked. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    materialized_df = materialize(df)
    rank_window = Window.partitionBy(*keys).orderBy(desc(count_column))
    distinct_counts = materialized_df.select(*keys, count_column).distinct()
    ranks = distinct_counts.withColumn(
        "rank", dense_rank().over(rank_window).cast("bigint")
    )
    return SkewAwareLookup(materialize(ranks), [*keys, count_column]).attach(
        materialized_df
    )
