"""Regional market reports: volume leaders, cost bands and market share."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, expr, when

from wardstar.functions.exact import ratio, rounded_percent
from wardstar.model.totals import Totals
from wardstar.operators.ranking import with_sorted_positions
from wardstar.reports.figures import mean_cost, mean_stay


def _get_facility_totals(totals: Totals, min_cases: int) -> DataFrame:
    return totals.by("region", "facility_name").filter(col("cases") >= min_cases)


def _filter_top_facilities(facilities: DataFrame, max_rank: int) -> DataFrame:
    """Keep each region's top facilities by dense volume `rank`. Spark filters before shuffling."""
    volume_window = Window.partitionBy("region").orderBy(desc("cases"))
    ranked = facilities.withColumn("rank", dense_rank().over(volume_window))
    return ranked.filter(col("rank") <= max_rank)


def regional_market_leaders(
    totals: Totals, min_cases: int = 100, max_rank: int = 5
) -> DataFrame:
    """Return each region's top facilities by volume, with mean cost and length of stay.

    Ties share a rank.
    """
    return (
        _filter_top_facilities(_get_facility_totals(totals, min_cases), max_rank)
        .select(
            "region",
            "facility_name",
            expr("cases AS total_encounters"),
            mean_cost().alias("avg_cost_per_case"),
            mean_stay().alias("avg_los"),
            expr("CAST(rank AS BIGINT) AS regional_volume_rank"),
        )
        .orderBy("region", "regional_volume_rank", "facility_name")
    )


def regional_cost_bands(totals: Totals, min_cases: int = 100) -> DataFrame:
    """Classify facilities as high, mid or low cost by the quartiles of their region's mean costs.

    Quartiles are interpolated between the sorted means. A mean is therefore >= Q3 exactly when its
    last sort position is >= that of Q3, and <= Q1 exactly when its first is <= that of Q1.
    Comparing positions avoids collecting the region's values and has no rounding error.
    """
    means = _get_facility_totals(totals, min_cases).withColumn(
        "mean", ratio("cost_cents", "cases")
    )
    ranked = with_sorted_positions(means, ["region"], "mean")
    cost_band = (
        when(expr("last_position >= 0.75 * (n - 1)"), "High Cost")
        .when(expr("first_position <= 0.25 * (n - 1)"), "Low Cost")
        .otherwise("Mid Cost")
    )
    return ranked.orderBy("region", "mean", "facility_name").select(
        "region",
        "facility_name",
        expr("cases AS encounters"),
        mean_cost().alias("avg_cost"),
        cost_band.alias("cost_position"),
    )


def regional_market_share(
    totals: Totals, min_cases: int = 100, max_rank: int = 10
) -> DataFrame:
    """Return each top facility's share of regional volume among facilities meeting `min_cases`."""
    facilities = _get_facility_totals(totals, min_cases)
    region_totals = facilities.groupBy("region").agg(
        F.sum("cases").alias("region_cases")
    )
    return (
        _filter_top_facilities(facilities, max_rank)
        .join(region_totals, "region")
        .select(
            "region",
            "facility_name",
            expr("cases AS hospital_volume"),
            rounded_percent("cases", "region_cases", 2).alias("market_share_pct"),
            expr("CAST(rank AS BIGINT) AS regional_rank"),
        )
        .orderBy("region", "regional_rank", "facility_name")
    )
