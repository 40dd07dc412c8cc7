"""Point-in-time volume and spend for each year, as of each month end."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lag, lit, negate, struct

from wardstar.functions.exact import exact_sum, cents_to_total_money
from wardstar.functions.utc import utc_month
from wardstar.model.encounters import parse_changes, parse_encounters
from wardstar.operators.joins import broadcast_if_small
from wardstar.operators.versions import RECORD_KEY, VERSION_COLUMNS
from wardstar.sources.scratch import materialize


def _get_month_end_versions(changes: DataFrame) -> DataFrame:
    """Return each record's version `before` and `after` every month in which it has a change.

    Changes are aggregated first, so the window processes only one row per record and month.
    """
    version = struct(*VERSION_COLUMNS, "is_encounter", "discharge_year", "cost_cents")
    record_window = Window.partitionBy(RECORD_KEY).orderBy("month")
    return (
        parse_changes(changes)
        .groupBy(RECORD_KEY, utc_month("received_at").alias("month"))
        .agg(F.max(version).alias("after"))
        .withColumn("after", F.max("after").over(record_window))
        .withColumn("before", lag("after").over(record_window))
    )


def _aggregate_by_month(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy("month", "discharge_year").agg(
        expr("count(*) AS cases"), exact_sum("cost_cents").alias("cents")
    )


def _compute_monthly_deltas(discharges: DataFrame, versions: DataFrame) -> DataFrame:
    """Return deltas in cases and cents by year and effective month (null for baseline rows)."""
    first_changes = versions.filter("before IS NULL").select(RECORD_KEY, "month")
    baseline = _aggregate_by_month(
        parse_encounters(discharges).join(
            broadcast_if_small(first_changes), RECORD_KEY, "left"
        )
    )
    # One scan yields both the baseline totals and the retractions for each month's first changes.
    baseline_deltas = baseline.selectExpr(
        "discharge_year",
        "stack(2, DATE(NULL), cases, cents, month, -cases, -cents) AS (month, cases, cents)",
    ).filter("cases > 0 OR month IS NOT NULL")
    additions = _aggregate_by_month(
        versions.select("month", "after.*").filter("is_encounter")
    )
    superseded = _aggregate_by_month(
        versions.select("month", "before.*").filter("is_encounter")
    )
    retractions = superseded.withColumns(
        {"cases": negate("cases"), "cents": negate("cents")}
    )
    return baseline_deltas.unionByName(additions).unionByName(retractions)


def month_end_restatements(discharges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each year's encounters and costs as of the end of every month that received a change.

    Monthly snapshots are never materialized. A month's totals are the baseline plus the cumulative
    deltas, so the discharges are scanned once regardless of the number of months.
    """
    versions = materialize(_get_month_end_versions(changes))
    months = [row.month for row in versions.select("month").distinct().collect()]
    effective_deltas = (
        _compute_monthly_deltas(discharges, versions)
        .withColumn("as_of_month", explode(lit(months).cast("array<date>")))
        .filter("month IS NULL OR month <= as_of_month")
    )
    return (
        effective_deltas.groupBy("as_of_month", "discharge_year")
        .agg(
            expr("sum(cases) AS encounters"),
            cents_to_total_money(F.sum("cents")).alias("total_costs"),
            expr("sum(IF(month IS NULL, 0, cases)) AS encounter_change"),
            cents_to_total_money(expr("sum(IF(month IS NULL, 0, cents))")).alias(
                "cost_change"
            ),
        )
        .filter("encounters > 0 OR encounter_change < 0")
    )
