"""Additive encounter aggregates, the input to nearly every report.

A report requests totals grouped by label columns and post-processes the small result. The same
report can therefore run on staging rows, a stored star schema, or summaries shared between reports.
Partial aggregation runs before the shuffle, so a high-volume hospital does not become a hot key.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, when

from wardstar.functions.exact import exact_sum
from wardstar.model.dimensions import CLINICAL
from wardstar.model.encounters import (
    build_labelled_encounters,
    parse_records,
    with_labels,
)
from wardstar.model.star import Star
from wardstar.operators.grouping import distinct_with_barrier, sum_columns
from wardstar.operators.together import map_concurrently
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import DISCHARGES

MEASURES = ("cases", "cost_cents", "stays", "days")

DISPOSITION = "patient_disposition"


class Totals(Protocol):
    """A source of encounter totals."""

    def by(self, *labels: str, **outcomes: Column) -> DataFrame:
        """Aggregate encounters to one row per observed combination of `labels`.

        The measures are `cases` (encounter count), `cost_cents` (exact total cost), `stays` (count
        of non-null lengths of stay) and `days` (their sum). Each keyword argument adds a count of
        the cases whose `patient_disposition` meets that condition.
        """


def _aggregate_encounters(
    encounters: DataFrame, labels: Sequence[str], outcomes: dict[str, Column]
) -> DataFrame:
    return encounters.groupBy(*labels).agg(
        expr("count(*) AS cases"),
        exact_sum("cost_cents").alias("cost_cents"),
        expr("count(length_of_stay) AS stays"),
        expr("sum(length_of_stay) AS days"),
        *(count_if(condition).alias(name) for name, condition in outcomes.items()),
    )


def roll_up(totals: DataFrame, labels: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Roll totals up to the coarser grain of `labels`, with any extra aggregates."""
    return totals.groupBy(*labels).agg(*sum_columns(*MEASURES), *extra_aggs)


def count_cases_where(condition: Column) -> Column:
    """Return an aggregate expression that sums `cases` over rows matching the condition."""
    return F.sum(when(condition, col("cases")).otherwise(0))


def with_prior_year(
    totals: DataFrame, labels: Sequence[str], *columns: str
) -> DataFrame:
    """Add `earlier_<name>`, the prior calendar year's value for the same labels, or null."""
    window = Window.partitionBy(*labels).orderBy("discharge_year")
    has_prior_year = lag("discharge_year").over(window) + 1 == col("discharge_year")
    return totals.withColumns(
        {
            f"earlier_{name}": when(has_prior_year, lag(name).over(window))
            for name in columns
        }
    )


def get_diagnosis_descriptions(staging: DataFrame) -> DataFrame:
    """Return the clinical dimension's `diagnosis` description for each combination of raw codes."""
    variants = distinct_with_barrier(staging, *CLINICAL.sources, "apr_drg_description")
    return variants.groupBy(*CLINICAL.sources).agg(
        expr("max(apr_drg_description) AS diagnosis")
    )


class StagingTotals:
    """Totals computed from staging without a star schema. Any staging column can be a label."""

    def __init__(self, staging: DataFrame):
        self._staging = staging

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "StagingTotals":
        """Create a totals source from the raw discharges in a data directory."""
        return cls(DISCHARGES.read(spark, data_dir))

    def by(self, *labels: str, **outcomes: Column) -> DataFrame:
        """See `Totals.by`."""
        if "diagnosis" not in labels:
            return _aggregate_encounters(
                build_labelled_encounters(self._staging), labels, outcomes
            )
        # A code's description can come from a non-encounter record. Aggregate those records in
        # the same scan, then filter out their totals once the description is resolved.
        records = with_labels(parse_records(self._staging.filter(CLINICAL.admits())))
        variant_columns = [*CLINICAL.sources, "apr_drg_description", "is_encounter"]
        other_labels = [
            label for label in labels if label not in ("diagnosis", *variant_columns)
        ]
        description = F.max("apr_drg_description").over(
            Window.partitionBy(*CLINICAL.sources)
        )
        variant_totals = _aggregate_encounters(
            records, [*other_labels, *variant_columns], outcomes
        )
        encounter_totals = variant_totals.withColumn("diagnosis", description).filter(
            "is_encounter"
        )
        return roll_up(encounter_totals, labels, *sum_columns(*outcomes))


class StarTotals:
    """Totals computed from a star schema. By default, only fact rows marked complete are used."""

    def __init__(self, star: Star, complete_only: bool = True):
        fact = star.fact.filter("has_complete_data") if complete_only else star.fact
        cents_expr = "CAST(total_costs * 100 AS BIGINT) AS cost_cents"
        self._star = Star(star.dimensions, fact.selectExpr("*", cents_expr))

    def by(self, *labels: str, **outcomes: Column) -> DataFrame:
        """See `Totals.by`."""
        required_columns = (*labels, DISPOSITION) if outcomes else labels
        return _aggregate_encounters(
            self._star.with_attributes(*required_columns), labels, outcomes
        )


class SharedTotals:
    """Totals rolled up from materialized summaries, so that many reports share a few scans."""

    def __init__(
        self, spark: SparkSession, source: Totals, grains: Sequence[Sequence[str]]
    ):
        self._source = source
        summaries = map_concurrently(
            spark, lambda grain: materialize(source.by(*grain)), grains
        )
        self._summaries = list(zip(grains, summaries))

    def by(self, *labels: str, **outcomes: Column) -> DataFrame:
        """See `Totals.by`. Falls back to the source if no summary has the required columns."""
        required_columns = {*labels, DISPOSITION} if outcomes else set(labels)
        for grain, summary in self._summaries:
            if required_columns.issubset(grain):
                outcome_counts = (
                    count_cases_where(condition).alias(name)
                    for name, condition in outcomes.items()
                )
                return roll_up(summary, labels, *outcome_counts)
        return self._source.by(*labels, **outcomes)
