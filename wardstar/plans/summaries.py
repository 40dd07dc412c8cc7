"""Summary tables maintained incrementally from the change feed.

Each record's contribution (its group keys and measures) is stored alongside the summary. A change
batch retracts the contributions it supersedes and adds its own. Contributions are partitioned by
record range and groups are bucketed by facility, so a batch reads only the affected partitions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, negate, when, zeroifnull

from wardstar.functions.exact import exact_sum, cents_to_total_money
from wardstar.functions.labels import OUTCOME_KEYWORDS, disposition_contains
from wardstar.model.encounters import (
    build_labelled_encounters,
    parse_changes,
    with_labels,
)
from wardstar.operators.grouping import sum_columns
from wardstar.operators.together import run_concurrently
from wardstar.operators.versions import (
    RECORD_KEY,
    VERSION_COLUMNS,
    as_initial_version,
    get_latest_versions,
    get_superseding_changes,
)
from wardstar.plans.corrections import iter_monthly_batches, materialize_by_month
from wardstar.plans.parts import PartedTable
from wardstar.reports.figures import mean_stay, percent_of_cases
from wardstar.sources.scratch import materialize
from wardstar.sources.store import TableFiles, TableStore


@dataclass(frozen=True)
class Summary:
    """An incrementally maintained aggregate of the current encounters.

    Attributes:
        name: The summary table's name.
        labels: The grouping columns. The first is the bucketing key.
        measures: Per-encounter values to sum for each group, in addition to the `cases` count.
        figures: The output columns, as expressions over those sums.
    """

    name: str
    labels: tuple[str, ...]
    measures: Callable[[], dict[str, Column]]
    figures: Callable[[], dict[str, Column]]

    @property
    def _groups(self) -> PartedTable:
        return PartedTable.by_hash(self.name, self.labels[0])

    @property
    def _baseline(self) -> PartedTable:
        return PartedTable.by_record(f"{self.name}_baseline")

    @property
    def _corrections(self) -> PartedTable:
        return PartedTable.by_record(f"{self.name}_corrections")

    def _contributions(
        self, df: DataFrame, condition: Column, *extra_columns: str
    ) -> DataFrame:
        measure_columns = (
            zeroifnull(when(condition, value.cast("bigint"))).alias(name)
            for name, value in {"cases": lit(1), **self.measures()}.items()
        )
        return df.select(RECORD_KEY, *extra_columns, *self.labels, *measure_columns)

    def _write(self, store: TableStore, deltas: DataFrame) -> TableFiles:
        """Add materialized, signed deltas to the summary, rewriting only the affected buckets."""
        names = ("cases", *self.measures())
        buckets = self._groups.parts_of(deltas) if self.name in store else ()
        sums = (exact_sum(name).alias(name) for name in names)
        net_deltas = deltas.groupBy(*self.labels).agg(*sums)
        existing = self._groups.read(store, buckets, like=net_deltas).select(
            *self.labels, *names
        )
        totals = (
            net_deltas.unionByName(existing)
            .groupBy(*self.labels)
            .agg(*sum_columns(*names))
        )
        groups = totals.filter("cases > 0").withColumns(self.figures())
        return self._groups.write(store, groups, buckets)

    def start(self, store: TableStore, discharges: DataFrame) -> None:
        """Initialize the summary from the discharges, unless it already exists in the store."""
        if self.name not in store:
            contributions = self._contributions(
                build_labelled_encounters(discharges), lit(True)
            )
            baseline = self._baseline.write(store, contributions)
            store.commit([baseline, self._write(store, store.read_files(baseline))])

    def prepare(self, changes: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert batch or streaming changes into summary contributions."""
        parsed = with_labels(parse_changes(changes))
        return self._contributions(
            parsed, col("is_encounter"), *VERSION_COLUMNS, *extra_columns
        )

    def apply(
        self,
        store: TableStore,
        batch: DataFrame,
        notes: Mapping[str, Any],
        excerpt: DataFrame | None = None,
    ) -> None:
        """Update the groups affected by a prepared batch and drop any that become empty.

        If given, `excerpt` is read instead of the baseline. It must be a subset of the baseline
        that covers the batch's records.
        """
        parts = self._baseline.parts_of(batch)
        corrections = self._corrections.read(store, parts, like=batch)
        initial = as_initial_version(
            self._baseline.read(store, parts, like=batch, excerpt=excerpt)
        )
        accepted = materialize(
            get_superseding_changes(batch, initial.unionByName(corrections))
        )

        negated = {name: negate(name) for name in ("cases", *self.measures())}
        retractions = accepted.select("previous.*").withColumns(negated)
        deltas = accepted.unionByName(retractions, allowMissingColumns=True).filter(
            "cases <> 0"
        )
        latest = get_latest_versions(corrections.unionByName(accepted.drop("previous")))
        tables = run_concurrently(
            store.spark,
            lambda: self._write(store, deltas),
            lambda: self._corrections.write(store, latest, parts),
        )
        store.commit(replace=tables, notes=notes)

    def catch_up(self, store: TableStore, changes: DataFrame) -> None:
        """Apply a backlog of changes, committing one monthly batch at a time.

        The baseline is immutable, so multiple batches share one scan of it for the changed records.
        """
        pending = materialize_by_month(self.prepare(changes, "received_at"))
        batches = list(iter_monthly_batches(pending))
        baseline_subset = (
            self._baseline.excerpt(store, pending) if len(batches) > 1 else None
        )
        for batch in batches:
            self.apply(store, batch, notes={}, excerpt=baseline_subset)

    def read(self, store: TableStore) -> DataFrame:
        """Read the summary's grouping columns and output metrics."""
        return store.read(self.name).select(*self.labels, *self.figures())


SPEND_SUMMARY = Summary(
    name="spend_summary",
    labels=("facility_name", "discharge_year", "payer_category"),
    measures=lambda: {
        "cost_cents": col("cost_cents"),
        "days": col("length_of_stay"),
        "died": disposition_contains(OUTCOME_KEYWORDS.death),
    },
    figures=lambda: {
        "encounters": col("cases").cast("bigint"),
        "total_costs": cents_to_total_money("cost_cents"),
        "total_days": col("days").cast("bigint"),
        "deaths": col("died").cast("bigint"),
    },
)

SCORECARD = Summary(
    name="scorecard",
    labels=("facility_name",),
    measures=lambda: {
        "stays": isnotnull("length_of_stay"),
        "days": col("length_of_stay"),
        "deaths": disposition_contains(OUTCOME_KEYWORDS.death),
        "home": disposition_contains(OUTCOME_KEYWORDS.home),
        "transfers": disposition_contains(OUTCOME_KEYWORDS.nursing),
    },
    figures=lambda: {
        "total_cases": col("cases").cast("bigint"),
        "mortality_rate_pct": percent_of_cases("deaths", 2),
        "home_discharge_rate_pct": percent_of_cases("home", 2),
        "snf_transfer_pct": percent_of_cases("transfers", 1),
        "avg_los": mean_stay(),
    },
)
