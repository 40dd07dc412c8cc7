"""Change feed monitors: daily intake, high-cost alerts and hospital reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lead,
    lit,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.numbers import cents_to_money
from wardstar.functions.utc import is_later_by, period_number, utc_date
from wardstar.model.encounters import parse_changes, parse_encounters, with_labels
from wardstar.operators.grouping import sum_columns
from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.quantiles import values_at_ranks
from wardstar.plans.parts import PartedTable
from wardstar.plans.upkeep import compact
from wardstar.sources.scratch import cached, materialize
from wardstar.sources.store import TableFiles, TableStore
from wardstar.streaming.sink import Progress, commit_batches

DAILY_INTAKE = "daily_intake"
COUNTED_CHANGES = "counted_changes"
COST_LIMITS = "cost_limits"
COST_ALERTS = "cost_alerts"
REPORTING_GAPS = PartedTable.by_hash("reporting_gaps", "permanent_facility_id")

_INTAKE_GROUP_KEYS = ("change_day", "region")
_INTAKE_COUNT_COLUMNS = ("changes", "adds", "voids", "unusable", "late_changes")

_FACILITY_KEY = REPORTING_GAPS.key
_FEED_END_KEY = "reporting_gaps.feed_end_micros"


def _write_deduplicated_changes(
    store: TableStore, name: str, batch_df: DataFrame
) -> TableFiles:
    """Write the batch's distinct changes whose `change_id` is not already in the table.

    A change can be redelivered at any time, so IDs must be retained indefinitely, which is cheaper
    in Parquet than in Spark's state store. Only stored IDs within the batch's ID range are read.
    """
    if name not in store:
        return store.write(name, batch_df.distinct())
    with cached(batch_df.distinct()) as distinct_df:
        min_id, max_id = distinct_df.agg(F.min("change_id"), F.max("change_id")).first()
        existing_df = store.read(name).filter(col("change_id").between(min_id, max_id))
        return store.write(
            name, distinct_df.join(existing_df, "change_id", "left_anti")
        )


def start_daily_intake(
    changes: DataFrame,
    store: TableStore,
    late_after_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `DAILY_INTAKE`: total, add, void, unusable and late counts by change day and region."""
    flagged_df = with_labels(parse_changes(changes)).select(
        "change_id",
        utc_date("changed_at").alias("change_day"),
        "region",
        expr("true AS changes"),
        expr("change_type = 'add' AS adds"),
        expr("is_void AS voids"),
        expr("NOT is_void AND NOT is_encounter AS unusable"),
        is_later_by("received_at", "changed_at", late_after_hours).alias(
            "late_changes"
        ),
    )

    def update_counts(batch_df: DataFrame, progress: Progress) -> None:
        new_change_files = _write_deduplicated_changes(store, COUNTED_CHANGES, batch_df)
        grouped = store.read_files(new_change_files).groupBy(*_INTAKE_GROUP_KEYS)
        delta_df = grouped.agg(
            *(count_if(name).alias(name) for name in _INTAKE_COUNT_COLUMNS)
        )
        combined_df = store.read_or_empty(DAILY_INTAKE, like=delta_df).unionByName(
            delta_df
        )
        intake_files = store.write(
            DAILY_INTAKE,
            combined_df.groupBy(*_INTAKE_GROUP_KEYS).agg(
                *sum_columns(*_INTAKE_COUNT_COLUMNS)
            ),
        )
        store.commit(replace=[intake_files], append=[new_change_files], notes=progress)
        compact(store, COUNTED_CHANGES, "change_id")

    return commit_batches(flagged_df, store, DAILY_INTAKE, update_counts, every)


def cost_limits(
    discharges: DataFrame, percentile: int = 99, min_cases: int = 100
) -> DataFrame:
    """Return the nearest-rank cost percentile per diagnosis group with at least `min_cases` cases."""
    costs_df = materialize(
        parse_encounters(discharges).select("apr_drg_code", "cost_cents")
    )
    rank_expr = f"IF(n >= {min_cases}, array(({percentile} * n + 99) div 100), NULL)"
    limits_df = values_at_ranks(costs_df, ["apr_drg_code"], "cost_cents", rank_expr)
    return limits_df.select("apr_drg_code", cents_to_money("value").alias("cost_limit"))


def start_cost_alerts(
    discharges: DataFrame,
    changes: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming encounters that exceed their diagnosis group's cost limit to `COST_ALERTS`.

    Limits are computed once from `discharges` on the first run, unless the store already has them.
    """
    if COST_LIMITS not in store:
        store.save(COST_LIMITS, cost_limits(discharges))
    limit_lookup = SkewAwareLookup(store.read(COST_LIMITS), ["apr_drg_code"])
    incoming_df = parse_encounters(changes.filter("change_type <> 'void'")).select(
        "change_id", "record_id", "facility_name", "apr_drg_code", "total_costs"
    )

    def append_alerts(batch_df: DataFrame, progress: Progress) -> None:
        alerts_df = limit_lookup.attach(batch_df, "inner").filter(
            "total_costs > cost_limit"
        )
        store.commit(
            append=[_write_deduplicated_changes(store, COST_ALERTS, alerts_df)],
            notes=progress,
        )
        compact(store, COST_ALERTS, "change_id")

    return commit_batches(incoming_df, store, COST_ALERTS, append_alerts, every)


def _sessionize_spans(spans_df: DataFrame, gap_hours: int) -> DataFrame:
    """Merge spans at most `gap_hours` apart into sessions. `silent_until` is the next session's start."""
    window = Window.partitionBy(_FACILITY_KEY).orderBy("active_from")
    previous_end = F.max("silent_from").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = is_later_by("active_from", "active_before", gap_hours)
    return (
        spans_df.withColumn("active_before", previous_end)
        .withColumn("spell", count_if(is_new_session).over(window))
        .groupBy(_FACILITY_KEY, "spell")
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("silent_from").alias("silent_from"),
        )
        .withColumn("silent_until", lead("active_from").over(window))
        .drop("spell")
    )


def start_reporting_gaps(
    changes: DataFrame,
    store: TableStore,
    gap_hours: int = 168,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `REPORTING_GAPS`: each facility's gaps longer than `gap_hours` and last change time.

    Each batch is aggregated to the first and last change per facility and `gap_hours` tumbling
    window, which is too short to contain a gap. These spans are merged with the stored sessions in
    the affected buckets only, so a late or duplicate change just extends a session or merges two.
    """

    def update_gaps(batch_df: DataFrame, progress: Progress) -> None:
        grouped = batch_df.groupBy(
            _FACILITY_KEY, period_number("changed_at", gap_hours)
        )
        bounds = F.min("changed_at").alias("active_from"), F.max("changed_at").alias(
            "silent_from"
        )
        spans_df = materialize(
            grouped.agg(*bounds).select(_FACILITY_KEY, "active_from", "silent_from")
        )
        (batch_end,) = spans_df.selectExpr("max(unix_micros(silent_from))").first()
        feed_end = max(
            {store.notes.get(_FEED_END_KEY), batch_end} - {None}, default=None
        )

        spans_df = spans_df.filter(f"{_FACILITY_KEY} <> ''")
        partitions = REPORTING_GAPS.parts_of(spans_df)
        existing_df = REPORTING_GAPS.read(store, partitions, like=spans_df).drop(
            "silent_until"
        )
        gap_files = REPORTING_GAPS.write(
            store,
            _sessionize_spans(spans_df.unionByName(existing_df), gap_hours),
            partitions,
        )
        store.commit(replace=[gap_files], notes={**progress, _FEED_END_KEY: feed_end})

    change_times_df = changes.select(_FACILITY_KEY, "changed_at")
    return commit_batches(
        change_times_df, store, REPORTING_GAPS.name, update_gaps, every
    )


def reporting_gaps(store: TableStore, gap_hours: int = 168) -> DataFrame:
    """Return the stored gaps. `silent_until` is null for gaps still open at the latest event time."""
    feed_end = timestamp_micros(lit(store.notes.get(_FEED_END_KEY)).cast("bigint"))
    return (
        store.read(REPORTING_GAPS.name)
        .withColumn("known_until", coalesce("silent_until", feed_end))
        .filter(is_later_by("known_until", "silent_from", gap_hours))
        .select(_FACILITY_KEY, "silent_from", "silent_until")
    )
