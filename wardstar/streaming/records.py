"""Incrementally update current records and their summaries from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardstar.model.encounters import parse_changes
from wardstar.operators.versions import RECORD_KEY, VERSION_COLUMNS, get_latest_versions
from wardstar.plans.parts import PartedTable
from wardstar.plans.summaries import Summary
from wardstar.sources.scratch import cached
from wardstar.sources.store import TableStore
from wardstar.streaming.sink import Progress, commit_batches

CURRENT_RECORDS = PartedTable.by_record("current_records")

_VALUE_COLUMNS = ("facility_name", "discharge_year", "length_of_stay", "total_costs")


def start_record_upsert(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest state of each changed record. Voided records are kept as tombstones.

    Versions are tracked in the table rather than in Spark's state store, where they could never be
    evicted. The table has one row per record, and a batch rewrites only the affected key ranges.
    """
    updates_df = parse_changes(changes).selectExpr(
        RECORD_KEY,
        *VERSION_COLUMNS,
        "IF(is_void, 'void', IF(is_encounter, 'encounter', 'dropped')) AS status",
        *(f"IF(is_encounter, {name}, NULL) AS {name}" for name in _VALUE_COLUMNS),
    )

    def upsert_batch(batch_df: DataFrame, progress: Progress) -> None:
        with cached(batch_df):
            partitions = CURRENT_RECORDS.parts_of(batch_df)
            latest_df = get_latest_versions(
                batch_df.unionByName(CURRENT_RECORDS.read(store, partitions, batch_df))
            )
            store.commit(
                replace=[CURRENT_RECORDS.write(store, latest_df, partitions)],
                notes=progress,
            )

    return commit_batches(updates_df, store, "record_upsert", upsert_batch, every)


def current_records(store: TableStore) -> DataFrame:
    """Return one row per changed record, with status `encounter` (has values), `dropped` or `void`."""
    return store.read(CURRENT_RECORDS.name).selectExpr(
        RECORD_KEY,
        "change_id AS last_change_id",
        "changed_at",
        "status",
        *_VALUE_COLUMNS,
    )


def start_summary_refresh(
    summary: Summary,
    discharges: DataFrame,
    changes: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Initialise a summary from `discharges` on the first run, then apply changes incrementally."""
    summary.start(store, discharges)

    def refresh_summary(batch_df: DataFrame, progress: Progress) -> None:
        with cached(batch_df):
            summary.apply(store, batch_df, progress)

    return commit_batches(
        summary.prepare(changes), store, summary.name, refresh_summary, every
    )
