"""Apply the change feed, through which facilities add, correct and void records."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct

from wardstar.functions.utc import utc_month
from wardstar.model.dimensions import DIMENSIONS, Dimension
from wardstar.model.encounters import parse_changes
from wardstar.model.loading import (
    NEXT_ENCOUNTER_ID,
    copy_fact,
    get_first_new_id,
    get_next_free_id,
    with_ids,
    write_dimension,
    write_dimensions,
    write_fact,
)
from wardstar.operators.joins import broadcast_if_small
from wardstar.operators.key_filter import BloomFilter
from wardstar.operators.together import run_concurrently, map_concurrently, union_all
from wardstar.operators.versions import (
    RECORD_KEY,
    VERSION_COLUMNS,
    get_latest_versions,
    get_superseding_changes,
)
from wardstar.plans.parts import PartedTable
from wardstar.schemas import FACT, FACT_COLUMNS, MERGED_FACT_SCHEMA
from wardstar.session import without_file_packing
from wardstar.sources.scratch import materialize
from wardstar.sources.store import TableStore

# Latest version of every record ever changed, including those deleted from the fact table.
RECORD_VERSIONS = PartedTable.by_record("record_versions")

_IS_NOT_VOID = "change_type <> 'void'"


def materialize_by_month(changes: DataFrame) -> DataFrame:
    """Replace `received_at` with its UTC `month` and materialize the changes partitioned by it."""
    monthly_df = changes.withColumn("month", utc_month("received_at")).drop(
        "received_at"
    )
    return TableStore.at(changes.sparkSession).save("changes", monthly_df, ["month"])


def iter_monthly_batches(monthly_df: DataFrame) -> Iterator[DataFrame]:
    """Yield `materialize_by_month` output by month, oldest first. Each batch scans one partition."""
    for month in sorted(
        row.month for row in monthly_df.select("month").distinct().collect()
    ):
        yield monthly_df.filter(col("month") == month).drop("month")


def upsert_dimensions(store: TableStore, staging: DataFrame) -> None:
    """Upsert members from the staged rows into the dimension tables, creating them if needed.

    No rows are deleted and surrogate keys are stable. A stored description is overwritten by one
    that sorts higher.
    """
    upsert_dimension = partial(
        write_dimension, staging=staging, store=store, upsert=True
    )
    store.commit(map_concurrently(store.spark, upsert_dimension, DIMENSIONS))


def _diff_dimension(
    dimension: Dimension, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    member_key = struct(*dimension.identity).alias("member")
    row_struct = struct(*dimension.columns)
    return (
        after_df.select(member_key, row_struct.alias("new"))
        .join(before_df.select(member_key, row_struct.alias("old")), "member", "left")
        .selectExpr(
            f"'{dimension.name}' AS table_name",
            f"new.{dimension.key_column} AS business_key",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged'"
            " ELSE 'updated' END AS status",
            f"old.{dimension.id_column} AS id_before",
            f"new.{dimension.id_column} AS id_after",
        )
    )


def upsert_changed_members(store: TableStore, changes: DataFrame) -> DataFrame:
    """Upsert the dimensions from non-void changes and return each dimension row's status."""
    snapshots = {dim: store.read(dim.name, dim.schema) for dim in DIMENSIONS}
    upsert_dimensions(store, changes.filter(_IS_NOT_VOID))
    return union_all(
        _diff_dimension(dim, before_df, store.read(dim.name, dim.schema))
        for dim, before_df in snapshots.items()
    )


def _get_record_locations(fact: DataFrame) -> DataFrame:
    """Return the record id, encounter id and file path of each stored fact row."""
    return fact.select(RECORD_KEY, "encounter_id", "_metadata.file_path")


def _merge_batch(
    store: TableStore,
    per_file_store: TableStore,
    batch: DataFrame,
    pending_filter: BloomFilter,
    locations: DataFrame,
) -> DataFrame:
    """Rewrite the fact files containing records that the batch supersedes, and insert new records.

    `pending_filter` contains the record ids of this and all later batches. Rows it excludes will
    not change, so they are copied via `per_file_store` into separate files that no later batch
    rewrites. `locations` holds `_get_record_locations` output for at least the pending records.
    Returns the updated locations for the next batch.
    """
    partitions = RECORD_VERSIONS.parts_of(batch)
    current_versions = RECORD_VERSIONS.read(store, partitions, like=batch).select(
        RECORD_KEY, *VERSION_COLUMNS
    )
    accepted_df = materialize(
        get_superseding_changes(batch, current_versions).drop("previous")
    )
    if accepted_df.filter(isnotnull(RECORD_KEY)).isEmpty():
        return locations
    changed_keys = broadcast_if_small(accepted_df.select(RECORD_KEY))
    locations = materialize(pending_filter.passing(locations))
    matched_df = locations.join(changed_keys, RECORD_KEY, "left_semi")
    paths = [
        row.file_path for row in matched_df.select("file_path").distinct().collect()
    ]
    touched_files, untouched_files = store.split(FACT, paths)

    # Rows loaded from CSV have a null record id. The filter excludes them, avoiding join skew.
    passthrough_df = pending_filter.ruled_out(
        per_file_store.read_files(touched_files, MERGED_FACT_SCHEMA)
    )
    candidate_df = pending_filter.passing(
        store.read_files(touched_files, MERGED_FACT_SCHEMA)
    )
    unchanged_df = candidate_df.join(changed_keys, RECORD_KEY, "left_anti")
    old_ids = matched_df.selectExpr(RECORD_KEY, "encounter_id AS old_id")
    upserts = (
        accepted_df.filter("is_encounter")
        .join(old_ids, RECORD_KEY, "left")
        .withColumn("encounter_id", coalesce("old_id", "encounter_id"))
        .selectExpr(*FACT_COLUMNS, "change_id AS last_change_id")
    )
    versions = get_latest_versions(
        current_versions.unionByName(accepted_df.select(RECORD_KEY, *VERSION_COLUMNS))
    )
    copied_files, rewritten_files, version_files = run_concurrently(
        store.spark,
        lambda: copy_fact(passthrough_df, store),
        lambda: write_fact(unchanged_df.unionByName(upserts), store),
        lambda: RECORD_VERSIONS.write(store, versions, partitions),
    )
    store.commit(
        replace=[untouched_files, version_files], append=[copied_files, rewritten_files]
    )
    unchanged_locations = locations.filter(~col("file_path").isin(paths))
    return unchanged_locations.unionByName(
        _get_record_locations(store.read_files(rewritten_files, MERGED_FACT_SCHEMA))
    )


def merge_changes(store: TableStore, changes: DataFrame) -> None:
    """Merge inserts, updates and deletes into the fact table, committing once per monthly batch.

    Only files containing a changed record are rewritten. Scanning for those files and copying their
    unaffected rows happens once for the whole feed, not once per batch. A corrected record keeps
    its `encounter_id`. A deleted record's version is kept as a tombstone, so that a late-arriving
    older change can neither overwrite a newer one nor reinsert the record.
    """
    first_id = get_first_new_id(store)
    dimensions = write_dimensions(changes.filter(_IS_NOT_VOID), store, upsert=True)
    resolved_df = with_ids(
        parse_changes(changes), (dim.ids for dim in dimensions), first_id
    )
    pending_df = materialize_by_month(
        resolved_df.selectExpr(
            *FACT_COLUMNS, *VERSION_COLUMNS, "is_encounter", "received_at"
        )
    )
    store.commit(
        replace=[dim.files for dim in dimensions],
        notes={NEXT_ENCOUNTER_ID: get_next_free_id(pending_df, first_id)},
    )
    per_file_store = TableStore(without_file_packing(store.spark), store.root)
    batches = list(iter_monthly_batches(pending_df))
    batch_sizes = [
        size for _, size in sorted(pending_df.groupBy("month").count().collect())
    ]
    in_key_range = col(RECORD_KEY).between(
        *pending_df.agg(F.min(RECORD_KEY), F.max(RECORD_KEY)).first()
    )
    locations = _get_record_locations(store.read(FACT, MERGED_FACT_SCHEMA)).filter(
        in_key_range
    )
    for i, batch in enumerate(batches):
        pending_filter = BloomFilter(
            union_all(batches[i:]), RECORD_KEY, sum(batch_sizes[i:])
        )
        locations = _merge_batch(
            store, per_file_store, batch, pending_filter, locations
        )
