"""Record version resolution. The latest version has the greatest `changed_at`, then `change_id`.

To avoid skew, no operator shuffles all of a record's changes to one task: a record can have a very
large number of changes, and a change can be redelivered a very large number of times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lag, spark_partition_id, struct

from wardstar.operators.joins import fits_broadcast
from wardstar.sources.scratch import materialize

RECORD_KEY = "record_id"
VERSION_COLUMNS = ("changed_at", "change_id")


def version_struct(df: DataFrame) -> Column:
    """Pack all columns except the record id into a struct that sorts by version."""
    return struct(
        *VERSION_COLUMNS,
        *(name for name in df.columns if name not in (RECORD_KEY, *VERSION_COLUMNS)),
    )


def as_initial_version(records: DataFrame) -> DataFrame:
    """Add null version columns, so that any change supersedes these records."""
    return records.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP) AS changed_at",
        "CAST(NULL AS BIGINT) AS change_id",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record."""
    latest_df = versions.groupBy(RECORD_KEY).agg(
        F.max(version_struct(versions)).alias("latest")
    )
    return latest_df.select(RECORD_KEY, "latest.*")


def range_partition_versions(changes: DataFrame) -> DataFrame:
    """Deduplicate and range-partition the versions, adding the partition id as `run`.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned_df = (
        changes.select(RECORD_KEY, *VERSION_COLUMNS)
        .distinct()
        .repartitionByRange(RECORD_KEY, *VERSION_COLUMNS)
    )
    return materialize(partitioned_df.withColumn("run", spark_partition_id()))


def link_previous_versions(changes: DataFrame) -> DataFrame:
    """Return each distinct change with its `previous_change_id`, null for a record's first change.

    Changes are sorted within range partitions, and a record's first change in a partition links to
    its last in the preceding one. Even changes with the same timestamp thus spread over many tasks.
    """
    versions = range_partition_versions(changes)
    record_window = Window.partitionBy(RECORD_KEY).orderBy("run")
    boundary_links = (
        versions.groupBy(RECORD_KEY, "run")
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("last"))
        .select(
            RECORD_KEY,
            "run",
            lag("last.change_id").over(record_window).alias("carried"),
        )
    )
    partition_window = Window.partitionBy(RECORD_KEY, "run").orderBy(*VERSION_COLUMNS)
    previous_id = coalesce(lag("change_id").over(partition_window), "carried").alias(
        "previous_change_id"
    )
    return versions.join(boundary_links, [RECORD_KEY, "run"]).select(
        RECORD_KEY, "change_id", previous_id
    )


def filter_affected_rows(changes: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return target rows whose record has a change, broadcasting small batches to avoid a shuffle."""
    changed_keys = changes.select(RECORD_KEY)
    changed_keys = (
        broadcast(changed_keys)
        if fits_broadcast(changed_keys)
        else changed_keys.distinct()
    )
    return target_df.join(changed_keys, RECORD_KEY, "left_semi")


def get_superseding_changes(changes: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each record's latest change if it is newer than all its versions in `target_df`.

    The `previous` column holds the superseded target row, or null. Replayed and stale changes are
    dropped, so applying batches is idempotent and order-independent.
    """
    affected_df = filter_affected_rows(changes, target_df)
    combined_df = changes.select(
        RECORD_KEY, version_struct(changes).alias("latest")
    ).unionByName(
        affected_df.select(RECORD_KEY, version_struct(target_df).alias("previous")),
        allowMissingColumns=True,
    )
    is_newer = "(latest.changed_at, latest.change_id) > (previous.changed_at, previous.change_id)"
    return (
        combined_df.groupBy(RECORD_KEY)
        .agg(F.max("latest").alias("latest"), F.max("previous").alias("previous"))
        .filter(f"previous.change_id IS NULL OR {is_newer}")
        .select(RECORD_KEY, "latest.*", "previous")
    )
