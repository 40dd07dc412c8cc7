"""Field-level correction counts by facility, which indicate how reliable new records are."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, arrays_zip, col, expr, get, inline, lag, lit

from wardstar.operators.joins import broadcast_if_small
from wardstar.operators.key_filter import BloomFilter
from wardstar.operators.versions import (
    RECORD_KEY,
    VERSION_COLUMNS,
    link_previous_versions,
)
from wardstar.schemas import TEXT_COLUMNS
from wardstar.sources.scratch import materialize

# Records with more change events than this are treated as skewed keys and spread across tasks.
LONG_HISTORY_THRESHOLD = 1000


def _get_short_history_revisions(originals: DataFrame, upserts: DataFrame) -> DataFrame:
    """Pair consecutive versions using one window shuffle. Duplicate events sort adjacently."""
    version_window = Window.partitionBy(RECORD_KEY).orderBy(*VERSION_COLUMNS)
    with_previous = upserts.withColumn("earlier", lag("after").over(version_window))
    is_first = expr(f"{RECORD_KEY} = landed_id AND earlier IS NULL")
    return (
        with_previous.join(
            originals.withColumnRenamed(RECORD_KEY, "landed_id"), is_first, "left"
        )
        .selectExpr("coalesce(earlier, before) AS before", "after")
        .filter("before IS NOT NULL")
    )


def _get_long_history_revisions(originals: DataFrame, upserts: DataFrame) -> DataFrame:
    """Link consecutive versions by change id, then join their values to the links."""
    links = materialize(link_previous_versions(upserts))
    versions = materialize(upserts.select("change_id", "after").distinct())

    first_changes = links.filter("previous_change_id IS NULL").select(
        RECORD_KEY, "change_id"
    )
    from_originals = originals.join(broadcast_if_small(first_changes), RECORD_KEY)
    from_changes = links.join(
        versions.toDF("previous_change_id", "before"), "previous_change_id"
    )
    return (
        from_originals.select("change_id", "before")
        .unionByName(from_changes.select("change_id", "before"))
        .join(versions, "change_id")
        .drop("change_id")
    )


def _get_revisions(discharges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the 33 values `before` and `after` each change that has a previous version.

    A Bloom filter drops nearly all unchanged landed records before any shuffle.
    """
    values = array(*TEXT_COLUMNS)
    upserts = changes.filter(f"change_type <> 'void' AND {RECORD_KEY} IS NOT NULL")
    upserts = upserts.select(RECORD_KEY, *VERSION_COLUMNS, values.alias("after"))
    event_counts = materialize(upserts.groupBy(RECORD_KEY).count())
    candidates = BloomFilter(event_counts, RECORD_KEY).passing(discharges)
    originals = candidates.select(RECORD_KEY, values.alias("before"))

    hot_keys = event_counts.filter(col("count") > LONG_HISTORY_THRESHOLD).select(
        RECORD_KEY
    )
    if hot_keys.isEmpty():
        return _get_short_history_revisions(originals, upserts)
    hot_keys = broadcast_if_small(hot_keys)
    regular, skewed = (
        upserts.join(hot_keys, RECORD_KEY, how) for how in ("left_anti", "left_semi")
    )
    return _get_short_history_revisions(originals, regular).unionByName(
        _get_long_history_revisions(originals, skewed)
    )


def corrected_fields(discharges: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the changes that modified, filled or cleared each column, per facility id.

    Each change is compared with its record's previous version, ignoring voids, and is attributed
    to the facility id on the change itself. Duplicate events are counted once.
    """
    facility = "permanent_facility_id"
    fields = arrays_zip(lit(list(TEXT_COLUMNS)).alias("column_name"), "before", "after")
    return (
        _get_revisions(discharges, changes)
        .select(
            get("after", TEXT_COLUMNS.index(facility)).alias(facility), inline(fields)
        )
        .filter("before IS DISTINCT FROM after")
        .groupBy(facility, "column_name")
        .agg(
            expr("count(*) AS corrections"),
            expr("count_if(before IS NULL) AS filled"),
            expr("count_if(after IS NULL) AS cleared"),
        )
    )
