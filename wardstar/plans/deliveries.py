"""Load delivered extracts as strict full reloads or as incremental appends to the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from wardstar.model.loading import NEXT_ENCOUNTER_ID, get_first_new_id, write_star
from wardstar.operators.joins import SkewAwareLookup
from wardstar.plans.publish import publish_star
from wardstar.quality.acceptance import COUNTS, FAULTS, count_faults
from wardstar.schemas import STAGING
from wardstar.sources.extracts import STAGING_OPTIONS, data_lines, stage_lines
from wardstar.sources.scratch import materialize
from wardstar.sources.store import TableStore

LOADED_EXTRACTS = "loaded_extracts"


def _filter_extract_lines(extracts: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Return the data lines of the given extracts, allowing for skew on `extract_id`."""
    extract_lookup = SkewAwareLookup(extracts.select("extract_id"), ["extract_id"])
    return extract_lookup.attach(data_lines(extract_lines), "inner")


def reload_strictly(
    store: TableStore, extract_files: DataFrame, extract_lines: DataFrame
) -> DataFrame:
    """Validate each listed extract as a full reload and publish the latest valid one.

    All extracts are validated in one pass and only the published one is built. If none is accepted,
    the store is unchanged. Returns each extract's fault counts and acceptance status.
    """
    scratch_store = TableStore.at(store.spark)
    lines = _filter_extract_lines(extract_files, extract_lines)
    staging, malformed = map(
        scratch_store.read_files,
        stage_lines(lines, scratch_store, keep=("extract_id",)),
    )
    validation_df = materialize(
        extract_files.join(
            count_faults(staging, malformed, ["extract_id"]), "extract_id", "left"
        )
        .fillna(0, COUNTS)
        .withColumn("accepted", expr(" + ".join(FAULTS)) == 0)
    )

    latest_first = (desc("received_at"), desc("extract_id"))
    latest_valid = validation_df.filter("accepted").orderBy(*latest_first).first()
    is_live = (
        lit(False)
        if latest_valid is None
        else col("extract_id") == latest_valid.extract_id
    )
    if latest_valid is not None:
        staging_files = store.write(
            STAGING, staging.filter(is_live).drop("extract_id"), **STAGING_OPTIONS
        )
        publish_star(store, store.read_files(staging_files), [staging_files])

    return validation_df.select(
        "extract_id",
        expr("staged_rows + malformed_lines AS data_lines"),
        *FAULTS,
        "accepted",
        expr("IF(accepted, encounters, NULL) AS fact_rows"),
        is_live.alias("is_live"),
    )


def append_extracts(
    store: TableStore, extract_files: DataFrame, extract_lines: DataFrame
) -> range:
    """Append the listed extracts to the star schema, skipping those already loaded.

    Staged rows, malformed lines, new dimension rows, fact rows and the log of loaded extracts are
    committed atomically, so an interrupted run neither loses nor duplicates an extract. Existing
    fact files are not rewritten. Returns the range containing the new encounter ids.
    """
    first_id = get_first_new_id(store)
    loaded_ids = store.read_or_empty(LOADED_EXTRACTS, like=extract_files).select(
        "extract_id"
    )
    # Snapshot the list first, so that an extract arriving mid-run is not wrongly marked as loaded.
    pending_files = store.write(
        LOADED_EXTRACTS, extract_files.join(loaded_ids, "extract_id", "left_anti")
    )
    pending_df = store.read_files(pending_files)
    min_extract_id, max_extract_id = pending_df.agg(
        F.min("extract_id"), F.max("extract_id")
    ).first()
    if min_extract_id is None:
        return range(first_id, first_id)

    recent_lines = extract_lines.filter(
        col("extract_id").between(min_extract_id, max_extract_id)
    )
    staging_files, malformed_files = stage_lines(
        _filter_extract_lines(pending_df, recent_lines), store
    )
    result = write_star(store.read_files(staging_files), store, extend=True)
    store.commit(
        replace=result.dimension_files,
        append=[pending_files, staging_files, malformed_files, result.fact_files],
        notes={NEXT_ENCOUNTER_ID: result.next_encounter_id},
    )
    return range(first_id, result.next_encounter_id)
