"""A resumable build that commits each stage separately.

Unlike `publish_star`, this makes each table visible to readers as soon as it is finished. Use it
for an initial load that takes too long to rerun from scratch, in a directory with no readers yet.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardstar.model.dimensions import DIMENSIONS, Dimension
from wardstar.model.encounters import (
    clean_amounts,
    clean_integers,
    encounters_from_cleaned,
)
from wardstar.model.loading import (
    NEXT_ENCOUNTER_ID,
    fact_rows,
    id_lookup,
    get_next_free_id,
    write_dimension,
    write_fact,
)
from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.together import map_concurrently, union_all
from wardstar.plans.publish import LoadRefused
from wardstar.schemas import FACT, STAGING
from wardstar.sources.extracts import STAGING_OPTIONS
from wardstar.sources.store import TableFiles, TableStore

CLEANED = "cleaned"

STAGES = (STAGING, CLEANED, *(dimension.name for dimension in DIMENSIONS), FACT)


def _run_metadata_key(stage: str) -> str:
    return f"{stage}.committed_in_run"


def resume_build(store: TableStore, discharges: DataFrame) -> None:
    """Run the stages that have not been committed yet. This is a no-op for a completed build.

    Raises `LoadRefused` if the store contains tables from a non-resumable build.
    """
    if any(
        name in store and _run_metadata_key(name) not in store.notes for name in STAGES
    ):
        raise LoadRefused(
            f"{store.root} holds a published star, so there is no build to resume."
        )
    if FACT in store:
        return
    run_number = 1 + max(
        store.notes.get(_run_metadata_key(stage), 0) for stage in STAGES
    )

    def run_stage(name: str, write: Callable[[], TableFiles]) -> TableFiles:
        if name not in store:
            store.commit([write()], notes={_run_metadata_key(name): run_number})
        return store.tables[name]

    staging_files = run_stage(
        STAGING, lambda: store.write(STAGING, discharges, **STAGING_OPTIONS)
    )
    staging = store.read_files(staging_files)
    typed = clean_integers(
        clean_amounts(staging, "unreadable_amount"), "unreadable_integer"
    )
    cleaned = store.read_files(run_stage(CLEANED, lambda: store.write(CLEANED, typed)))

    def build_id_lookup(dimension: Dimension) -> SkewAwareLookup:
        files = run_stage(
            dimension.name, lambda: write_dimension(dimension, cleaned, store)
        )
        return id_lookup(dimension, files, store)

    lookups = map_concurrently(store.spark, build_id_lookup, DIMENSIONS)
    fact = write_fact(fact_rows(encounters_from_cleaned(cleaned), lookups), store)
    next_id = get_next_free_id(store.read_files(fact), first_id=1)
    store.commit(
        [fact], notes={_run_metadata_key(FACT): run_number, NEXT_ENCOUNTER_ID: next_id}
    )


def get_build_progress(store: TableStore) -> DataFrame:
    """Return each committed stage with its row count and the run that committed it."""
    return union_all(
        store.read(stage).selectExpr(
            f"'{stage}' AS stage",
            "count(*) AS total_rows",
            f"{store.notes[_run_metadata_key(stage)]} AS committed_in_run",
        )
        for stage in STAGES
        if stage in store
    )
