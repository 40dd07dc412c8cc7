"""Write dimension and fact tables to a store. The calling jobs decide when to commit."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from wardstar.model.dimensions import (
    DIMENSIONS,
    Dimension,
    reduce_to_distinct_variants,
    with_derived_sources,
)
from wardstar.model.encounters import parse_encounters
from wardstar.model.layout import (
    PARTITION_COLUMNS,
    WRITE_OPTIONS,
    cluster_fact,
    sort_fact,
)
from wardstar.model.star import Star
from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.together import map_concurrently
from wardstar.schemas import FACT, FACT_COLUMNS, FACT_SCHEMA
from wardstar.sources.store import MissingTable, TableFiles, TableStore

# Store metadata key for the next encounter id, one above the highest assigned so far.
NEXT_ENCOUNTER_ID = "next_encounter_id"


@dataclass(frozen=True)
class WrittenDimension:
    """A dimension's uncommitted files and the lookup from staging rows to its surrogate ids."""

    dimension: Dimension
    files: TableFiles
    table: DataFrame
    ids: SkewAwareLookup


@dataclass(frozen=True)
class WrittenStar:
    """Uncommitted files for the five dimensions and new fact rows, with their DataFrames."""

    dimension_files: Sequence[TableFiles]
    fact_files: TableFiles
    star: Star
    next_encounter_id: int


def write_dimension(
    dimension: Dimension,
    staging: DataFrame,
    store: TableStore,
    upsert: bool = False,
    reduced: bool = False,
) -> TableFiles:
    """Build and write a dimension from staging, merging with any existing table if `upsert`.

    Only the dimension's source columns are scanned. See `Dimension.build` for `reduced`.
    """
    should_merge = upsert and dimension.name in store
    existing = store.read(dimension.name, dimension.schema) if should_merge else None
    files = store.write(dimension.name, dimension.build(staging, existing, reduced))
    return replace(files, schema=dimension.schema)


def id_lookup(
    dimension: Dimension, files: TableFiles, store: TableStore
) -> SkewAwareLookup:
    """Return the surrogate id lookup for the staging rows these dimension files were built from."""
    return dimension.id_lookup(store.read_files(files, dimension.spellings_schema))


def write_dimensions(
    staging: DataFrame, store: TableStore, upsert: bool = False
) -> list[WrittenDimension]:
    """Write all five dimensions and build their surrogate id lookups.

    Dimensions without description columns share one scan of staging. Variants with long
    descriptions use the most memory, so they are aggregated in separate tasks.
    """
    shared_scan_dims = [dim for dim in DIMENSIONS if not dim.wordings]
    variants = reduce_to_distinct_variants(staging, shared_scan_dims)

    def write(dimension: Dimension) -> WrittenDimension:
        uses_shared_scan = dimension in shared_scan_dims
        source_df = variants if uses_shared_scan else staging
        files = write_dimension(
            dimension, source_df, store, upsert, reduced=uses_shared_scan
        )
        lookup = id_lookup(dimension, files, store)
        return WrittenDimension(dimension, files, store.read_files(files), lookup)

    return map_concurrently(store.spark, write, DIMENSIONS)


def with_ids(
    rows: DataFrame, lookups: Iterable[SkewAwareLookup], first_id: int = 1
) -> DataFrame:
    """Add dimension ids and a unique `encounter_id`, starting at `first_id`, to scanned rows.

    Encounter ids come from each row's scan position before any shuffle, so they are stable across
    task retries. The lookups are left joins: an unmatched row is kept and shows up in the audit
    with a null id.
    """
    rows = with_derived_sources(rows).withColumn(
        "encounter_id", monotonically_increasing_id() + first_id
    )
    for lookup in lookups:
        rows = lookup.attach(rows)
    return rows


def fact_rows(
    encounters: DataFrame, lookups: Iterable[SkewAwareLookup], first_id: int = 1
) -> DataFrame:
    """Build fact rows from typed encounters, including `record_id` only if the input has it."""
    keyed_df = with_ids(encounters, lookups, first_id)
    available_columns = set(keyed_df.columns)
    return keyed_df.selectExpr(
        *(name for name in FACT_COLUMNS if name in available_columns)
    )


def get_first_new_id(store: TableStore) -> int:
    """Return the starting id for encounters appended to the stored star schema."""
    if FACT not in store:
        raise MissingTable(f"There is no star under {store.root} to add to.")
    return store.notes[NEXT_ENCOUNTER_ID]


def get_next_free_id(rows: DataFrame, first_id: int) -> int:
    """Return the highest `encounter_id` in the stored rows plus one, or `first_id` if empty."""
    return rows.selectExpr(f"coalesce(max(encounter_id) + 1, {first_id})").first()[0]


def write_fact(fact: DataFrame, store: TableStore) -> TableFiles:
    """Write fact rows, partitioned and clustered for selective reads."""
    return store.write(FACT, cluster_fact(fact), PARTITION_COLUMNS, **WRITE_OPTIONS)


def copy_fact(fact: DataFrame, store: TableStore) -> TableFiles:
    """Rewrite stored fact rows without a shuffle. Rows read file by file keep their layout."""
    return store.write(FACT, sort_fact(fact), PARTITION_COLUMNS, **WRITE_OPTIONS)


def write_star(
    staging: DataFrame, store: TableStore, extend: bool = False
) -> WrittenStar:
    """Write the star schema from staging, as an incremental load if `extend` is set."""
    first_id = get_first_new_id(store) if extend else 1
    written_dims = write_dimensions(staging, store, upsert=extend)
    new_rows = fact_rows(
        parse_encounters(staging), (dim.ids for dim in written_dims), first_id
    )
    fact_files = write_fact(new_rows, store)
    fact = store.read_files(fact_files, FACT_SCHEMA)
    return WrittenStar(
        dimension_files=[dim.files for dim in written_dims],
        fact_files=fact_files,
        star=Star({dim.dimension: dim.table for dim in written_dims}, fact),
        next_encounter_id=get_next_free_id(fact, first_id),
    )


def build_transient_star(staging: DataFrame) -> Star:
    """Build a single-use star schema with dimensions in scratch storage and a lazy fact table."""
    written_dims = write_dimensions(staging, TableStore.at(staging.sparkSession))
    fact = fact_rows(parse_encounters(staging), (dim.ids for dim in written_dims))
    return Star({dim.dimension: dim.table for dim in written_dims}, fact)


def build_transient_fact(
    staging: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Build only the fact table of `build_transient_star`, with ids for the given dimensions."""
    store = TableStore.at(staging.sparkSession)

    def build_lookup(dimension: Dimension) -> SkewAwareLookup:
        files = write_dimension(dimension.without_wordings(), staging, store)
        return id_lookup(dimension, files, store)

    return fact_rows(
        parse_encounters(staging),
        map_concurrently(store.spark, build_lookup, dimensions),
    )
