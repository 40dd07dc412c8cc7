"""Streaming ingestion of CSV lines from incoming extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wardstar.functions.exact import exact_money_sum
from wardstar.model.dimensions import DIMENSIONS, with_derived_sources
from wardstar.model.encounters import parse_encounters
from wardstar.plans.upkeep import compact
from wardstar.schemas import FACT_MEASURES, MALFORMED_LINES, STAGING
from wardstar.sources.extracts import data_lines, stage_lines
from wardstar.sources.store import TableStore
from wardstar.streaming.sink import Progress, commit_batches

ENCOUNTERS = "encounters"

# Keep the raw values on each encounter so that dimension IDs can be looked up later.
_ENCOUNTER_COLUMNS = (
    "extract_id",
    *(source for dimension in DIMENSIONS for source in dimension.sources),
    *FACT_MEASURES,
)


def start_extract_load(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each batch's staged rows, cleaned encounters and malformed lines in one commit."""

    def load_batch(batch_df: DataFrame, progress: Progress) -> None:
        staged_files, malformed_files = stage_lines(
            batch_df, store, keep=("extract_id",)
        )
        cleaned_df = with_derived_sources(
            parse_encounters(store.read_files(staged_files))
        )
        encounter_files = store.write(
            ENCOUNTERS, cleaned_df.selectExpr(*_ENCOUNTER_COLUMNS)
        )
        store.commit(
            append=[staged_files, malformed_files, encounter_files], notes=progress
        )
        for name in (STAGING, MALFORMED_LINES, ENCOUNTERS):
            compact(store, name)

    return commit_batches(data_lines(lines), store, "extract_load", load_batch, every)


def loaded_extracts(store: TableStore, extract_files: DataFrame) -> DataFrame:
    """Return loaded row counts and total costs per extract, with the file name where available."""

    def read_tagged_rows(table: str) -> DataFrame:
        cost_expr = "total_costs" if table == ENCOUNTERS else "NULL AS total_costs"
        return store.read(table).selectExpr(
            "extract_id", f"'{table}' AS kind", cost_expr
        )

    tagged_df = (
        read_tagged_rows(STAGING)
        .unionByName(read_tagged_rows(MALFORMED_LINES))
        .unionByName(read_tagged_rows(ENCOUNTERS))
    )
    totals_df = tagged_df.groupBy("extract_id").agg(
        expr(f"count_if(kind = '{STAGING}') AS staged_rows"),
        expr(f"count_if(kind = '{MALFORMED_LINES}') AS malformed_lines"),
        expr(f"count_if(kind = '{ENCOUNTERS}') AS encounters"),
        exact_money_sum("total_costs").alias("total_costs"),
    )
    return extract_files.select("extract_id", "file_name").join(
        totals_df, "extract_id", "right"
    )
