"""Entry points that run each streaming job over all available input in a data directory.

Tables and checkpoints are stored under `output`, which defaults to shared scratch storage. A later
call with the same `output` resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wardstar.plans.summaries import SCORECARD
from wardstar.sources.store import TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES, EXTRACT_FILES, EXTRACT_LINES
from wardstar.streaming import extracts, monitors, records


def stream_extract_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming CSV lines exactly once and return load totals per extract."""
    store = TableStore.at(spark, output)
    extracts.start_extract_load(
        EXTRACT_LINES.stream(spark, data_dir), store
    ).awaitTermination()
    return extracts.loaded_extracts(store, EXTRACT_FILES.read(spark, data_dir))


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert and return each changed record's latest state, handling late and duplicate changes."""
    store = TableStore.at(spark, output)
    records.start_record_upsert(
        CHANGES.stream(spark, data_dir), store
    ).awaitTermination()
    return records.current_records(store)


def stream_facility_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain and return hospital outcome rates as records are added, updated and voided."""
    store = TableStore.at(spark, output)
    discharges = DISCHARGES.read(spark, data_dir)
    changes = CHANGES.stream(spark, data_dir)
    records.start_summary_refresh(
        SCORECARD, discharges, changes, store
    ).awaitTermination()
    return SCORECARD.read(store)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count changes by day and region, including adds, voids, and unusable or late changes."""
    store = TableStore.at(spark, output)
    monitors.start_daily_intake(
        CHANGES.stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitors.DAILY_INTAKE)


def stream_cost_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return incoming records above their diagnosis group's historical 99th percentile cost."""
    store = TableStore.at(spark, output)
    discharges = DISCHARGES.read(spark, data_dir)
    changes = CHANGES.stream(spark, data_dir)
    monitors.start_cost_alerts(discharges, changes, store).awaitTermination()
    return store.read(monitors.COST_ALERTS)


def stream_reporting_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return periods longer than a week in which a hospital submitted no changes."""
    store = TableStore.at(spark, output)
    monitors.start_reporting_gaps(
        CHANGES.stream(spark, data_dir), store
    ).awaitTermination()
    return monitors.reporting_gaps(store)
