"""Warehouse jobs that run on the source tables in a data directory.

Each job writes its tables under `output`, or to the shared scratch space if `output` is not set,
and returns metrics read back from the written tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, min_by, struct

from wardstar.functions.exact import exact_money_sum
from wardstar.model.dimensions import CLINICAL, HOSPITAL, Dimension
from wardstar.model.layout import filter_fact_by_dimension
from wardstar.model.star import Star
from wardstar.operators.together import union_all
from wardstar.plans import corrections, deliveries, reporting, restatements
from wardstar.plans.publish import publish_discharges
from wardstar.plans.summaries import SPEND_SUMMARY
from wardstar.plans.upkeep import compact_fact
from wardstar.quality.validation import regional_control_totals
from wardstar.schemas import FACT, MERGED_FACT_SCHEMA
from wardstar.sources.store import TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES, EXTRACT_FILES, EXTRACT_LINES

EMERGENCY_LOAD_SQL = """
SELECT hospital_service_area AS region, age_group, severity_label, payer_category,
       count(*) AS encounters,
       count(*) FILTER (WHERE is_emergency) AS emergencies,
       CAST(sum(total_costs) AS DECIMAL(38, 2)) AS total_costs
FROM fact_hospital_encounter
JOIN dim_hospital USING (hospital_id)
JOIN dim_patient USING (patient_id)
JOIN dim_clinical USING (clinical_id)
JOIN dim_admission USING (admission_id)
LEFT JOIN dim_payment USING (payment_id)
GROUP BY ALL
"""


def _build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> TableStore:
    """Publish the star schema from the source discharges and return its store."""
    store = TableStore.at(spark, output)
    publish_discharges(store, data_dir, audit=False)
    return store


def validation_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema and six validation reports; return row counts and headline metrics."""
    store = _build_warehouse(spark, data_dir, output)
    return reporting.run_validation(store, store)


def analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema and fifteen analyses; return the row and case counts of each."""
    store = _build_warehouse(spark, data_dir, output)
    return reporting.run_analyses(store, store)


def adhoc_star_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql: str = EMERGENCY_LOAD_SQL,
) -> DataFrame:
    """Write the star schema, register its six tables as views and run ad hoc SQL against them.

    The default query joins all six to break down emergency cases and costs.
    """
    Star.read(_build_warehouse(spark, data_dir, output)).create_views()
    return spark.sql(sql)


def _filter_by_most_frequent(
    star: Star, dimension: Dimension, attribute: str
) -> DataFrame:
    id_counts = star.fact.groupBy(dimension.id_column).count()
    by_value = id_counts.join(star.dimensions[dimension], dimension.id_column).groupBy(
        attribute
    )
    negated_counts = by_value.agg(expr("-sum(count) AS rarity"))
    top_value = negated_counts.agg(
        min_by(attribute, struct("rarity", attribute))
    ).first()[0]
    return filter_fact_by_dimension(star, dimension, col(attribute) == top_value)


def layout_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_cost: int = 100_000,
) -> DataFrame:
    """Write the fact table for selective reads and return totals for each kind of filter.

    The filters select the latest year, the busiest hospital, the most frequent diagnosis group and
    encounters costing at least `min_cost`. Unfiltered totals are also included.
    """
    star = Star.read(_build_warehouse(spark, data_dir, output))
    latest_year = star.fact.agg(F.max("discharge_year")).first()[0]
    selections = {
        "all": star.fact,
        "year": star.fact.filter(col("discharge_year") == latest_year),
        "hospital": _filter_by_most_frequent(star, HOSPITAL, "facility_name"),
        "clinical": _filter_by_most_frequent(star, CLINICAL, "apr_drg_code"),
        "cost": star.fact.filter(col("total_costs") >= min_cost),
    }
    return union_all(
        df.agg(
            lit(name).alias("selection"),
            expr("count(*) AS encounters"),
            exact_money_sum("total_costs").alias("total_costs"),
        )
        for name, df in selections.items()
    )


def strict_extract_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or reject each listed extract as a whole, and publish the latest accepted one."""
    files = EXTRACT_FILES.read(spark, data_dir)
    lines = EXTRACT_LINES.read(spark, data_dir)
    return deliveries.reload_strictly(TableStore.at(spark, output), files, lines)


def extract_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_at: str = "2024-07-01 00:00:00Z",
) -> DataFrame:
    """Write the star schema, append the extracts received before `first_run_at`, then the rest.

    Returns each year's encounter count per load and its total cost.
    """
    store = _build_warehouse(spark, data_dir, output)
    files = EXTRACT_FILES.read(spark, data_dir)
    lines = EXTRACT_LINES.read(spark, data_dir)
    first_run_files = files.filter(
        col("received_at") < lit(first_run_at).cast("timestamp")
    )
    first_run_ids = deliveries.append_extracts(store, first_run_files, lines)
    second_run_ids = deliveries.append_extracts(store, files, lines)
    id_ranges = {
        "encounters_before": range(first_run_ids.start),
        "first_run_added": first_run_ids,
        "second_run_added": second_run_ids,
    }
    counts = (
        count_if(col("encounter_id").between(ids.start, ids.stop - 1)).alias(name)
        for name, ids in id_ranges.items()
    )
    by_year = Star.read(store).fact.groupBy("discharge_year")
    return by_year.agg(*counts, exact_money_sum("total_costs").alias("total_costs"))


def fact_change_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema, merge the change feed by month and return the merged fact table."""
    store = _build_warehouse(spark, data_dir, output)
    corrections.merge_changes(store, CHANGES.read(spark, data_dir))
    columns = (
        "record_id",
        "last_change_id",
        "facility_name",
        "payer_category",
        "discharge_year",
        "length_of_stay",
        "total_costs",
    )
    star = Star(Star.read(store).dimensions, store.read(FACT, MERGED_FACT_SCHEMA))
    return star.with_attributes(*columns).select(*columns)


def fact_correction_fold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema, merge the change feed and compact the fact table.

    Returns the compacted table's control totals by region and year.
    """
    store = _build_warehouse(spark, data_dir, output)
    corrections.merge_changes(store, CHANGES.read(spark, data_dir))
    compact_fact(store)
    return regional_control_totals(Star.read(store))


def dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dimensions, upsert them from the change feed and report each row's outcome."""
    store = TableStore.at(spark, output)
    corrections.upsert_dimensions(store, DISCHARGES.read(spark, data_dir))
    return corrections.upsert_changed_members(store, CHANGES.read(spark, data_dir))


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the summary by hospital, year and payer, then apply the change feed incrementally."""
    store = TableStore.at(spark, output)
    SPEND_SUMMARY.start(store, DISCHARGES.read(spark, data_dir))
    SPEND_SUMMARY.catch_up(store, CHANGES.read(spark, data_dir))
    return SPEND_SUMMARY.read(store)


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's volume and spend as of each month end, to explain restated figures."""
    discharges = DISCHARGES.read(spark, data_dir)
    changes = CHANGES.read(spark, data_dir)
    return restatements.month_end_restatements(discharges, changes)
