"""Full loads from CSV: stage the files, publish the star schema and run the post-build checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wardstar.functions.exact import TOTAL_MONEY_TYPE, exact_money_sum
from wardstar.model.dimensions import DIMENSIONS
from wardstar.operators.together import union_all
from wardstar.plans.publish import LoadRefused, publish_star
from wardstar.plans.reporting import run_analyses, run_validation
from wardstar.quality.acceptance import FAULTS, count_faults
from wardstar.quality.validation import ROW_COUNT_LABELS, count_rows
from wardstar.schemas import FACT, MALFORMED_LINES, STAGING
from wardstar.sources.exports import read_export
from wardstar.sources.extracts import STAGING_OPTIONS, read_extract_lines, stage_lines
from wardstar.sources.store import TableStore

STAR_TABLES = (*(dimension.name for dimension in DIMENSIONS), FACT)

POST_BUILD_CHECKS = ("duplicate_business_keys", "row_counts", "top_combinations")


def _raise_on_faults(staging: DataFrame, malformed: DataFrame) -> None:
    counts = count_faults(staging, malformed).first()
    faults = {name: counts[name] for name in FAULTS if counts[name]}
    if faults:
        raise LoadRefused(f"A strict load accepts none of these: {faults}.")


def build_warehouse(
    spark: SparkSession, csv_location: str, output: str, strict: bool = False
) -> DataFrame:
    """Replace the warehouse under `output` with one built from CSV extracts.

    Malformed lines are quarantined and unparseable numbers become null. In `strict` mode, either
    of these or a business key conflict rejects the load. Post-build check results are stored
    alongside the star schema. Returns each table's row count and the fact table's total cost.
    """
    store = TableStore(spark, output)
    staging_files, malformed_files = stage_lines(
        read_extract_lines(spark, csv_location), store
    )
    staging = store.read_files(staging_files)
    if strict:
        _raise_on_faults(staging, store.read_files(malformed_files))
    publish_star(store, staging, [staging_files, malformed_files])
    run_validation(store, store, POST_BUILD_CHECKS)
    cost_exprs = {FACT: exact_money_sum("total_costs")}
    return union_all(
        store.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("total_rows"),
            cost_exprs.get(name, lit(None)).cast(TOTAL_MONEY_TYPE).alias("total_costs"),
        )
        for name in (STAGING, MALFORMED_LINES, *STAR_TABLES)
    )


def _count_built_rows(store: TableStore, validated: bool) -> DataFrame:
    """Count rows in the staging and star schema tables, reusing validation counts if available."""

    def get_row_count(name: str) -> DataFrame:
        if validated and name in ROW_COUNT_LABELS:
            count_df = store.read("row_counts").filter(
                col("table_name") == ROW_COUNT_LABELS[name]
            )
            return count_df.withColumn("table_name", lit(name))
        return count_rows({name: store.read(name)})

    return union_all(map(get_row_count, (STAGING, *STAR_TABLES)))


def run_end_to_end(
    spark: SparkSession,
    csv_location: str,
    output: str,
    validate: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Build the star schema under `output` from a full CSV export, then validate and analyse it.

    A failed phase raises, so later phases do not run. Returns the row count of each stored output.
    """
    store = TableStore(spark, output)
    staging_files = store.write(
        STAGING, read_export(spark, csv_location), **STAGING_OPTIONS
    )
    staging = store.read_files(staging_files)
    if strict:
        _raise_on_faults(staging, malformed=staging.limit(0))
    publish_star(store, staging, [staging_files])

    reports = {}
    if validate:
        reports["validate"] = run_validation(store, store).select(
            "report_name", "report_rows"
        )
    reports["analyse"] = run_analyses(store, store).select("report_name", "report_rows")
    phases = {"build": _count_built_rows(store, validate), **reports}
    return union_all(
        outputs.select(lit(phase), "*").toDF("phase", "output_name", "total_rows")
        for phase, outputs in phases.items()
    )
