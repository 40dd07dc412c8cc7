"""Low-cost approximations with known error, using bounded-size sketches and random sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    from_json,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    xxhash64,
)

from wardstar.functions import labels
from wardstar.functions.numbers import cents_to_money
from wardstar.model.dimensions import REQUIRED_DIMENSIONS, with_derived_sources

COST_PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^14 registers give a standard error of about 0.8% in a sketch of at most 16 KB.
_SKETCH_BITS = 14

_COMBINATION_COLUMNS = ("facility_name", "age_group", "apr_drg_code")
_NUM_MERGE_GROUPS = 256


def combination_sketches(parsed_encounters: DataFrame) -> DataFrame:
    """Compute an exact encounter count and HyperLogLog sketch of combinations per region and year.

    A combination is an encounter's hospital, patient, clinical and admission dimension rows.
    These are derived from raw values, so `parsed_encounters` must not have been relabelled.
    """
    source_cols = [
        source for dimension in REQUIRED_DIMENSIONS for source in dimension.sources
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_expr = (
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in source_cols)})"
    )
    return (
        with_derived_sources(parsed_encounters)
        .groupBy(
            labels.coalesce_unknown("hospital_service_area").alias("region"),
            "discharge_year",
        )
        .agg(
            expr("count(*) AS encounters"),
            expr(f"hll_sketch_agg({hash_expr}, {_SKETCH_BITS}) AS sketch"),
        )
    )


def estimate_unique_combinations(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct combinations per region and overall (null region)."""
    return sketches.rollup("region").agg(
        F.sum("encounters").alias("total_fact_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_estimate"),
    )


def approx_cost_quantiles(
    encounters: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate `COST_PERCENTILES` for each facility.

    Each estimate is an observed cost whose rank is within `rank_error` of the target rank.
    """
    fractions = [percent / 100 for percent in COST_PERCENTILES]
    quantiles = encounters.groupBy("facility_name").agg(
        expr("count(*) AS total_cases"),
        percentile_approx("cost_cents", fractions, round(1 / rank_error)).alias(
            "cents"
        ),
    )
    estimates = arrays_zip(lit(list(COST_PERCENTILES)).alias("percentile"), "cents")
    return quantiles.select("facility_name", "total_cases", inline(estimates)).select(
        "facility_name",
        "percentile",
        "total_cases",
        cents_to_money("cents").alias("cost_estimate"),
    )


def approx_frequent_combinations(
    encounters: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find frequent combinations of facility, age group and diagnosis group.

    Returns every combination with at least `min_share` of encounters and none with less than half
    that share. A frequent-items sketch with 20 / `min_share` counters has an error below
    `min_share` / 5, so the threshold is set midway between the two bounds.
    """
    num_counters = round(20 / min_share)
    top_k = round(2 / min_share)
    item_expr = f"to_json(array({', '.join(_COMBINATION_COLUMNS)}))"
    # Merge sketches in two stages so that no task receives one from every input partition.
    partial_sketches = encounters.groupBy(spark_partition_id() % _NUM_MERGE_GROUPS).agg(
        expr("count(*) AS n"),
        expr(f"approx_top_k_accumulate({item_expr}, {num_counters}) AS sketch"),
    )
    # Use a single group: in a global aggregate, approx_top_k_combine fails on empty partitions.
    merged_sketch = partial_sketches.groupBy(expr("n > 0")).agg(
        expr("sum(n) AS n"),
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    return (
        merged_sketch.selectExpr("n", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= col("n") * (0.75 * min_share))
        .withColumn("values", from_json("item", "array<string>"))
        .selectExpr(
            *(
                f"values[{index}] AS {name}"
                for index, name in enumerate(_COMBINATION_COLUMNS)
            ),
            "count AS count_estimate",
        )
    )


def facility_audit_sample(
    encounters: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `size` encounters per facility, with weights for estimating totals.

    Selects the encounters with the smallest record ID hashes, so the sample is independent of row
    order and file layout. Each task keeps only its local top-k, and these are reduced in two
    stages so that no task receives a large facility's candidates from every input partition.
    """

    def sample_per_group(df: DataFrame, *group_keys: str) -> DataFrame:
        hash_window = Window.partitionBy(*group_keys).orderBy("ticket", "record_id")
        return df.withColumn("draw", row_number().over(hash_window)).filter(
            f"draw <= {size}"
        )

    candidates = encounters.select(
        "record_id",
        "facility_name",
        "cost_cents",
        xxhash64(lit(seed), "record_id").alias("ticket"),
        (spark_partition_id() % _NUM_MERGE_GROUPS).alias("heat"),
    )
    sample = sample_per_group(
        sample_per_group(candidates, "facility_name", "heat"), "facility_name"
    )
    return sample.join(
        candidates.groupBy("facility_name").count(), "facility_name"
    ).select(
        "record_id",
        "facility_name",
        cents_to_money("cost_cents").alias("total_costs"),
        expr(f"count / least(count, {size}) AS weight"),
    )
