"""Tests for the dimension tables, the fact table and its storage layout."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import (
    assert_results_equal,
    create_input_df,
    write_input_rows,
    get_physical_plan,
    record,
    denormalize_fact,
    collect_rows,
    run_sql,
)
from wardstar.crosscheck import load_sql_statements
from wardstar.model import layout, queries
from wardstar.model.dimensions import CLINICAL, DIMENSIONS, HOSPITAL, PATIENT
from wardstar.model.layout import filter_fact_by_dimension
from wardstar.model.loading import build_transient_star, write_fact
from wardstar.model.star import Star
from wardstar.model.totals import SharedTotals, StarTotals
from wardstar.operators.together import union_all
from wardstar.plans.publish import DUPLICATE_BUSINESS_KEYS, publish_discharges
from wardstar.reports.catalog import REPORTS
from wardstar.sources.store import TableStore
from wardstar.sources.tables import DISCHARGES

SQL = load_sql_statements()


@pytest.fixture(scope="module")
def store(spark, awkward_data):
    store = TableStore.at(spark)
    publish_discharges(store, awkward_data)
    return store


@pytest.fixture(scope="module")
def star(store):
    return Star.read(store)


def test_duplicate_business_keys_are_published_with_star_schema(store, awkward_data):
    assert_results_equal(
        store.read(DUPLICATE_BUSINESS_KEYS),
        run_sql(SQL["duplicate_business_keys"], awkward_data),
    )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_dimension_has_unique_members_with_positive_surrogate_keys(
    spark, awkward_data, dimension
):
    table = getattr(queries, dimension.name)(spark, awkward_data).toArrow()
    ids = table[dimension.id_column].to_pylist()
    assert len(set(ids)) == len(ids) and min(ids) > 0
    expected = run_sql(SQL[f"{dimension.subject}_members"], awkward_data)
    assert_results_equal(table.drop_columns(dimension.id_column), expected)


def test_fact_foreign_keys_resolve_to_correct_dimension_members(star, awkward_data):
    expected = run_sql(SQL["resolved_fact"], awkward_data)
    assert_results_equal(
        denormalize_fact(star).select(*expected.column_names), expected
    )
    assert (
        star.fact.select("encounter_id").dropna().distinct().count()
        == expected.num_rows
    )


def test_surrogate_keys_are_deterministic_across_builds(spark, star, awkward_data):
    fact_df = queries.fact_encounter(spark, awkward_data)
    assert_results_equal(fact_df.drop("encounter_id"), star.fact.drop("encounter_id"))
    expected_keys_df = union_all(
        dimension_df.select(
            lit(dimension.name), dimension.id_column, dimension.key_column
        ).toDF("table_name", "surrogate_id", "business_key")
        for dimension, dimension_df in star.dimensions.items()
    )
    assert_results_equal(
        queries.surrogate_keys(spark, awkward_data).drop("member_digest"),
        expected_keys_df,
    )


def test_fact_is_identical_without_broadcast_joins(
    spark, star, awkward_data, no_broadcasts
):
    fact_df = queries.fact_encounter(spark, awkward_data)
    assert "Broadcast" not in get_physical_plan(fact_df)
    assert_results_equal(fact_df.drop("encounter_id"), star.fact.drop("encounter_id"))


def test_surrogate_keys_do_not_depend_on_row_order(spark, small_data):
    staging_df = DISCHARGES.read(spark, small_data)
    shuffled_df = staging_df.repartition(7).sortWithinPartitions(desc("total_costs"))
    assert_results_equal(
        HOSPITAL.build(shuffled_df).drop("spellings"),
        HOSPITAL.build(staging_df).drop("spellings"),
    )


def test_age_group_variants_get_same_label_in_separate_rows(spark):
    patients_df = PATIENT.build(
        create_input_df(spark, [record(age_group="0 to 17"), record(age_group="0-17")])
    )
    assert collect_rows(patients_df, "age_group") == [("0-17",), ("0-17",)]


def test_description_columns_take_max_value_independently(spark):
    descriptions = [("A", "Z"), ("B", "Y"), (None, None)]
    staging_df = create_input_df(
        spark, [record(**dict(zip(CLINICAL.wordings, pair))) for pair in descriptions]
    )
    assert collect_rows(CLINICAL.build(staging_df), *CLINICAL.wordings) == [("B", "Z")]


def test_business_key_collision_does_not_duplicate_rows_or_keep_invalid_rows(spark):
    rows = [
        record(apr_drg_code="1", ccsr_diagnosis_code="23", age_group=""),
        record(apr_drg_code="12", ccsr_diagnosis_code="3"),
        record(age_group=None),
    ]
    fact_df = build_transient_star(create_input_df(spark, rows)).with_attributes(
        "apr_drg_code"
    )
    assert sorted(collect_rows(fact_df, "record_id", "apr_drg_code")) == [
        (1, "1"),
        (2, "12"),
    ]


def test_reports_from_stored_star_schema_match_reference_sql(spark, star, awkward_data):
    shared_totals = SharedTotals(
        spark, StarTotals(star), list({report.grain for report in REPORTS})
    )
    for report in REPORTS:
        assert_results_equal(
            report.compute(shared_totals), run_sql(SQL[report.name], awkward_data)
        )


def test_year_filter_prunes_partitions(star):
    assert "PartitionFilters: [isnotnull(discharge_year" in get_physical_plan(
        star.fact.filter("discharge_year = 2021")
    )


def test_dimension_filter_is_pushed_down_as_id_list_or_range(star, monkeypatch):
    filtered_df = filter_fact_by_dimension(
        star, HOSPITAL, col("facility_name") == "Free Clinic"
    )
    assert (
        re.search(r"(In|EqualTo)\(hospital_id", get_physical_plan(filtered_df))
        and filtered_df.count() == 123
    )
    monkeypatch.setattr(layout, "_MAX_LISTED_IDS", 0)
    filtered_df = filter_fact_by_dimension(
        star, HOSPITAL, col("facility_name") == "Free Clinic"
    )
    assert "GreaterThanOrEqual(hospital_id" in get_physical_plan(filtered_df)
    assert filtered_df.count() == 123


@pytest.mark.parametrize("column", ["hospital_id", "clinical_id", "total_costs"])
def test_min_max_statistics_allow_skipping_most_row_groups(spark, configured, column):
    fact_df = spark.range(200_000).selectExpr(
        "id AS encounter_id",
        "2022 AS discharge_year",
        "abs(hash(id % 499)) AS hospital_id",
        "abs(hash(id % 997, 1)) AS clinical_id",
        "CAST(1000000 / (1 + pmod(hash(id), 1000)) AS INT) AS total_costs",
    )
    store = TableStore.at(spark)
    with configured({"parquet.block.row.count.limit": "200"}):
        stored_df = store.read_files(write_fact(fact_df, store))
    filter_value = 500_000 if column == "total_costs" else fact_df.first()[column]
    row_group_stats = [
        row_group.statistics[column]
        for path in stored_df.inputFiles()
        for fragment in pq.ParquetDataset(path, partitioning=None).fragments
        for row_group in fragment.row_groups
    ]
    assert (
        0
        < sum(stats["min"] <= filter_value <= stats["max"] for stats in row_group_stats)
        < len(row_group_stats) / 4
    )


def test_selective_hospital_or_clinical_filter_scans_under_ten_percent_of_rows(spark):
    def skewed_id_expr(seed: int, n_members: int) -> str:
        return f"abs(hash({seed}, int(pow({n_members}, pmod(hash(id, {seed}), 9973) / 9973))))"

    n_rows = 1_700_000
    fact_df = spark.range(n_rows).selectExpr(
        "2022 AS discharge_year",
        f"{skewed_id_expr(1, 500)} AS hospital_id",
        f"{skewed_id_expr(2, 300)} AS clinical_id",
        "CAST(3000000 / (1 + pmod(hash(id), 1000)) AS INT) AS total_costs",
    )
    store = TableStore.at(spark)
    stored_df = store.read_files(write_fact(fact_df, store))
    for seed, column in enumerate(["hospital_id", "clinical_id"], start=1):
        for member in (50, 100, 200):
            filtered_df = stored_df.filter(f"{column} = abs(hash({seed}, {member}))")
            assert filtered_df.collect()
            scan = (
                filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            assert scan.metrics().apply("numOutputRows").value() < n_rows / 10


def test_digest_identifies_members_with_colliding_business_keys_across_builds(
    spark, tmp_path
):
    colliding_rows = [
        record(apr_drg_code="1", ccsr_diagnosis_code="23", gender=None),
        record(apr_drg_code="12", ccsr_diagnosis_code="3", gender=""),
    ]
    builds = []
    for batch in (colliding_rows, [record(apr_drg_code="0")]):
        write_input_rows(tmp_path, DISCHARGES, batch)
        members_df = queries.surrogate_keys(spark, str(tmp_path))
        builds.append(collect_rows(members_df, "business_key", "member_digest"))
    keys, digests = map(set, zip(*builds[0]))
    assert (len(keys), len(digests)) == (5, 7) and set(builds[0]) < set(builds[1])
