"""Tests for data quality checks. Violations are injected because a valid star schema has none."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import (
    assert_results_equal,
    make_change,
    create_input_df,
    write_input_rows,
    get_physical_plan,
    record,
    collect_rows,
)
from wardstar.model.dimensions import CLINICAL, DIMENSIONS, HOSPITAL
from wardstar.model.star import Star
from wardstar.plans.publish import LoadRefused, enforce_constraints, publish_star
from wardstar.quality import profiling, queries, revisions, validation
from wardstar.quality.acceptance import count_faults
from wardstar.quality.constraints import audit_constraints
from wardstar.quality.revisions import corrected_fields
from wardstar.schemas import FACT, TEXT_COLUMNS
from wardstar.sources.store import TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        record(),
        record(),
        record(apr_drg_code="202"),
        record(payment_typology_1=None),
    ]
    return publish_star(TableStore.at(spark), create_input_df(spark, rows))


@pytest.fixture(scope="module")
def damaged(star):
    hospitals_df = star.dimensions[HOSPITAL]
    dimensions = {
        **star.dimensions,
        HOSPITAL: hospitals_df.union(
            hospitals_df.withColumn("facility_name", lit(None))
        ),
        CLINICAL: star.dimensions[CLINICAL].filter("apr_drg_code = '202'"),
    }
    fact_df = star.fact.withColumns(
        {
            "encounter_id": expr("nullif(least(record_id, 3), 1)"),
            "patient_id": expr("IF(record_id = 2, NULL, patient_id)"),
        }
    )
    return Star(dimensions, fact_df)


def test_valid_star_schema_satisfies_all_21_constraints(star):
    assert collect_rows(audit_constraints(star), "violations") == [(0,)] * 21


def test_audit_counts_each_injected_violation(damaged):
    assert sorted(
        collect_rows(audit_constraints(damaged).filter("violations > 0"))
    ) == [
        ("dim_hospital", "not_null", "facility_name", 1),
        ("dim_hospital", "primary_key", "hospital_id", 1),
        ("dim_hospital", "unique", "hospital_key", 1),
        (FACT, "foreign_key", "clinical_id", 3),
        (FACT, "not_null", "patient_id", 1),
        (FACT, "primary_key", "encounter_id", 2),
    ]


def test_enforce_constraints_rejects_invalid_star_schema(damaged):
    with pytest.raises(LoadRefused, match="3 x foreign_key"):
        enforce_constraints(damaged)


def test_null_foreign_keys_are_counted(damaged):
    assert collect_rows(validation.null_foreign_keys(damaged.fact)) == [(0, 1, 0, 1, 0)]


def test_duplicate_business_keys_are_detected_in_all_dimensions(star):
    duplicated_dimensions = {
        dimension: df.union(df) for dimension, df in star.dimensions.items()
    }
    duplicate_counts = set(
        collect_rows(
            validation.duplicate_business_keys(duplicated_dimensions),
            "table_name",
            "count",
        )
    )
    assert duplicate_counts == {(dimension.name, 2) for dimension in DIMENSIONS}


def test_encounter_uniqueness_ignores_payer(star):
    assert collect_rows(validation.encounter_uniqueness(star.fact)) == [(4, 2)]


def test_counts_invalid_stays_only_in_encounters_and_invalid_amounts_in_all_rows(spark):
    rows = [
        record(length_of_stay="3.0"),
        record(length_of_stay="3.0", age_group=None),
        record(total_costs="NaN", age_group=None),
        record(gender=""),
        record(gender=None),
    ]
    assert count_faults(
        create_input_df(spark, rows), spark.range(2)
    ).first().asDict() == {
        "staged_rows": 5,
        "malformed_lines": 2,
        "bad_amount_rows": 1,
        "bad_integer_rows": 1,
        "clashing_keys": 1,
        "encounters": 3,
    }


def test_dropped_rows_are_quarantined_unchanged_with_first_rejection_reason(
    spark, tmp_path
):
    invalid_rows = [
        record(total_costs="x", total_charges=None),
        record(total_costs="$", facility_name=""),
    ]
    write_input_rows(tmp_path, DISCHARGES, [*invalid_rows, record()])
    queries.dropped_row_reasons(spark, str(tmp_path), str(tmp_path / "out"))
    quarantine_df = TableStore(spark, tmp_path / "out").read("quarantine")
    assert_results_equal(
        quarantine_df.drop("outcome"), create_input_df(spark, invalid_rows)
    )
    assert dict(collect_rows(quarantine_df, "record_id", "outcome")) == {
        1: "unreadable_amount",
        2: "missing_amount",
    }


def test_records_equal_only_when_concatenated_are_not_duplicates(spark):
    pairs = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("a", "b")]
    duplicates_df = profiling.find_duplicate_discharges(
        create_input_df(spark, [record(gender=x, race=y) for x, y in pairs])
    )
    assert collect_rows(duplicates_df) == [(1, 5, 2, "Alder General", 100)]


def test_profile_of_empty_table_includes_every_column(spark):
    profile = collect_rows(profiling.profile_columns(create_input_df(spark, [])))
    assert sorted(profile) == [
        (name, 0, 0, 0, None, None, 0) for name in sorted(TEXT_COLUMNS)
    ]


def test_change_is_compared_with_previous_record_values(spark):
    changes = [
        make_change(4, 1, "replace", "2024-01-01T10:00", gender=None),
        make_change(5, 1, "replace", "2024-01-01T10:00", gender="M"),
        make_change(2, 1, "void", "2024-01-02"),
        *[make_change(1, 1, "replace", "2024-01-03", gender="M", total_costs=7)] * 2,
        make_change(3, 9, "add", "2024-01-01", race="Never seen before"),
    ]
    corrections_df = corrected_fields(
        create_input_df(spark, [record()]), create_input_df(spark, changes, CHANGES)
    )
    assert sorted(collect_rows(corrections_df)) == [
        ("001", "gender", 2, 1, 1),
        ("001", "total_costs", 1, 0, 0),
    ]


def test_shuffles_only_changed_records_and_each_version_once(spark, configured):
    changes_df = create_input_df(
        spark, [make_change(1, 1, "replace", "2024-01-01", gender="M")], CHANGES
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            corrected_fields(create_input_df(spark, [record()]), changes_df), "simple"
        )
    # One shuffle each for the aggregation, the changes and the source records that pass the filter.
    _, *shuffles = plan.split("Exchange hashpartitioning")
    assert len(shuffles) == 3 and "BroadcastHashJoin" in shuffles[-1]


def test_corrected_fields_handles_long_change_history(spark):
    n_changes = revisions.LONG_HISTORY_THRESHOLD + 1
    changes = [
        make_change(change_id, 1, "replace", "2024-01-01", total_costs=f"{change_id}.5")
        for change_id in range(n_changes)
    ]
    changes += [
        *changes[:5],
        make_change(n_changes, 2, "replace", "2024-01-01", gender=None),
    ]
    corrections_df = corrected_fields(
        create_input_df(spark, [record()] * 3), create_input_df(spark, changes, CHANGES)
    )
    assert sorted(collect_rows(corrections_df)) == [
        ("001", "gender", 1, 0, 1),
        ("001", "total_costs", n_changes, 0, 0),
    ]
