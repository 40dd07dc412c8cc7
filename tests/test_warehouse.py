"""Warehouse jobs must be atomic, apply their input exactly once and match a full rebuild."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    assert_results_equal,
    make_change,
    make_extract_lines,
    create_input_df,
    write_input_rows,
    make_extract_file_row,
    get_physical_plan,
    record,
    denormalize_fact,
    collect_rows,
    run_sql,
    create_failing_store,
    unreadable_after,
)
from wardstar.crosscheck import load_sql_statements
from wardstar.model import loading
from wardstar.model.dimensions import HOSPITAL
from wardstar.model.loading import build_transient_star
from wardstar.model.star import Star
from wardstar.plans import queries
from wardstar.plans.corrections import (
    RECORD_VERSIONS,
    merge_changes,
    upsert_changed_members,
)
from wardstar.plans.deliveries import append_extracts, reload_strictly
from wardstar.plans.parts import RECORDS_PER_RANGE
from wardstar.plans.publish import LoadRefused, publish_discharges, publish_star
from wardstar.plans.restart import STAGES, get_build_progress, resume_build
from wardstar.plans.summaries import SPEND_SUMMARY
from wardstar.plans.upkeep import compact_fact
from wardstar.schemas import FACT, MALFORMED_LINES, STAGING, TEXT_COLUMNS
from wardstar.sources.store import TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES, EXTRACT_FILES, EXTRACT_LINES

SQL = load_sql_statements()

LANDED_RECORDS = [
    record(total_costs=1),
    record(total_costs=2),
    record(total_costs=3),
    record(total_costs=None),
]

EARLY_CHANGES = [
    make_change(1, 1, "replace", "2024-01-05", total_costs=11),
    make_change(2, 2, "replace", "2024-01-06", total_costs=12, facility_name="Passing"),
    make_change(3, 4, "replace", "2024-01-07", total_costs=14),
]
LATE_CHANGES = [
    make_change(4, 1, "void", "2024-02-01"),
    *[make_change(5, 2, "replace", "2024-02-02", total_costs=22, facility_name="Birch")]
    * 2,
    make_change(6, 3, "replace", "2024-02-03", age_group=None),
]

EDGE_CASE_ID_RECORDS = [
    record(record_id=1, total_costs=1),
    record(record_id=1, total_costs=2, discharge_year=None),
    record(record_id=2, total_costs=3),
    record(record_id=None, total_costs=4, payment_typology_1=None),
]
EDGE_CASE_ID_CHANGES = [
    make_change(1, 2, "void", "2024-01-01"),
    make_change(2, None, "void", "2024-02-01"),
    *[make_change(3, 1, "replace", "2024-03-01", total_costs=20)] * 2,
    make_change(4, 2, "add", "2024-03-02", total_costs=30),
]


@pytest.fixture
def store(spark, tmp_path):
    """Return a store containing the star schema built from `LANDED_RECORDS`."""
    store = TableStore(spark, tmp_path / "a warehouse")
    publish_star(store, create_input_df(spark, LANDED_RECORDS), audit=False)
    return store


def costs(spark, store_root) -> list[int]:
    return sorted(
        cost
        for (cost,) in collect_rows(
            Star.read(TableStore(spark, store_root)).fact, "total_costs"
        )
    )


def test_publish_replaces_all_tables_and_rejected_build_changes_nothing(
    spark, store, monkeypatch
):
    previous_star = Star.read(TableStore(spark, store.root))
    store.save("stale_report", spark.range(1))
    replacement_df = create_input_df(
        spark, [record(total_costs=9, facility_name="Birch")]
    )

    original_fact_rows = loading.fact_rows
    with monkeypatch.context() as patch, pytest.raises(LoadRefused, match="not_null"):
        patch.setattr(
            loading,
            "fact_rows",
            lambda *args: original_fact_rows(*args).drop("patient_id"),
        )
        publish_star(store, replacement_df)
    assert costs(spark, store.root) == [1, 2, 3]

    star = publish_star(store, replacement_df)
    assert costs(spark, store.root) == [9]
    assert collect_rows(star.dimensions[HOSPITAL], "facility_name") == [("Birch",)]
    assert "stale_report" not in store
    assert previous_star.with_attributes("facility_name").count() == 3


def test_writing_all_dimensions_scans_staging_twice(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    staging_df = (
        create_input_df(spark, LANDED_RECORDS)
        .coalesce(1)
        .mapInArrow(count_rows, DISCHARGES.schema)
    )
    loading.write_dimensions(staging_df, TableStore(spark, tmp_path))
    assert rows_read.value == 2 * len(LANDED_RECORDS)


@pytest.mark.parametrize(
    "values", [(), (None, "", " ", "Unknown", "y")], ids=["empty", "odd"]
)
def test_shared_scan_dimensions_match_standalone_builds(spark, tmp_path, values):
    staging_df = create_input_df(
        spark, [record(**{name: v}) for name in TEXT_COLUMNS for v in values] * 2
    )
    for written_dim in loading.write_dimensions(
        staging_df, TableStore(spark, tmp_path)
    ):
        standalone_df = written_dim.dimension.build(staging_df)
        assert_results_equal(written_dim.table, standalone_df.drop("spellings"))
        actual_df, expected_df = (
            loading.with_ids(staging_df, [id_lookup]).select(
                "record_id", written_dim.dimension.id_column
            )
            for id_lookup in (
                written_dim.ids,
                written_dim.dimension.id_lookup(standalone_df),
            )
        )
        assert_results_equal(actual_df, expected_df)


def test_interrupted_build_resumes_without_rewriting_committed_stages(
    spark, small_data, tmp_path
):
    with pytest.raises(Stopped):
        resume_build(
            create_failing_store(spark, tmp_path, FACT),
            DISCHARGES.read(spark, small_data),
        )
    interrupted_store = TableStore(spark, tmp_path)
    assert set(interrupted_store.tables) == set(STAGES) - {FACT}

    resume_build(TableStore(spark, tmp_path), create_input_df(spark, []))
    completed_store = TableStore(spark, tmp_path)
    assert interrupted_store.tables.items() <= completed_store.tables.items()
    run_by_stage = dict(
        collect_rows(get_build_progress(completed_store), "stage", "committed_in_run")
    )
    assert run_by_stage == dict.fromkeys(STAGES, 1) | {FACT: 2}
    expected = run_sql(SQL["resolved_fact"], small_data)
    assert_results_equal(
        denormalize_fact(Star.read(completed_store)).select(*expected.column_names),
        expected,
    )

    resume_build(TableStore(spark, tmp_path), create_input_df(spark, []))
    assert TableStore(spark, tmp_path).version == completed_store.version


def test_strict_reload_publishes_latest_valid_extract_or_nothing(spark, store):
    records_by_extract = {
        1: [record(total_costs=7)],
        2: [record(total_costs=8)],
        3: [record(), "cut off"],
    }
    lines_df = create_input_df(
        spark,
        [
            row
            for item in records_by_extract.items()
            for row in make_extract_lines(*item)
        ],
        EXTRACT_LINES,
    )
    files_df = create_input_df(
        spark,
        [
            make_extract_file_row(1, "2024-02-01"),
            make_extract_file_row(2, "2024-01-01"),
            make_extract_file_row(3, "2024-03-01"),
        ],
        EXTRACT_FILES,
    )

    rejected_df = reload_strictly(store, files_df.filter("extract_id = 3"), lines_df)
    assert collect_rows(rejected_df, "accepted", "is_live") == [(False, False)]
    assert TableStore(spark, store.root).version == 1

    load_status_df = reload_strictly(store, files_df, lines_df)
    assert dict(collect_rows(load_status_df, "extract_id", "is_live")) == {
        1: True,
        2: False,
        3: False,
    }
    assert costs(spark, store.root) == [7]


def test_extracts_are_appended_exactly_once_after_failure(spark, store):
    new_records = [
        record(facility_name="Birch", apr_drg_description="Reworded"),
        record(),
        record(),
    ]
    lines_df = create_input_df(
        spark,
        make_extract_lines(1, [*new_records, "cut off"])
        + make_extract_lines(2, [record()]),
        EXTRACT_LINES,
    )
    files_df = create_input_df(
        spark, [make_extract_file_row(1, "2024-01-01")], EXTRACT_FILES
    )
    initial_star = Star.read(store)

    with pytest.raises(Stopped):
        append_extracts(
            create_failing_store(spark, store.root, FACT), files_df, lines_df
        )
    assert costs(spark, store.root) == [1, 2, 3]
    assert append_extracts(TableStore(spark, store.root), files_df, lines_df)
    assert not append_extracts(TableStore(spark, store.root), files_df, lines_df)

    final_store = TableStore(spark, store.root)
    final_star = Star.read(final_store)
    rebuilt_star = build_transient_star(
        create_input_df(spark, LANDED_RECORDS + new_records)
    )
    assert_results_equal(
        denormalize_fact(final_star).drop("record_id"),
        denormalize_fact(rebuilt_star).drop("record_id"),
    )
    assert set(initial_star.fact.inputFiles()) < set(final_star.fact.inputFiles())
    assert len(set(collect_rows(final_star.fact, "encounter_id"))) == 6
    assert collect_rows(final_store.read(MALFORMED_LINES)) == [(1, 5, "cut off")]


def collect_fact_rows(store) -> list[tuple]:
    star = Star(Star.read(store).dimensions, store.read(FACT))
    columns = ("record_id", "last_change_id", "facility_name", "total_costs")
    return sorted(collect_rows(star.with_attributes("facility_name"), *columns))


def test_merge_inserts_updates_and_deletes_stored_fact_rows(spark, store):
    original_ids = dict(collect_rows(store.read(FACT), "record_id", "encounter_id"))
    merge_changes(store, create_input_df(spark, EARLY_CHANGES + LATE_CHANGES, CHANGES))
    assert collect_fact_rows(store) == [
        (2, 5, "Birch", 22),
        (4, 3, "Alder General", 14),
    ]

    reader = TableStore(spark, store.root)
    fact_df = Star.read(reader).fact
    assert_results_equal(reader.read_in_order(FACT).select(*fact_df.columns), fact_df)
    merged_ids = dict(collect_rows(fact_df, "record_id", "encounter_id"))
    assert (
        merged_ids[2] == original_ids[2] and merged_ids[4] not in original_ids.values()
    )
    assert "Join" not in get_physical_plan(fact_df)


def test_merge_rewrites_only_files_with_changed_records(spark, tmp_path):
    landed_records = [record(discharge_year=year) for year in (2020, 2021, None, None)]
    landed_records.append(record(record_id=None, discharge_year=None))
    store = TableStore(spark, tmp_path)
    initial_star = publish_star(
        store, create_input_df(spark, landed_records), audit=False
    )
    merge_changes(
        store,
        create_input_df(spark, [make_change(1, 3, "void", "2024-01-01")], CHANGES),
    )
    merged_df = Star.read(store).fact
    assert set(collect_rows(merged_df, "record_id")) == {(1,), (2,), (4,), (None,)}
    assert len(set(initial_star.fact.inputFiles()) & set(merged_df.inputFiles())) == 2
    assert not any(FACT in folder for folder in store.unused_folders())


def test_multi_batch_merge_copies_unchanged_rows_once(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    publish_star(store, create_input_df(spark, [record()] * 1000), audit=False)
    changes = [
        make_change(month, month, "void", f"2024-0{month}-01") for month in (1, 2, 3)
    ]
    merge_changes(store, create_input_df(spark, changes, CHANGES))
    # One commit for the star schema, one for the change feed's dimensions and one per batch.
    assert store.version == 5
    compact_fact(store)
    assert sorted(collect_rows(store.read(FACT), "record_id")) == [
        (record_id,) for record_id in range(4, 1001)
    ]
    # Publishing, merging and compaction each write a row once.
    files = (tmp_path / FACT).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) < 3050


def test_only_first_merge_batch_scans_full_fact_table(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    landed_records = [record(discharge_year=year) for year in (2020, 2021, 2022)]
    publish_star(store, create_input_df(spark, landed_records), audit=False)
    original_ids = sorted(collect_rows(store.read(FACT), "record_id", "encounter_id"))
    changes = [
        make_change(1, 1, "replace", "2024-01-01", total_costs=11),
        make_change(2, 1, "replace", "2024-02-01", total_costs=12),
        make_change(3, 3, "replace", "2024-02-02", total_costs=13),
    ]
    with unreadable_after(
        store, RECORD_VERSIONS.name, f"{FACT}/*/discharge_year=2021/*.parquet"
    ):
        merge_changes(store, create_input_df(spark, changes, CHANGES))
    assert dict(collect_rows(store.read(FACT), "record_id", "total_costs")) == {
        1: 12,
        2: 100,
        3: 13,
    }
    assert (
        sorted(collect_rows(store.read(FACT), "record_id", "encounter_id"))
        == original_ids
    )


def test_merge_handles_duplicate_null_and_reinserted_record_ids(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a warehouse")
    publish_star(store, create_input_df(spark, EDGE_CASE_ID_RECORDS), audit=False)
    old_cost_by_id = dict(collect_rows(store.read(FACT), "encounter_id", "total_costs"))
    merge_changes(store, create_input_df(spark, [], CHANGES))
    merge_changes(store, create_input_df(spark, EDGE_CASE_ID_CHANGES, CHANGES))
    merged_rows = collect_rows(store.read(FACT), "total_costs", "encounter_id")
    new_and_old_costs = sorted(
        (cost, old_cost_by_id.get(encounter_id)) for cost, encounter_id in merged_rows
    )
    assert new_and_old_costs == [(4, 4), (20, 1), (20, 2), (30, None)]


def test_published_merged_and_compacted_fact_files_use_zstd(spark, store, tmp_path):
    merge_changes(store, create_input_df(spark, EARLY_CHANGES, CHANGES))
    compact_fact(store)
    footers = map(pq.read_metadata, tmp_path.glob(f"*/{FACT}/**/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_stored_staging_excludes_rows_landed_after_publish(spark, tmp_path):
    data_dir = tmp_path / "landed data"
    store = TableStore(spark, tmp_path / "out")
    write_input_rows(data_dir, DISCHARGES, LANDED_RECORDS)
    publish_discharges(store, str(data_dir), audit=False)
    write_input_rows(data_dir, DISCHARGES, LANDED_RECORDS)
    assert TableStore(spark, store.root).read(STAGING).count() == len(LANDED_RECORDS)


def test_resume_build_rejects_published_star(spark, store):
    with pytest.raises(LoadRefused, match="no build to resume"):
        resume_build(store, create_input_df(spark, LANDED_RECORDS))


def test_merge_ignores_stale_and_replayed_changes_after_compaction(spark, store):
    merge_changes(store, create_input_df(spark, LATE_CHANGES, CHANGES))
    compact_fact(store)
    assert collect_fact_rows(store) == [(2, 5, "Birch", 22)]
    merge_changes(
        store, create_input_df(spark, EARLY_CHANGES + LATE_CHANGES[1:], CHANGES)
    )
    assert collect_fact_rows(store) == [
        (2, 5, "Birch", 22),
        (4, 3, "Alder General", 14),
    ]
    assert len(set(collect_rows(store.read(FACT), "encounter_id"))) == 2


@pytest.mark.parametrize(
    "feeds",
    [(EARLY_CHANGES, LATE_CHANGES, LATE_CHANGES), (LATE_CHANGES, EARLY_CHANGES)],
)
def test_summary_ignores_batch_order_and_replays_and_drops_empty_groups(
    spark, tmp_path, feeds
):
    store = TableStore(spark, tmp_path)
    SPEND_SUMMARY.start(store, create_input_df(spark, LANDED_RECORDS))
    for feed in feeds:
        SPEND_SUMMARY.catch_up(store, create_input_df(spark, feed, CHANGES))
    assert sorted(collect_rows(SPEND_SUMMARY.read(store))) == [
        ("Alder General", 2022, "Medicare", 1, 14, 2, 0),
        ("Birch", 2022, "Medicare", 1, 22, 2, 0),
    ]


def test_backlog_batches_share_one_summary_baseline_scan(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    summary_name = SPEND_SUMMARY.name
    SPEND_SUMMARY.start(store, create_input_df(spark, LANDED_RECORDS))
    with unreadable_after(store, summary_name, f"{summary_name}_baseline/**/*.parquet"):
        SPEND_SUMMARY.catch_up(
            store, create_input_df(spark, EARLY_CHANGES + LATE_CHANGES, CHANGES)
        )
    totals = collect_rows(SPEND_SUMMARY.read(store), "facility_name", "total_costs")
    assert sorted(totals) == [("Alder General", 14), ("Birch", 22)]
    assert store.version == 3


def test_backlog_summary_matches_monthly_updates_with_edge_case_record_ids(
    spark, tmp_path
):
    large_id = 5 * RECORDS_PER_RANGE
    landed_records = [
        *EDGE_CASE_ID_RECORDS,
        record(record_id=large_id),
        record(record_id=-large_id),
    ]
    changes = [*EDGE_CASE_ID_CHANGES, make_change(5, -large_id, "void", "2024-03-03")]
    monthly_feeds = [
        [change for change in changes if change["received_at"].month == month]
        for month in (1, 2, 3)
    ]

    def build_summary(store_name: str, feeds: list[list[dict]]):
        store = TableStore(spark, tmp_path / store_name)
        SPEND_SUMMARY.start(store, create_input_df(spark, landed_records))
        for feed in feeds:
            SPEND_SUMMARY.catch_up(store, create_input_df(spark, feed, CHANGES))
        return SPEND_SUMMARY.read(store)

    assert_results_equal(
        build_summary("backlog", [[], changes]), build_summary("months", monthly_feeds)
    )


def test_backlog_populates_initially_empty_summary(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    SPEND_SUMMARY.start(store, create_input_df(spark, []))
    SPEND_SUMMARY.catch_up(
        store, create_input_df(spark, EARLY_CHANGES + LATE_CHANGES, CHANGES)
    )
    assert sorted(collect_rows(SPEND_SUMMARY.read(store), "total_costs")) == [
        (14,),
        (22,),
    ]


def test_dimension_upsert_preserves_ids_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    upserted = queries.dimension_upsert(spark, awkward_data, str(tmp_path)).toArrow()
    assert_results_equal(
        upserted.drop_columns(["id_before", "id_after"]),
        run_sql(SQL["upserted_members"], awkward_data),
    )
    assert (
        len(set(collect_rows(upserted, "table_name", "id_after"))) == upserted.num_rows
    )
    for status, id_before, id_after in collect_rows(
        upserted, "status", "id_before", "id_after"
    ):
        assert id_after > 0 and id_before == (
            None if status == "inserted" else id_after
        )

    rerun_df = upsert_changed_members(
        TableStore(spark, tmp_path), CHANGES.read(spark, awkward_data)
    )
    assert collect_rows(rerun_df, "status") == [("unchanged",)] * upserted.num_rows
