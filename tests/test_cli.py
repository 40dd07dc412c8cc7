"""End-to-end CLI tests, from CSV input to stored reports."""

import pytest

from tests.support import (
    make_change,
    csv_line,
    make_extract_lines,
    write_input_rows,
    make_extract_file_row,
    record,
    make_records,
    collect_rows,
)
from wardstar.cli import main
from wardstar.plans.build import POST_BUILD_CHECKS, STAR_TABLES
from wardstar.plans.reporting import HEADLINE_METRICS
from wardstar.reports.catalog import REPORTS
from wardstar.schemas import FACT, MALFORMED_LINES, STAGING
from wardstar.sources.store import TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES, EXTRACT_FILES, EXTRACT_LINES


@pytest.fixture
def wardstar(spark):
    """Yield a CLI runner that uses the test Spark session, then restore the session time zone."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield lambda *args: main([str(arg) for arg in args])
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


@pytest.fixture
def csv(tmp_path):
    rows = [
        *make_records(3),
        *make_records(2, facility_name="Birch"),
        record(total_costs="see note"),
    ]
    path = tmp_path / "discharges.csv"
    path.write_text("\n".join(["header", *map(csv_line, rows)]))
    return path


def test_build_then_analyse_one_group_with_threshold_override(
    spark, wardstar, csv, tmp_path, capsys
):
    warehouse = tmp_path / "warehouse"
    reports = tmp_path / "reports"
    assert wardstar("build", csv, warehouse) == 0
    assert set(TableStore(spark, warehouse).tables) == {
        STAGING,
        MALFORMED_LINES,
        *STAR_TABLES,
        *POST_BUILD_CHECKS,
    }

    threshold_override = "regional_market_share.min_cases=2"
    assert (
        wardstar(
            "analyse",
            warehouse,
            "--group",
            "market",
            "--set",
            threshold_override,
            "--output",
            reports,
        )
        == 0
    )
    report_store = TableStore(spark, reports)
    assert set(report_store.tables) == {
        report.name for report in REPORTS if report.group == "market"
    }
    assert collect_rows(
        report_store.read_in_order("regional_market_share"), "market_share_pct"
    ) == [(60.0,), (40.0,)]
    assert report_store.read("regional_market_leaders").isEmpty()

    capsys.readouterr()
    assert wardstar("show", warehouse, MALFORMED_LINES) == 0
    assert wardstar("show", reports, "regional_market_share") == 0
    assert (
        wardstar(
            "sql", warehouse, "SELECT sum(total_costs) FROM fact_hospital_encounter"
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Birch" in stdout and "500.00" in stdout


def test_run_without_validation_stores_star_schema_and_all_reports(
    spark, wardstar, csv, tmp_path
):
    assert wardstar("run", csv, tmp_path / "out", "--no-validate") == 0
    expected = {STAGING, *STAR_TABLES, *(report.name for report in REPORTS)}
    assert set(TableStore(spark, tmp_path / "out").tables) == expected


@pytest.mark.parametrize("command", ["build", "run"])
def test_rejected_load_exits_with_error_and_commits_nothing(
    spark, wardstar, csv, tmp_path, caplog, command
):
    assert wardstar(command, csv, tmp_path / "out", "--strict") == 1
    assert "bad_amount_rows" in caplog.text
    assert TableStore(spark, tmp_path / "out").version == 0


def test_missing_warehouse_exits_with_error(wardstar, tmp_path):
    assert wardstar("validate", tmp_path) == 1
    write_input_rows(tmp_path, CHANGES, [])
    assert wardstar("merge", tmp_path, tmp_path / "nowhere") == 1


def test_query_writes_results_to_output_directory(spark, wardstar, tmp_path):
    write_input_rows(tmp_path, DISCHARGES, make_records(2))
    for name in ("row_counts", "hospital_history"):
        assert wardstar("query", tmp_path, name, "--output", tmp_path / "out") == 0
    assert set(TableStore(spark, tmp_path / "out").tables) == {
        "row_counts",
        "hospital_history",
    }


def test_publish_append_merge_and_validate(spark, wardstar, tmp_path):
    write_input_rows(tmp_path, DISCHARGES, make_records(2))
    write_input_rows(tmp_path, EXTRACT_FILES, [make_extract_file_row(1, "2024-01-01")])
    write_input_rows(
        tmp_path,
        EXTRACT_LINES,
        make_extract_lines(1, make_records(2, facility_name="Birch")),
    )
    write_input_rows(tmp_path, CHANGES, [make_change(1, 1, "void", "2024-01-01")])
    for command in ("publish", "append", "merge"):
        assert wardstar(command, tmp_path, tmp_path / "out") == 0
    assert wardstar("validate", tmp_path / "out") == 0

    store = TableStore(spark, tmp_path / "out")
    assert set(HEADLINE_METRICS) < set(store.tables)
    assert dict(collect_rows(store.read("row_counts"))) == {
        "Staging Table": 4,
        "Fact Table": 3,
    }


def test_resume_compact_audit_and_list_unused_files(spark, wardstar, tmp_path, capsys):
    warehouse = tmp_path / "out"
    write_input_rows(tmp_path, DISCHARGES, make_records(2, discharge_year=None))
    write_input_rows(tmp_path, CHANGES, [make_change(1, 1, "void", "2024-01-01")])
    assert wardstar("resume", tmp_path, warehouse) == 0
    initial_store = TableStore(spark, warehouse)
    assert wardstar("merge", tmp_path, warehouse, "--fold") == 0
    assert wardstar("audit", warehouse) == 0
    assert wardstar("show", warehouse, FACT) == 0

    capsys.readouterr()
    assert wardstar("unused", warehouse) == 0
    unused_paths = set(capsys.readouterr().out.splitlines())
    compacted_store = TableStore(spark, warehouse)
    assert unused_paths.issuperset(initial_store.paths(initial_store.tables[FACT]))
    assert all(
        unused_paths.isdisjoint(compacted_store.paths(files))
        for files in compacted_store.tables.values()
    )
    assert collect_rows(compacted_store.read(FACT), "record_id", "discharge_year") == [
        (2, None)
    ]
