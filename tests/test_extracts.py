"""Tests for CSV ingestion. The edge-case values and malformed lines are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    csv_line,
    make_extract_lines,
    create_input_df,
    get_physical_plan,
    record,
    collect_rows,
    count_shuffled_rows,
)
from wardstar.model.dimensions import DIMENSIONS
from wardstar.plans.build import build_warehouse, run_end_to_end
from wardstar.schemas import FACT, MALFORMED_LINES, STAGING, TEXT_COLUMNS
from wardstar.session import get_spark_session
from wardstar.sources.exports import read_export
from wardstar.sources.extracts import data_lines, ingest_extracts, parse_lines
from wardstar.sources.store import TableStore
from wardstar.sources.tables import EXTRACT_LINES

HEADER = ",".join(TEXT_COLUMNS)


def generate_fuzzed_records(count: int, alphabet: str) -> list[dict]:
    rng = random.Random(3)

    def random_value() -> str | None:
        return (
            None
            if rng.random() < 0.15
            else "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
        )

    return [{name: random_value() for name in TEXT_COLUMNS} for _ in range(count)]


def sparing_line(row: dict) -> str:
    """Format the record as a CSV line with minimal quoting."""

    def format_field(value: str | None) -> str:
        if value == "" or set(value or "") & set('",\r\n'):
            return '"' + value.replace('"', '""') + '"'
        return value or ""

    return ",".join(map(format_field, row.values()))


def count_records(rows: list[dict]) -> Counter:
    return Counter(tuple(row[name] for name in TEXT_COLUMNS) for row in rows)


@pytest.mark.parametrize("render", [csv_line, sparing_line])
def test_parse_lines_preserves_raw_values(spark, render):
    rows = [
        *generate_fuzzed_records(1500, '"",, \t\\#\'a0é\U0001f3e5\x00\x01\u2028'),
        dict.fromkeys(TEXT_COLUMNS),
    ]
    parsed_df = parse_lines(
        data_lines(
            create_input_df(
                spark, make_extract_lines(1, map(render, rows)), EXTRACT_LINES
            )
        )
    )
    assert Counter(collect_rows(parsed_df, *TEXT_COLUMNS)) == count_records(rows)


def test_long_field_with_quotes_is_not_truncated(spark):
    description = 'a "quoted", word ' * 50_000
    lines_df = create_input_df(
        spark,
        make_extract_lines(1, [record(ccsr_procedure_description=description)]),
        EXTRACT_LINES,
    )
    assert collect_rows(
        parse_lines(data_lines(lines_df)), "ccsr_procedure_description"
    ) == [(description,)]


def test_malformed_lines_keep_raw_text_and_have_null_fields(spark):
    valid_line = csv_line(record())
    malformed_lines = [
        "",
        "-- page 2 --",
        valid_line + ",",
        valid_line[valid_line.index(",") + 1 :],
        valid_line[:-1],
        valid_line + "\r",
        valid_line + "\n",
    ]
    parsed_df = parse_lines(
        data_lines(
            create_input_df(
                spark, make_extract_lines(1, malformed_lines), EXTRACT_LINES
            )
        )
    )
    assert collect_rows(parsed_df, "well_formed", "line_text", "gender") == [
        (False, line, None) for line in malformed_lines
    ]


@pytest.mark.parametrize("split_size", ["4k", "128m"])
def test_ingest_skips_only_first_line_of_each_file(
    spark, configured, tmp_path, split_size
):
    rows = [record(total_costs=i) for i in range(60)]
    lines = [csv_line(row) for row in rows]
    files = {
        "large (final).csv": "\n".join([HEADER, *lines[:50], "", 'cut off,"here'])
        + "\n",
        "header like a record.csv": "\n".join([lines[0], *lines[50:55]]),
        "windows.csv": "\r\n".join(["\ufeffheader", *lines[55:58]]) + "\r\n",
        "blank header.csv": "\n".join(["", *lines[58:]]),
        "header only.csv": HEADER,
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    store = TableStore(spark, tmp_path / "out")
    with configured({"spark.sql.files.maxPartitionBytes": split_size}):
        staging_df = ingest_extracts(store, str(tmp_path / "in"))

    assert Counter(collect_rows(staging_df)) == count_records(rows)
    malformed_rows = sorted(collect_rows(store.read(MALFORMED_LINES)))
    assert [text for _, text in malformed_rows] == ["", 'cut off,"here']
    assert all("large" in source for source, _ in malformed_rows)


def test_ingest_overwrites_existing_staging_table(spark, tmp_path):
    store = TableStore(spark, tmp_path / "out")
    (tmp_path / "first.csv").write_text(f"{HEADER}\nbroken\n")
    (tmp_path / "second.csv").write_text(f"{HEADER}\n{csv_line(record())}\n")
    row_counts = []
    for name in ("first.csv", "second.csv"):
        ingest_extracts(store, str(tmp_path / name))
        row_counts.append(
            (store.read(STAGING).count(), store.read(MALFORMED_LINES).count())
        )
    assert row_counts == [(0, 1), (1, 0)]


def test_ingest_works_in_reused_session_with_cluster_config(
    spark, configured, tmp_path
):
    (tmp_path / "in.csv").write_text(f"{HEADER}\n{csv_line(record())}\n")
    with configured({"spark.sql.session.timeZone": "UTC"}):
        reused_session = get_spark_session(settings={"spark.executor.cores": "3"})
        assert (
            ingest_extracts(
                TableStore.at(reused_session), str(tmp_path / "in.csv")
            ).count()
            == 1
        )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_export_preserves_multiline_values_across_splits(
    spark, configured, tmp_path, ending
):
    rows = [
        *generate_fuzzed_records(1000, '"", \\#aé\x00\r\n\n'),
        record(ccsr_procedure_description="over\r\nseveral, splits\n" * 1000),
        *(record(total_costs=i) for i in range(100)),
        dict.fromkeys(TEXT_COLUMNS),
    ]
    text = ending.join([f'"two\nlines",{HEADER}', *map(sparing_line, rows), "", ""])
    (tmp_path / "export.csv").write_bytes(text.encode())
    with configured({"spark.sql.files.maxPartitionBytes": "4k"}):
        assert Counter(
            collect_rows(read_export(spark, str(tmp_path)))
        ) == count_records(rows)


def test_export_of_single_line_records_is_read_in_parallel_without_shuffle(
    spark, configured, tmp_path
):
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, *[csv_line(record())] * 200])
    )
    with configured({"spark.sql.files.maxPartitionBytes": "4k"}):
        export_df = read_export(spark, str(tmp_path))
    partition_sizes = Counter(
        collect_rows(export_df.selectExpr("spark_partition_id()"))
    )
    assert (
        "Exchange" not in get_physical_plan(export_df)
        and partition_sizes.total() == 200
        and len(partition_sizes) > 8
    )


@pytest.mark.parametrize("split_size", ["16k", "128m"])
def test_only_multiline_records_are_shuffled(spark, configured, tmp_path, split_size):
    rows = [record(total_costs=i) for i in range(1000)]
    for row in rows[::50]:
        row["ccsr_procedure_description"] = "a note\nover three\nlines"
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *map(csv_line, rows)]))
    settings = {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(settings):
        export_df = read_export(spark, str(tmp_path))
    assert Counter(map(tuple, export_df.collect())) == count_records(rows)
    assert 20 <= count_shuffled_rows(export_df) <= 60


def test_records_spanning_splits_are_reassembled_without_broadcast(
    spark, configured, no_broadcasts, tmp_path
):
    rows = [*generate_fuzzed_records(300, '"", a\r\n'), *[record()] * 50]
    (tmp_path / "export.csv").write_bytes(
        "\n".join([HEADER, *map(csv_line, rows)]).encode()
    )
    with configured({"spark.sql.files.maxPartitionBytes": "4k"}):
        assert Counter(
            collect_rows(read_export(spark, str(tmp_path)))
        ) == count_records(rows)


@pytest.mark.parametrize("load", [run_end_to_end, build_warehouse])
def test_load_compresses_staging_with_zstd(spark, tmp_path, load):
    (tmp_path / "in.csv").write_text(f"{HEADER}\n{csv_line(record())}\n")
    load(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    staging_df = TableStore(spark, tmp_path / "out").read(STAGING)
    (file,) = staging_df.inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert Counter(collect_rows(staging_df)) == count_records([record()])


@pytest.mark.parametrize(
    "rows, encounters", [([], 0), ([record(), record(), record(facility_name=None)], 2)]
)
def test_run_summary_does_not_rescan_staging_or_fact(spark, tmp_path, rows, encounters):
    (tmp_path / "in.csv").write_text("\n".join([HEADER, *map(csv_line, rows)]))
    summary_df = run_end_to_end(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert not any(
        f"/{name}/" in file
        for file in summary_df.inputFiles()
        for name in (STAGING, FACT)
    )
    assert get_physical_plan(summary_df, "simple").count("Exchange") == len(DIMENSIONS)
    row_counts = dict(collect_rows(summary_df, "output_name", "total_rows"))
    assert len(row_counts) == 28
    assert (row_counts[STAGING], row_counts[FACT]) == (len(rows), encounters)
    assert (row_counts["row_counts"], row_counts["facility_scorecard"]) == (2, 0)


def test_read_export_fails_on_extra_field_or_unclosed_quote(spark, tmp_path):
    (tmp_path / "ragged.csv").write_text(
        f"{HEADER}\n{csv_line(record())},one too many\n"
    )
    with pytest.raises(SparkRuntimeException, match="Malformed record in .*ragged.csv"):
        TableStore.at(spark).write(
            STAGING, read_export(spark, str(tmp_path / "ragged.csv"))
        )
    (tmp_path / "cut.csv").write_text(f"{HEADER}\n{csv_line(record())[:-1]}\n")
    with pytest.raises(ValueError, match="never closed in .*cut.csv"):
        read_export(spark, str(tmp_path / "cut.csv"))
