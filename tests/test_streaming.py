"""Streams must give the same result however their input arrives and wherever they are stopped."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    INPUT_TABLES,
    Stopped,
    assert_results_equal,
    make_change,
    make_extract_lines,
    write_input_rows,
    parse_utc_timestamp,
    record,
    collect_rows,
    run_sql,
)
from wardstar.crosscheck import load_sql_statements
from wardstar.plans.parts import RECORDS_PER_RANGE
from wardstar.plans.upkeep import compact
from wardstar.sources.store import TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES, EXTRACT_FILES, EXTRACT_LINES
from wardstar.streaming import extracts, monitors, queries

SQL = load_sql_statements()

STREAM_SOURCES = {
    queries.stream_extract_load: EXTRACT_LINES,
    queries.stream_fact_upsert: CHANGES,
    queries.stream_facility_scorecard: CHANGES,
    queries.stream_daily_intake: CHANGES,
    queries.stream_cost_alerts: CHANGES,
    queries.stream_reporting_gaps: CHANGES,
}


def make_failing_commit(after_committing: bool):
    """A `TableStore.commit` that kills the job just before or just after it takes effect."""
    commit = TableStore.commit

    def die(store, **changes):
        if after_committing:
            commit(store, **changes)
        raise Stopped

    return die


@pytest.mark.parametrize("query", STREAM_SOURCES, ids=lambda query: query.__name__)
def test_shuffled_arrival_and_crashes_do_not_alter_the_result(
    spark, awkward_data, tmp_path, monkeypatch, query
):
    feed = STREAM_SOURCES[query]
    for table in set(INPUT_TABLES) - {feed}:
        write_input_rows(tmp_path, table, pq.read_table(table.path(awkward_data)))
    rows = pq.read_table(feed.path(awkward_data))
    first, second = np.array_split(
        np.random.default_rng(8).permutation(rows.num_rows), 2
    )

    def run():
        return query(spark, str(tmp_path), str(tmp_path / "out"))

    write_input_rows(tmp_path, feed, rows.take(first))
    run()
    write_input_rows(tmp_path, feed, rows.take(second))
    for after_committing in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(TableStore, "commit", make_failing_commit(after_committing))
            run()
    assert_results_equal(run(), run_sql(SQL[query.__name__], awkward_data))


def test_a_late_change_splits_or_closes_the_gap_it_falls_in(spark, tmp_path):
    def gaps_after(*days: str) -> list[tuple]:
        write_input_rows(
            tmp_path,
            CHANGES,
            [make_change(int(day[-2:]), 1, "add", day) for day in days],
        )
        gaps = queries.stream_reporting_gaps(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted((start.day, end.day) for _, start, end in collect_rows(gaps))

    assert gaps_after("2024-01-01", "2024-01-08", "2024-01-30") == [(8, 30)]
    assert gaps_after("2024-01-20") == [(8, 20), (20, 30)]
    assert gaps_after("2024-01-25") == [(8, 20)]


def test_a_running_stream_counts_a_redelivered_change_once(spark, tmp_path):
    deliveries = [
        make_change(1, 1, "add", "2024-01-01T23:30"),
        make_change(2, 1, "void", "2024-01-01", "2024-03-01"),
    ]
    write_input_rows(tmp_path, CHANGES, deliveries[:1])
    store = TableStore(spark, tmp_path / "out")
    stream = monitors.start_daily_intake(
        CHANGES.stream(spark, str(tmp_path)), store, every="1 second"
    )
    try:
        stream.processAllAvailable()
        write_input_rows(tmp_path, CHANGES, deliveries[:1])
        stream.processAllAvailable()
        compact(store, monitors.COUNTED_CHANGES, "change_id", at_once=2)
        write_input_rows(tmp_path, CHANGES, deliveries)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_rows(store.read(monitors.DAILY_INTAKE)) == [
        (parse_utc_timestamp("2024-01-01").date(), "North", 2, 1, 1, 0, 1)
    ]


def test_a_stream_whose_checkpoint_is_lost_fails_instead_of_skipping_batches(
    spark, tmp_path
):
    write_input_rows(tmp_path, CHANGES, [make_change(1, 1, "add", "2024-01-01")])
    TableStore(spark, tmp_path / "out").commit(notes={"daily_intake.last_batch": 5})
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        queries.stream_daily_intake(spark, str(tmp_path), str(tmp_path / "out"))


def test_alerts_are_the_same_when_the_limits_cannot_be_broadcast(
    spark, small_data, no_broadcasts
):
    expected = run_sql(SQL["stream_cost_alerts"], small_data)
    assert_results_equal(queries.stream_cost_alerts(spark, small_data), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_fact_upsert,
        queries.stream_facility_scorecard,
        queries.stream_reporting_gaps,
    ],
)
def test_a_batch_of_one_record_reads_and_rewrites_only_its_own_parts(
    spark, tmp_path, query
):
    def site(number: int) -> dict:
        return {"facility_name": f"Site {number}", "permanent_facility_id": number}

    def parts_after(day: int, numbers: range) -> set[str]:
        made = f"2024-01-{day:02}"
        feed = [
            make_change(day, n * RECORDS_PER_RANGE, "replace", made, **site(n))
            for n in numbers
        ]
        write_input_rows(tmp_path, CHANGES, feed)
        query(spark, str(tmp_path), str(tmp_path / "out"))
        store = TableStore(spark, tmp_path / "out")
        return {path for files in store.tables.values() for path in store.paths(files)}

    landed = [record(record_id=n * RECORDS_PER_RANGE, **site(n)) for n in range(5)]
    write_input_rows(tmp_path, DISCHARGES, landed)
    first = parts_after(1, range(5))
    second = parts_after(2, range(1))
    assert len(first) == len(second) and len(second - first) <= 2 < len(first & second)

    # Damage all other parts, to prove that the next batch does not open them.
    for path in first & second:
        if not path.endswith("/part=0"):
            next(Path(path).glob("*.parquet")).write_bytes(b"made-up damage")
    assert len(parts_after(3, range(1)) - second) == len(second - first)


def test_the_extract_load_merges_its_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extracts, "compact", partial(compact, at_once=2))
    write_input_rows(tmp_path, EXTRACT_FILES, [])
    for number in range(4):
        write_input_rows(
            tmp_path, EXTRACT_LINES, make_extract_lines(number, [record(), "cut off"])
        )
        loaded = queries.stream_extract_load(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert (
        collect_rows(loaded, "staged_rows", "malformed_lines", "encounters")
        == [(1, 1, 1)] * 4
    )
    tables = TableStore(spark, tmp_path / "out").tables.values()
    assert [len(files.folders) for files in tables] == [1, 1, 1]
