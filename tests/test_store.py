"""Tests for atomic multi-table commits and shared scratch storage."""

from types import SimpleNamespace

import pytest

from tests.support import collect_rows
from wardstar.plans.upkeep import compact
from wardstar.sources.scratch import CHECKPOINT_SETTING, materialize, make_scratch_path
from wardstar.sources.store import MissingTable, TableStore


def create_numbers_df(spark, *values):
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({', '.join(map(str, values))})) AS n"
    )


def content(store, table_name):
    return sorted(n for (n,) in collect_rows(store.read(table_name), "n"))


def test_written_tables_become_visible_atomically_on_commit(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    files = [
        writer.write("a", create_numbers_df(spark, 1)),
        writer.write("b", create_numbers_df(spark, 2)),
    ]
    with pytest.raises(MissingTable):
        TableStore(spark, tmp_path).read("a")

    writer.commit(files, notes={"step": 1})
    reader = TableStore(spark, tmp_path)
    assert (content(reader, "a"), content(reader, "b"), reader.notes) == (
        [1],
        [2],
        {"step": 1},
    )


def test_reader_keeps_its_snapshot_after_new_commit(spark, tmp_path):
    writer = TableStore(spark, tmp_path)
    writer.save("a", create_numbers_df(spark, 1))
    reader = TableStore(spark, tmp_path)
    writer.save("a", create_numbers_df(spark, 2))
    assert (content(reader, "a"), content(writer, "a")) == ([1], [2])
    assert writer.unused_folders() == reader.paths(reader.tables["a"])


def test_stale_writer_cannot_commit(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit(notes={"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit(notes={"by": "second"})
    assert TableStore(spark, tmp_path).notes == {"by": "first"}


def test_partitioned_append_handles_null_partitions_and_empty_batches(spark, tmp_path):
    store = TableStore(spark, tmp_path / "with space")
    for values in ((1, 2), (0,), (3,)):
        batch_df = (
            create_numbers_df(spark, *values)
            .filter("n > 0")
            .selectExpr("n", "nullif(n % 2, 0) AS part")
        )
        store.commit(append=[store.write("a", batch_df, ["part"])])
    assert sorted(collect_rows(store.read("a"))) == [(1, 1), (2, None), (3, 1)]


def test_compaction_limits_folder_count_and_write_amplification(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    folder_history = []
    for value in range(12):
        store.commit(append=[store.write("a", create_numbers_df(spark, value))])
        compact(store, "a", "n", at_once=3)
        folder_history.append(store.tables["a"].folders)
    assert list(map(len, folder_history)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    assert (
        folder_history[7][0] == folder_history[2][0]
        and folder_history[11][0] == folder_history[8][0]
    )
    assert content(TableStore(spark, tmp_path), "a") == list(range(12))


def test_sorted_table_is_read_back_in_order(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.save(
        "a", spark.range(5000).repartitionByRange(5, "id").sortWithinPartitions("id")
    )
    assert collect_rows(store.read_in_order("a")) == [(n,) for n in range(5000)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(create_numbers_df(spark, 1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        make_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
