"""Compaction for tables that gain a folder with every batch."""

from dataclasses import replace

from wardstar.model.loading import write_fact
from wardstar.schemas import FACT, MERGED_FACT_SCHEMA
from wardstar.sources.store import TableStore

FOLDERS_PER_MERGE = 16


def _digit_sum(number: int, base: int) -> int:
    return number and number % base + _digit_sum(number // base, base)


def compact(
    store: TableStore,
    name: str,
    key: str | None = None,
    at_once: int = FOLDERS_PER_MERGE,
) -> None:
    """Compact a table's recent folders once `at_once` have accumulated, sorting by `key` if given.

    Compaction is tiered: `at_once` folders in one tier merge into one folder in the next. Both the
    folder count and write amplification therefore grow logarithmically with the number of batches.
    """
    table = store.tables[name]
    if len(table.folders) - _digit_sum(table.compacted, at_once) < at_once:
        return
    num_retained = _digit_sum(table.compacted + 1, at_once) - 1
    df = store.read_files(replace(table, folders=table.folders[num_retained:]))
    merged = store.write(name, df.orderBy(key) if key else df.hint("rebalance"))
    folders = [*table.folders[:num_retained], *merged.folders]
    store.commit([replace(table, folders=folders, compacted=table.compacted + 1)])


def compact_fact(store: TableStore) -> None:
    """Rewrite the entire fact table to compact the small files left by repeated merges."""
    store.commit([write_fact(store.read(FACT, MERGED_FACT_SCHEMA), store)])
