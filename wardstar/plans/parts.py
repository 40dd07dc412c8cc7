"""Partitioned tables in which a batch reads and overwrites only the partitions it affects.

Each partition is a single folder, so a table never has more folders than partitions, and
superseded rows are not retained.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from wardstar.operators.key_filter import BloomFilter
from wardstar.operators.versions import RECORD_KEY
from wardstar.sources.files import HadoopFolder
from wardstar.sources.scratch import materialize
from wardstar.sources.store import TableFiles, TableStore

RECORDS_PER_RANGE = 1 << 16

_RECORD_PARTS = 4096
_KEY_PARTS = 32


def _parse_part_number(folder: str) -> int:
    return int(folder.rpartition("part=")[2])


@dataclass(frozen=True)
class PartedTable:
    """A partitioned table, defined by its `name`, sort `key` and SQL partition expression `part`."""

    name: str
    key: str
    part: str

    @classmethod
    def by_record(cls, name: str) -> "PartedTable":
        """Partition record id ranges round-robin, so that recent records span few partitions."""
        return cls(
            name,
            RECORD_KEY,
            f"pmod({RECORD_KEY} div {RECORDS_PER_RANGE}, {_RECORD_PARTS})",
        )

    @classmethod
    def by_hash(cls, name: str, key: str) -> "PartedTable":
        """Hash-partition by `key`. Suited to tables with few rows per key."""
        return cls(name, key, f"pmod(xxhash64({key}), {_KEY_PARTS})")

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", zeroifnull(expr(self.part)))

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the partition numbers of the given rows."""
        return {
            row.part
            for row in self._with_part(rows).select("part").distinct().collect()
        }

    def excerpt(self, store: TableStore, keys: DataFrame) -> DataFrame:
        """Materialize rows matching `keys` for `read`. May include Bloom filter false positives."""
        rows = self.read(store, self.parts_of(keys), like=keys)
        return materialize(self._with_part(BloomFilter(keys, self.key).passing(rows)))

    def read(
        self,
        store: TableStore,
        partitions: Collection[int],
        like: DataFrame,
        excerpt: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given partitions, from `excerpt` instead of the full table if it is provided.

        Before the table's first commit, returns an empty DataFrame with the schema of `like`.
        """
        if self.name not in store:
            return like.limit(0)
        if excerpt is not None:
            return excerpt.filter(col("part").isin(list(partitions))).drop("part")
        table = store.tables[self.name]
        folders = [
            folder
            for folder in table.folders
            if _parse_part_number(folder) in partitions
        ]
        return store.read_files(replace(table, folders=folders))

    def write(
        self, store: TableStore, rows: DataFrame, partitions: Collection[int] = ()
    ) -> TableFiles:
        """Write `rows` to replace `partitions`. Returns all table files for the caller to commit."""
        rebalanced_df = self._with_part(rows).hint("rebalance", "part")
        new_files = store.write(
            self.name, rebalanced_df.sortWithinPartitions("part", self.key), ["part"]
        )
        entries = HadoopFolder(store.spark, store.paths(new_files)[0]).names()
        new_folders = [
            f"{new_files.folders[0]}/{name}"
            for name in entries
            if name.startswith("part=")
        ]
        old_folders = store.tables[self.name].folders if self.name in store else ()
        retained_folders = [
            folder
            for folder in old_folders
            if _parse_part_number(folder) not in partitions
        ]
        return TableFiles(
            self.name,
            rows.schema.toNullable().toDDL(),
            [*retained_folders, *new_folders],
        )
