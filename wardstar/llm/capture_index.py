"""A two-level sorted index of text lines, modelled on the ZipNum indexes of web archives.

Lines are range-partitioned into sorted shards. A shard, `*.cdx.gz`, is a series of independently
compressed blocks, and its sparse index, `*.cdx.gz.idx`, stores each block's offset, size and first
line. A prefix lookup binary-searches the shards' first lines, then the sparse index, and reads only
the candidate blocks. Lines are printable ASCII, so Spark and Python agree on their sort order.
"""

import gzip
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardstar.llm.storage import SharedFolder, make_unique_filename
from wardstar.llm.tasks import map_rows, spread
from wardstar.sources.scratch import materialize

LINES_PER_BLOCK = 256
LINES_PER_SHARD = 4 << 20
MAX_SHARDS = 10_000

_SHARDS_SCHEMA = pa.schema({"shard": pa.string(), "first_line": pa.string()})
_BLOCK_READS_SCHEMA = pa.schema(
    {
        "prefix": pa.string(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)
_MATCHES_SCHEMA = pa.schema({"prefix": pa.string(), "line": pa.string()})
_PREFIX_END_SENTINEL = "\x7f"
_BLOCK_READS_PER_TASK = 1 << 15


class BlockLocation(NamedTuple):
    """The shard and byte range of a compressed block."""

    shard: str
    offset: int
    size: int


def _write_shard(
    folder: SharedFolder, lines_per_block: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    lines = (row["line"] for row in rows)
    if not (block := list(islice(lines, lines_per_block))):
        return
    filename = make_unique_filename(".cdx.gz")
    first_line = block[0]
    with folder.create(filename) as shard_file, folder.create(
        f"{filename}.idx"
    ) as index_file:
        while block:
            compressed = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
            )
            index_file.write(
                f"{shard_file.tell()} {len(compressed)} {block[0]}\n".encode()
            )
            shard_file.write(compressed)
            block = list(islice(lines, lines_per_block))
    yield filename, first_line


def write_index(
    lines: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index the `line` column. The `shards` table is written last and commits the index."""
    spark = lines.sparkSession
    n_shards = max(
        lines.count() // LINES_PER_SHARD, spark.sparkContext.defaultParallelism
    )
    sorted_lines = lines.repartitionByRange(
        min(n_shards, MAX_SHARDS), "line"
    ).sortWithinPartitions("line")
    write_shard = partial(_write_shard, SharedFolder(spark, folder), lines_per_block)
    map_rows(sorted_lines, write_shard, _SHARDS_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def _find_prefix_range(first_lines: list[str], prefix: str) -> slice:
    """Return the slice of shards or blocks that may contain the prefix, given their first lines."""
    start = max(bisect_left(first_lines, prefix) - 1, 0)
    return slice(start, bisect_left(first_lines, prefix + _PREFIX_END_SENTINEL))


class IndexReader:
    """A single-process reader for prefix lookups, with LRU caches of sparse indexes and blocks."""

    def __init__(self, folder: SharedFolder, shards: list[str], first_lines: list[str]):
        self._folder = folder
        self._shards = shards
        self._first_lines = first_lines
        self._directory = lru_cache(8)(self._read_directory)
        self._block = lru_cache(256)(self._read_block)

    def _read_directory(self, shard: str) -> tuple[list[str], list[BlockLocation]]:
        content = self._folder.read(f"{shard}.idx").decode()
        entries = [line.split(" ", 2) for line in content.splitlines()]
        blocks = [
            BlockLocation(shard, int(offset), int(size)) for offset, size, _ in entries
        ]
        return [first_line for _, _, first_line in entries], blocks

    def _read_block(self, block: BlockLocation) -> list[str]:
        return gzip.decompress(self._folder.read(*block)).decode().splitlines()

    def blocks(self, prefix: str) -> Iterator[BlockLocation]:
        """Yield the blocks that may contain lines starting with `prefix`."""
        for shard in self._shards[_find_prefix_range(self._first_lines, prefix)]:
            first_lines, blocks = self._directory(shard)
            yield from blocks[_find_prefix_range(first_lines, prefix)]

    def lines_in(self, block: BlockLocation, prefix: str) -> list[str]:
        """Return the lines in `block` that start with `prefix`."""
        lines = self._block(block)
        return lines[
            bisect_left(lines, prefix) : bisect_left(
                lines, prefix + _PREFIX_END_SENTINEL
            )
        ]

    def lines(self, prefix: str) -> Iterator[str]:
        """Yield the lines that start with `prefix` in sorted order, reading blocks lazily."""
        for block in self.blocks(prefix):
            yield from self.lines_in(block, prefix)


class CaptureIndex:
    """An index stored in a folder. Its shard list (at most `MAX_SHARDS` entries) is broadcast."""

    def __init__(self, spark: SparkSession, folder: str):
        shards = spark.read.parquet(f"{folder}/shards").toArrow().sort_by("first_line")
        self._folder = SharedFolder(spark, folder)
        self._shards = spark.sparkContext.broadcast(shards.to_pydict())

    def reader(self) -> IndexReader:
        """Create a reader for individual lookups, on the driver or an executor."""
        shards = self._shards.value
        return IndexReader(self._folder, shards["shard"], shards["first_line"])

    def _visits(self, rows: Iterator[dict]) -> Iterator[tuple]:
        reader = self.reader()
        return (
            (row["prefix"], *block)
            for row in rows
            for block in reader.blocks(row["prefix"])
        )

    def _matches(self, rows: Iterator[dict]) -> Iterator[tuple]:
        reader = self.reader()
        for prefix, *block in map(dict.values, rows):
            yield from (
                (prefix, line)
                for line in reader.lines_in(BlockLocation(*block), prefix)
            )

    def find(self, prefixes: DataFrame) -> DataFrame:
        """Return each distinct non-null `prefix` paired with every `line` that starts with it.

        Reads are repartitioned by block after the lookup, so a hot prefix is read by many tasks.
        """
        distinct_prefixes = (
            prefixes.select("prefix").dropna().distinct().orderBy("prefix")
        )
        block_reads = materialize(
            map_rows(distinct_prefixes, self._visits, _BLOCK_READS_SCHEMA)
        )
        by_block = spread(
            block_reads, block_reads.count() // _BLOCK_READS_PER_TASK, "shard", "offset"
        )
        return map_rows(
            by_block.sortWithinPartitions("shard", "offset"),
            self._matches,
            _MATCHES_SCHEMA,
        )
