"""Helpers for running NumPy code in Spark tasks on size-bounded slices of text."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardstar.llm.arrays import lengths_to_offsets, run_offsets
from wardstar.sources.shipping import ship_library

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_800_000

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 128
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _prepare_session() -> None:
    """Ship the library to executors and set a small Arrow batch size if none is configured.

    Several copies of each batch are held outside the JVM heap, and Spark's default is 64 MB.
    """
    ship_library()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def clean_text(text: Column | str) -> Column:
    """Normalize text for the operators: convert nulls to "" and replace invalid UTF-8."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id column as bigint and the cleaned `text` column."""
    return docs.select(col(id_column).cast("bigint"), clean_text("text").alias("text"))


def slice_by_size(
    sizes: np.ndarray, limit: int = SLICE_BYTES, row_bytes: int = _ROW_OVERHEAD_BYTES
) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most one row."""
    bounds = run_offsets(lengths_to_offsets(sizes + row_bytes)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def slice_text_by_bytes(
    texts: pa.Array, limit: int = SLICE_BYTES, row_bytes: int = _ROW_OVERHEAD_BYTES
) -> Iterator[slice]:
    """Apply `slice_by_size` to a string or binary array by byte length, never splitting a value."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit, row_bytes)


def map_text_column(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF that returns one value per text."""
    _prepare_session()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_text_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice])
        pa.default_memory_pool().release_unused()

    return arrow_udf(run, return_type)(clean_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call `mapInArrow` after preparing the session to run this library's code."""
    _prepare_session()
    return df.mapInArrow(func, schema)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job, for a series of jobs that write their results.

    Otherwise the files stay on executor disks until garbage collection triggers their removal.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def spread(df: DataFrame, n_partitions: int, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` into `n_partitions` or the default parallelism, whichever is larger.

    Use for rows that are small but expensive to process. Adaptive query execution would coalesce
    their partitions, but it respects an explicit partition count.
    """
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call `applyInArrow` after preparing the session. Groups must have a bounded size."""
    _prepare_session()

    def run(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(run, schema)


def sliced(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a bounded number of bytes in `column`."""
    for batch in batches:
        for row_slice in slice_text_by_bytes(batch[column], limit):
            yield batch[row_slice]


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to size-bounded slices of `df`. The `text` column must be non-null."""
    return map_batches(df, lambda batches: map(func, sliced(batches)), schema)


def iter_rows(batches: Iterable[pa.RecordBatch], at_once: int = 256) -> Iterator[dict]:
    """Yield rows as dictionaries, converting `at_once` rows at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch.slice(start, at_once).to_pylist()


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Map each partition's rows to output tuples with `func`, for per-record file access."""
    return map_batches(
        df,
        lambda batches: _to_record_batches(func(iter_rows(batches)), schema),
        from_arrow_schema(schema),
    )
