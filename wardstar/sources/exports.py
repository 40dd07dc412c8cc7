"""Parallel reader for CSV exports of any size whose quoted values may contain line breaks.

An "odd line" has an odd number of quotes. In a multiline record, only the first and last lines are
odd. The count of preceding odd lines therefore determines whether a line is inside a multiline
record, and which one. An initial scan counts the odd lines in each file split. Only lines of
multiline records are then shuffled; all others are parsed without a shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    desc,
    expr,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)

from wardstar.operators.joins import SkewAwareLookup
from wardstar.schemas import TEXT_COLUMNS
from wardstar.sources.extracts import line_text, parse_lines, read_raw_lines
from wardstar.sources.store import TableStore

_SPLIT_KEYS = "source_file", "split"


def _find_multiline_splits(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Find the splits that contain odd lines or start inside a record.

    `odd_before` is the number of odd lines in the file's preceding splits.
    """
    odd_counts = lines.groupBy(*_SPLIT_KEYS).agg(F.sum("odd").alias("odd_within"))
    window = Window.partitionBy("source_file")
    splits = odd_counts.select(
        "*",
        (F.sum("odd_within").over(window.orderBy("split")) - col("odd_within")).alias(
            "odd_before"
        ),
        (F.sum("odd_within").over(window) % 2 == 1).alias("is_unclosed"),
    )
    return TableStore.at(spark).save(
        "splits", splits.filter("odd_within > 0 OR odd_before % 2 = 1")
    )


def _with_preceding_odd_count(lines: DataFrame) -> DataFrame:
    """Add `odd_above`, the number of preceding odd lines in the same split, to scanned lines.

    Each task reads one split in order and keeps a running count. A window would shuffle all text.
    """

    def add_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            odd = batch["odd"].to_numpy().astype("int64")
            yield batch.append_column(
                "odd_above", pa.array(running_total + odd.cumsum() - odd)
            )
            running_total += odd.sum()

    return lines.mapInArrow(
        add_running_count, f"{lines.schema.toNullable().toDDL()}, odd_above bigint"
    )


def _merge_multiline_records(
    lines: DataFrame, multiline_splits: DataFrame
) -> DataFrame:
    """Merge the lines of each multiline record into one row. Single-line records pass through."""
    numbered = (
        SkewAwareLookup(multiline_splits, _SPLIT_KEYS)
        .attach(_with_preceding_odd_count(lines))
        .withColumn("earlier", expr("coalesce(odd_before, 0) + odd_above"))
        .withColumn(
            "record", expr("IF(odd = 1 OR earlier % 2 = 1, earlier div 2, NULL)")
        )
    )
    parts = expr("sort_array(collect_list(struct(split, position, value))).value")
    merged = (
        numbered.filter("record IS NOT NULL")
        .groupBy("source_file", "record")
        .agg(
            bool_or("is_header").alias("is_header"),
            array_join(parts, "\n").alias("value"),
        )
    )
    single_line = numbered.filter("record IS NULL")
    return single_line.select("source_file", "is_header", "value").unionByName(
        merged.drop("record")
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports that have a header row, preserving every value exactly as written.

    Records may end in LF or CRLF, and blank lines between them are skipped. An unclosed quote
    raises `ValueError`. A record with the wrong field count fails lazily, when rows are written.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    records = read_raw_lines(spark, path).withColumn("odd", quote_count % 2)
    multiline_splits = _find_multiline_splits(spark, records)
    if split_row := multiline_splits.orderBy(desc("is_unclosed")).first():
        if split_row.is_unclosed:
            raise ValueError(f"A quote is never closed in {split_row.source_file}.")
        records = _merge_multiline_records(records, multiline_splits)
    lines = records.filter("NOT is_header").select("source_file", line_text())
    error_msg = expr(
        "concat('Malformed record in ', source_file, ': ', left(line_text, 200))"
    )
    first_column = when(col("well_formed"), col(TEXT_COLUMNS[0])).otherwise(
        raise_error(error_msg)
    )
    parsed = parse_lines(lines.filter("line_text <> ''"), allow_line_breaks=True)
    return parsed.select(first_column.alias(TEXT_COLUMNS[0]), *TEXT_COLUMNS[1:])
