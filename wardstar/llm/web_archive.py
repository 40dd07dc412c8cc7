"""Store web pages as deduplicated WARC files and read them back through a capture index.

An archive folder contains `warc/*.warc.gz` and an `index` (see `capture_index`) with one line per
record: its URL key, page id, type, payload SHA-1, file, offset and size. Only records listed in
the index are part of the archive.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    struct,
)

from wardstar.llm.capture_index import LINES_PER_BLOCK, CaptureIndex, write_index
from wardstar.llm.storage import SharedFolder, make_unique_filename
from wardstar.llm.tasks import map_rows, map_text_column, spread, clean_text
from wardstar.llm.url_keys import to_printable_url, to_surt_key
from wardstar.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    decode_record,
    encode_record,
)
from wardstar.operators.joins import SkewAwareLookup
from wardstar.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30

_READ_BATCH_BYTES = 1 << 18
_BYTES_READ_PER_TASK = 32 << 20
_NO_ID = "-"
_LINES_SCHEMA = pa.schema({"line": pa.string()})
_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def _page_to_record(page: dict) -> Record:
    common_fields = (
        page["page_id"],
        to_printable_url(page["url"]),
        page["sha1"],
        page["payload"],
    )
    if page["original_id"] in (None, page["page_id"]):
        return Record(RESPONSE, *common_fields)
    return Record(
        REVISIT,
        *common_fields,
        page["original_id"],
        to_printable_url(page["original_url"]),
    )


def _format_index_prefix(
    url: str, page_id: int | None, record_type: str, sha1: str
) -> str:
    return f"{to_surt_key(url)} {_NO_ID if page_id is None else page_id} {record_type} {sha1} "


def _write_records(
    folder: SharedFolder, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[tuple]:
    records = map(_page_to_record, pages)
    for first_record in records:
        filename = make_unique_filename(".warc.gz")
        with folder.create(filename) as file:
            for record in chain([first_record], records):
                gzip_member, offset = encode_record(record, date), file.tell()
                file.write(gzip_member)
                prefix = _format_index_prefix(
                    record.url, record.page_id, record.record_type, record.sha1
                )
                yield (f"{prefix}{filename} {offset} {len(gzip_member)}",)
                if offset + len(gzip_member) >= file_bytes:
                    break


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`), and index the records.

    The payload is the full HTML in UTF-8. Null HTML becomes an empty payload, and a null URL
    becomes `about:blank`. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    page with the largest id is written as the response and the others as revisits. Duplicate rows
    each get a record, so rows that tie for the largest id are all responses. Null ids sort lowest.
    The folder must not already contain an archive.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"),
        clean_text("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    originals = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "url")).alias("last"), count("*").alias("n_copies")
        )
        .filter("n_copies > 1")
        .selectExpr("sha1", "last.page_id AS original_id", "last.url AS original_url")
    )
    resolved = SkewAwareLookup(materialize(originals), ["sha1"]).attach(payloads)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_folder = SharedFolder(pages.sparkSession, f"{folder}/warc")
    index_lines = map_rows(
        resolved, partial(_write_records, warc_folder, date, file_bytes), _LINES_SCHEMA
    )
    write_index(materialize(index_lines), f"{folder}/index", lines_per_block)


def url_prefix(url: Column | str) -> Column:
    """Return the index prefix matching all captures of any URL with the same SURT key."""

    def to_prefixes(urls: pa.Array) -> pa.Array:
        return pa.array([f"{to_surt_key(raw_url)} " for raw_url in urls.to_pylist()])

    return map_text_column(url, to_prefixes, "string")


def page_prefix(url: Column | str, page_id: Column) -> Column:
    """Return the index prefix matching the captures of a single page."""
    return concat(
        url_prefix(url), coalesce(page_id.cast("string"), lit(_NO_ID)), lit(" ")
    )


class WebArchive:
    """Reader for an archive created by `write_archive`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.index = CaptureIndex(spark, f"{folder}/index")
        self._files = SharedFolder(spark, f"{folder}/warc")

    def _read_ranges(self, byte_ranges: Iterator[dict]) -> Iterator[tuple]:
        index_reader = self.index.reader()

        @lru_cache(16)
        def read_original_payload(url: str, page_id: int, sha1: str) -> bytes:
            line = next(
                index_reader.lines(_format_index_prefix(url, page_id, RESPONSE, sha1))
            )
            filename, offset, size = line.split(" ")[-3:]
            return decode_record(
                self._files.read(filename, int(offset), int(size))
            ).payload

        for filename, file_ranges in groupby(byte_ranges, itemgetter("file")):
            with self._files.open(filename) as file:
                for byte_range in file_ranges:
                    record = decode_record(
                        file.read_at(byte_range["size"], byte_range["offset"])
                    )
                    record_type, payload = record.record_type, record.payload
                    if record_type == REVISIT:
                        payload = read_original_payload(
                            record.original_url, record.original_id, record.sha1
                        )
                    yield record.page_id, record.url, record_type, record.original_id, payload

    def fetch(self, prefixes: DataFrame) -> DataFrame:
        """Fetch matching captures as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

        The `prefix` column selects index lines. It can hold a `page_prefix`, a `url_prefix`, a
        partial key such as `com,example`, or an empty string to match everything. A capture is
        returned once per distinct matching prefix. Revisits get their original response's payload.
        """
        matches = self.index.find(prefixes).selectExpr(
            "split_part(line, ' ', -3) AS file",
            "bigint(split_part(line, ' ', -2)) AS offset",
            "bigint(split_part(line, ' ', -1)) AS size",
        )
        byte_ranges = materialize(matches)
        n_tasks = (
            byte_ranges.agg(F.sum("size")).first()[0] or 0
        ) // _BYTES_READ_PER_TASK
        colocated_ranges = spread(
            byte_ranges, n_tasks, "file", expr(f"offset div {_READ_BATCH_BYTES}")
        )
        sorted_ranges = colocated_ranges.sortWithinPartitions("file", "offset")
        return map_rows(sorted_ranges, self._read_ranges, _CAPTURES_SCHEMA)
