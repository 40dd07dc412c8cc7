"""CSV ingestion by position into the 33 text columns. Values are never trimmed or cast.

An unquoted empty field is null and `""` is the empty string. The difference matters: a null age
group excludes a record from the fact table and an empty one does not.

*Extracts* have one record per line. Files are split across tasks and each line is validated
independently, so a line truncated inside quotes cannot corrupt adjacent records. For files that
may contain line breaks inside quotes, see `exports`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from wardstar.schemas import MALFORMED_LINES, STAGING, TEXT_COLUMNS
from wardstar.session import without_file_packing
from wardstar.sources.store import TableFiles, TableStore

# Half of the staging data is amounts stored as text, which the default codec compresses poorly.
STAGING_OPTIONS = {"compression": "zstd"}

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match's end.
_CSV_FIELD_PATTERN = r'\G("[^"]*(?:""[^"]*)*+"|(?!")[^,]*),'

# Appended to each line as an extra field, which is matched only if all preceding fields are valid.
_END_SENTINEL = "\n"

_ROWS_PER_PARTITION_ID = 1 << 33


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files under `path` as `value`, with its location and `is_header`.

    The location is the `source_file`, the starting byte offset of the `split`, and a `position`
    that increases within the split. Splits have a fixed size, so they are stable across scans.
    Spark's CSV reader could skip headers too, but would drop blank lines and NUL characters.
    """
    reader = without_file_packing(spark).read
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value",
    ).withColumn(
        "is_header", expr(f"split = 0 AND position % {_ROWS_PER_PARTITION_ID} = 0")
    )


def line_text() -> Column:
    """Return a raw line's `value` without the carriage return of a CRLF line ending."""
    return expr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
    )


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-header lines of the files under `path` as `source_file` and `line_text`."""
    return (
        read_raw_lines(spark, path)
        .filter("NOT is_header")
        .select("source_file", line_text())
    )


def data_lines(extract_lines: DataFrame) -> DataFrame:
    """Filter out the header lines of the landed `extract_lines` table."""
    return extract_lines.filter("line_no <> 1")


def _unquote_field(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def parse_lines(lines: DataFrame, allow_line_breaks: bool = False) -> DataFrame:
    """Parse `line_text` into the 33 text columns and add a `well_formed` flag.

    A line is malformed if it has the wrong field count, an improperly closed quoted field or,
    unless allowed, a line break. Its fields are null, and only malformed lines keep their
    `line_text`. `from_csv` is unsuitable because it accepts an unclosed last quote and drops NULs.
    """
    line, fields = col("line_text"), col("fields")
    has_line_break = (line.contains("\n") | line.contains("\r")) & lit(
        not allow_line_breaks
    )
    well_formed = (
        get(fields, len(TEXT_COLUMNS)).eqNullSafe(_END_SENTINEL) & ~has_line_break
    )
    with_sentinel = concat(line, lit(f",{_END_SENTINEL},"))
    return (
        lines.withColumn(
            "fields", regexp_extract_all(with_sentinel, lit(_CSV_FIELD_PATTERN))
        )
        .withColumn("well_formed", well_formed)
        .withColumn(
            "fields", when(col("well_formed"), transform(fields, _unquote_field))
        )
        .selectExpr(
            "* EXCEPT (line_text, fields)",
            "IF(well_formed, NULL, line_text) AS line_text",
            *(
                f"get(fields, {position}) AS {name}"
                for position, name in enumerate(TEXT_COLUMNS)
            ),
        )
    )


def stage_lines(
    lines: DataFrame, store: TableStore, keep: tuple[str, ...] = ()
) -> tuple[TableFiles, TableFiles]:
    """Write the staged rows and the malformed lines in one pass; the caller commits them.

    Malformed lines retain all input columns. Staged rows retain those listed in `keep`.
    """
    routed = parse_lines(lines).withColumn(
        "destination", when(col("well_formed"), STAGING).otherwise(MALFORMED_LINES)
    )
    staged, malformed = store.write_split(
        routed.drop("well_formed"),
        "destination",
        {STAGING: (*keep, *TEXT_COLUMNS), MALFORMED_LINES: lines.columns},
        **STAGING_OPTIONS,
    )
    return staged, malformed


def ingest_extracts(store: TableStore, path: str) -> DataFrame:
    """Load the CSV extracts, overwriting the store's staging and malformed lines tables."""
    store.commit(replace=stage_lines(read_extract_lines(store.spark, path), store))
    return store.read(STAGING)
