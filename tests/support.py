"""Helpers for building small test tables and comparing Spark results with SQL or literal rows.

All hospitals, patients and amounts in the tests are synthetic.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardstar.crosscheck import load_sql_statements
from wardstar.model.dimensions import DIMENSIONS
from wardstar.model.star import Star
from wardstar.schemas import FACT_MEASURES, TEXT_COLUMNS
from wardstar.sources.store import TableStore
from wardstar.sources.tables import (
    CHANGES,
    DISCHARGES,
    EXTRACT_FILES,
    EXTRACT_LINES,
    InputTable,
)

INPUT_TABLES = (DISCHARGES, CHANGES, EXTRACT_LINES, EXTRACT_FILES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_DEFAULT_RECORD = dict.fromkeys(TEXT_COLUMNS) | {
    "hospital_service_area": "North",
    "hospital_county": "Lake",
    "operating_certificate_number": "900",
    "permanent_facility_id": "001",
    "facility_name": "Alder General",
    "age_group": "30 to 49",
    "zip_code_3_digits": "100",
    "gender": "F",
    "race": "Race A",
    "ethnicity": "Origin P",
    "length_of_stay": "2",
    "type_of_admission": "Emergency",
    "patient_disposition": "Home or Self Care",
    "discharge_year": "2022",
    "ccsr_diagnosis_code": "DX1",
    "ccsr_diagnosis_description": "Diagnosis one",
    "apr_drg_code": "101",
    "apr_drg_description": "Group one",
    "apr_mdc_code": "01",
    "apr_severity_of_illness_code": "2",
    "payment_typology_1": "Medicare",
    "emergency_department_indicator": "Y",
    "total_charges": "$300.00",
    "total_costs": "100.00",
}


def record(**overrides) -> dict:
    """Build a discharge record from valid defaults and overrides, casting text columns to str."""
    normalized = {
        name: str(value) if name in TEXT_COLUMNS and value is not None else value
        for name, value in overrides.items()
    }
    return _DEFAULT_RECORD | normalized


def make_records(count: int, **overrides) -> list[dict]:
    """Return `count` identical discharge records."""
    return [record(**overrides)] * count


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_change(
    change_id: int,
    record_id: int,
    kind: str,
    changed_at: str,
    received_at: str | None = None,
    **overrides,
) -> dict:
    """Build a change feed row. `received_at` defaults to `changed_at`."""
    return record(**overrides) | {
        "change_id": change_id,
        "record_id": record_id,
        "change_type": kind,
        "changed_at": parse_utc_timestamp(changed_at),
        "received_at": parse_utc_timestamp(received_at or changed_at),
    }


def csv_line(row: dict) -> str:
    """Format a record as a CSV line, quoting every value and leaving nulls empty."""
    quoted = (
        "" if row[name] is None else '"' + row[name].replace('"', '""') + '"'
        for name in TEXT_COLUMNS
    )
    return ",".join(quoted)


def make_extract_lines(extract_id: int, lines: Iterable[dict | str]) -> list[dict]:
    """Build the `extract_lines` rows for a file: a header, then the given records or raw lines."""
    texts = [
        ",".join(TEXT_COLUMNS),
        *(line if isinstance(line, str) else csv_line(line) for line in lines),
    ]
    return [
        {"extract_id": extract_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]


def make_extract_file_row(extract_id: int, received_at: str) -> dict:
    """Build the `extract_files` row for an extract."""
    return {
        "extract_id": extract_id,
        "file_name": f"{extract_id}.csv",
        "received_at": parse_utc_timestamp(received_at),
    }


def create_arrow_table(table: InputTable, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with `table`'s schema. `record_id` defaults to the 1-based row number."""
    fields = (field.split() for field in table.schema.split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    rows_with_ids = [
        {"record_id": row_number} | row for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def create_input_df(
    spark: SparkSession, rows: Iterable[dict], table: InputTable = DISCHARGES
) -> DataFrame:
    """Create a DataFrame from the rows using an input table's schema."""
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_input_rows(
    data_dir: Path, table: InputTable, rows: Iterable[dict] | pa.Table
) -> None:
    """Append the rows to an input table in `data_dir` as a new Parquet file."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(table, rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(table.path(str(data_dir)))
            arrow_table = (
                pq.read_table(path) if path.exists() else create_arrow_table(table, [])
            )
            connection.from_arrow(arrow_table).create(table.name)
        return connection.sql(sql).to_arrow_table()


def load_encounters(data_dir: str, columns: str) -> pd.DataFrame:
    """Load the given columns of all encounters with DuckDB, for brute-force checks."""
    return run_sql(
        f"SELECT {columns} FROM ({load_sql_statements()['kept_discharges']})", data_dir
    ).to_pandas()


def denormalize_fact(star: Star) -> DataFrame:
    """Return the fact table with all dimension attributes in place of the foreign keys."""
    attributes = [name for dimension in DIMENSIONS for name in dimension.columns[1:]]
    return star.with_attributes(*attributes).select(
        "record_id", *FACT_MEASURES, *attributes
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def create_failing_store(
    spark: SparkSession, root: Path | str, table: str
) -> TableStore:
    """Create a store that raises `Stopped` just before committing `table`."""

    class FailingStore(TableStore):
        def commit(self, replace=(), append=(), **kwargs):
            if any(files.name == table for files in (*replace, *append)):
                raise Stopped
            super().commit(replace, append, **kwargs)

    return FailingStore(spark, root)


@contextmanager
def unreadable_after(store: TableStore, table: str, files: str) -> Iterator[None]:
    """Corrupt files matching the `files` glob after `table`'s next commit; restore them on exit.

    A job that reads any of them in between fails.
    """
    original_contents = {}
    original_commit = store.commit

    def commit_and_corrupt(replace=(), **kwargs):
        original_commit(replace, **kwargs)
        if not original_contents and any(
            table_files.name == table for table_files in replace
        ):
            original_contents.update(
                (path, path.read_bytes()) for path in Path(store.root).glob(files)
            )
            for path, content in original_contents.items():
                # Simulate corruption by zero-filling the file.
                path.write_bytes(bytes(len(content)))

    with patch.object(store, "commit", commit_and_corrupt):
        yield
    assert original_contents, f"Nothing matches {files}."
    for path, content in original_contents.items():
        path.write_bytes(content)


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as a list of tuples, preserving row order."""
    table = _normalize_result(result)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _sort_key(row: Sequence) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-8)
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and within floating-point tolerance."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted(collect_rows(actual), key=_sort_key),
        sorted(collect_rows(expected), key=_sort_key),
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
