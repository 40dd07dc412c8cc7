"""A Parquet table store with atomic multi-table commits.

Overwriting six tables in place would expose readers to a mix of two builds and lose the old build
on failure. Instead, every write goes to a new folder, and a versioned JSON manifest in `_commits`
lists the folders that make up each table. Data is visible only once a manifest references it.

A store supports a single writer at a time and any number of concurrent readers.
"""

import dataclasses
import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardstar.sources.files import HadoopFolder
from wardstar.sources.scratch import make_scratch_path


class MissingTable(LookupError):
    """Raised when the store has no committed table with the requested name."""


@dataclasses.dataclass(frozen=True)
class TableFiles:
    """The schema and data file locations of a table.

    Attributes:
        folders: Folders or individual files, oldest first, as store-relative paths or external URIs.
        compacted: Number of times the table's recent folders have been compacted.
    """

    name: str
    schema: str
    folders: Sequence[str]
    partitioned: bool = False
    compacted: int = 0


class TableStore:
    """A snapshot of the tables under `root` when opened, plus this instance's own commits.

    `notes` holds small JSON metadata, such as job progress, committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = 0
        self.notes: dict[str, Any] = {}
        self.tables: dict[str, TableFiles] = {}
        self._commits = HadoopFolder(spark, f"{self.root}/_commits")
        self._commit_lock = threading.Lock()
        manifests = [name for name in self._commits.names() if name.endswith(".json")]
        if manifests:
            manifest = json.loads(self._commits.read_text(manifests[-1]))
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                entry["name"]: TableFiles(**entry) for entry in manifest["tables"]
            }

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "TableStore":
        """Open the store at `root`, defaulting to a new store in shared scratch storage."""
        return cls(spark, root or make_scratch_path(spark, "store"))

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a committed table using `schema`, defaulting to the schema it was written with."""
        if name not in self:
            raise MissingTable(f"No table {name} has been committed under {self.root}.")
        return self.read_files(self.tables[name], schema)

    def read_in_order(self, name: str) -> DataFrame:
        """Read a committed table in the row order it was written in, as reports require."""
        return self.read(name).orderBy("_metadata.file_name", "_metadata.row_index")

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a committed table, or return an empty DataFrame with `like`'s schema if missing."""
        return self.read(name) if name in self else like.limit(0)

    def read_files(self, files: TableFiles, schema: str | None = None) -> DataFrame:
        """Read the given table files, whether or not they have been committed."""
        read_schema = StructType.fromDDL(schema or files.schema)
        reader = self.spark.read.schema(read_schema)
        if not files.partitioned:
            return reader.parquet(*self.paths(files))
        reader = reader.option("basePath", f"{self.root}/{files.name}")
        return reader.parquet(*self.paths(files)).selectExpr(*read_schema.names)

    def paths(self, files: TableFiles) -> list[str]:
        """Return the full folder paths, for tools that read Parquet directly."""
        return [
            folder if ":" in folder else f"{self.root}/{folder}"
            for folder in files.folders
        ]

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> TableFiles:
        """Write rows to a new folder. They are not visible to readers until committed."""
        folder = f"{name}/write=w{uuid.uuid4().hex}"
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}"
        )
        return TableFiles(
            name, rows.schema.toNullable().toDDL(), [folder], bool(partition_by)
        )

    def write_split(
        self,
        rows: DataFrame,
        table_col: str,
        columns: Mapping[str, Sequence[str]],
        **options: object,
    ) -> list[TableFiles]:
        """Write several tables in one pass, routing each row to the table named in `table_col`."""
        (folder,) = self.write(
            next(iter(columns)), rows, [table_col], **options
        ).folders
        partition_dirs = HadoopFolder(self.spark, f"{self.root}/{folder}").names()
        return [
            TableFiles(
                name,
                rows.selectExpr(*column_names).schema.toNullable().toDDL(),
                (
                    [f"{folder}/{table_col}={name}"]
                    if f"{table_col}={name}" in partition_dirs
                    else []
                ),
            )
            for name, column_names in columns.items()
        ]

    def link(self, name: str, path: str, schema: str) -> TableFiles:
        """Reference the external Parquet files currently at `path` without copying them."""
        files = self.spark.read.schema(schema).parquet(path).inputFiles()
        return TableFiles(name, schema, sorted(map(unquote, files)))

    def split(
        self, name: str, file_uris: Iterable[str]
    ) -> tuple[TableFiles, TableFiles]:
        """Split a table into the given files (URIs as reported by Spark) and the remaining ones."""

        def to_relative_path(uri: str) -> str:
            return f"{name}/write={unquote(uri).rpartition(f'/{name}/write=')[2]}"

        table = self.tables[name]
        selected = set(map(to_relative_path, file_uris))
        affected_roots = set(map(_get_write_root, selected))
        unaffected = [
            folder
            for folder in table.folders
            if _get_write_root(folder) not in affected_roots
        ]
        other_files = sorted(
            set(map(to_relative_path, self.read(name).inputFiles())) - selected
        )
        remaining = [
            *unaffected,
            *(file for file in other_files if _get_write_root(file) in affected_roots),
        ]
        return tuple(
            dataclasses.replace(table, folders=paths)
            for paths in (sorted(selected), remaining)
        )

    def commit(
        self,
        replace: Iterable[TableFiles] = (),
        append: Iterable[TableFiles] = (),
        notes: Mapping[str, Any] | None = None,
        drop: Iterable[str] = (),
    ) -> None:
        """Atomically drop, replace and append to tables and update `notes`.

        Raises `FileExistsError` if another writer has committed since this store was opened.
        """
        dropped = set(drop)
        with self._commit_lock:
            tables = {
                name: files
                for name, files in self.tables.items()
                if name not in dropped
            }
            tables.update((files.name, files) for files in replace)
            for files in append:
                tables[files.name] = _append_table_files(tables.get(files.name), files)
            version = self.version + 1
            merged_notes = {**self.notes, **(notes or {})}
            manifest = {
                "version": version,
                "notes": merged_notes,
                "tables": [dataclasses.asdict(files) for files in tables.values()],
            }
            self._commits.create_text(
                f"{version:012d}.json", json.dumps(manifest, indent=1)
            )
            self.version, self.notes, self.tables = version, merged_notes, tables

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite and commit a single table, then read it back."""
        self.commit(replace=[self.write(name, rows, partition_by)])
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned write folders, which can be deleted once no job uses them."""
        referenced = {
            _get_write_root(folder)
            for files in self.tables.values()
            for folder in files.folders
        }
        return [
            f"{self.root}/{table}/{write_dir}"
            for table in HadoopFolder(self.spark, self.root).names()
            for write_dir in HadoopFolder(self.spark, f"{self.root}/{table}").names()
            if write_dir.startswith("write=")
            and f"{table}/{write_dir}" not in referenced
        ]


def _get_write_root(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _append_table_files(table: TableFiles | None, new_files: TableFiles) -> TableFiles:
    if table is None:
        return new_files
    if table.partitioned != new_files.partitioned:
        raise ValueError(
            f"Cannot append to {table.name}, which is laid out differently."
        )
    # Merge the schemas. A column reads as null from files that do not contain it.
    fields = StructType.fromDDL(table.schema)
    new_fields = [
        field
        for field in StructType.fromDDL(new_files.schema)
        if field.name not in fields.names
    ]
    schema = StructType([*fields, *new_fields]).toDDL() if new_fields else table.schema
    return dataclasses.replace(
        table, schema=schema, folders=[*table.folders, *new_files.folders]
    )
