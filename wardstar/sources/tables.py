"""The four input tables, each a `<name>.parquet` file or folder in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardstar import schemas

BYTES_PER_BATCH = 64 << 30


@dataclass(frozen=True)
class InputTable:
    """An input table with a fixed schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a file stream, splitting any backlog into size-limited micro-batches."""
        # The file source only accepts a single file through a glob pattern, hence the braces.
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            # By default, Spark skips files over a week older than the newest file seen.
            .option("maxFileAge", "36500d")
            .parquet(f"{data_dir}/{{{self.name}.parquet}}")
        )


DISCHARGES = InputTable("discharges", schemas.DISCHARGES_SCHEMA)
CHANGES = InputTable("discharge_changes", schemas.CHANGES_SCHEMA)
EXTRACT_LINES = InputTable("extract_lines", schemas.EXTRACT_LINES_SCHEMA)
EXTRACT_FILES = InputTable("extract_files", schemas.EXTRACT_FILES_SCHEMA)
