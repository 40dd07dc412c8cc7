"""Distribute the library to executors for the few jobs that run Python code in tasks."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import wardstar
from wardstar.sources.files import HadoopFolder
from wardstar.sources.scratch import make_scratch_path


@cache
def _ship_library_to_executors(context: SparkContext) -> None:
    package_dir = Path(wardstar.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = HadoopFolder(spark, make_scratch_path(spark, "code"))
    zip_name = f"wardstar-{uuid.uuid4().hex}.zip"
    folder.create_bytes(zip_name, buffer.getvalue())
    context.addPyFile(f"{folder.uri()}/{zip_name}")


def ship_library() -> None:
    """Make this library importable on executors. No-op if loaded from a `--py-files` archive."""
    _ship_library_to_executors(SparkSession.active().sparkContext)
