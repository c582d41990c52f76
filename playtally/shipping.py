"""Distribute this package to executors for the few steps that run NumPy or Arrow code on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from playtally.scratch import new_scratch_path
from playtally.sources import files

_ARCHIVE_NAME = "playtally-code.zip"
_SHIPPING_LOCK = threading.Lock()


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, adding its archive once per Spark context."""
    with _SHIPPING_LOCK:
        if not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            archive_path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
            files.create_file(spark, archive_path, _build_package_archive())
            spark.sparkContext.addPyFile(archive_path)
