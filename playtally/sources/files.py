"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it is not a directory."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.isDirectory(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising if ``target`` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically. Never overwrites an existing file."""
    temp_location = f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_location, location)


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` as UTF-8 using ``create_file``."""
    create_file(spark, location, text.encode())


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary directory in ``parent`` and delete it when the ``with`` block exits."""
    location = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    try:
        yield location
    finally:
        fs.delete(path, True)
