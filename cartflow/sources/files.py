"""File system helpers for any URI that Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.isFile(path)


def list_children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted paths of a directory's direct children, or an empty list if it doesn't exist."""
    fs, path = _resolve_path(spark, directory)
    return (
        sorted(status.getPath().toString() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of a directory, including subdirectories."""
    fs, path = _resolve_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, path = _resolve_path(spark, directory)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it doesn't already exist."""
    fs, path = _resolve_path(spark, location)
    fs.createNewFile(path)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(bytearray(text.encode()))


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit.

    Top-level files are treated as commit markers. If the block fails after writing one, the directory is retained.
    """
    directory = f"{parent}/{uuid4().hex}"
    fs, path = _resolve_path(spark, directory)
    fs.mkdirs(path)
    try:
        yield directory
    except Exception:
        if not any(status.isFile() for status in fs.listStatus(path)):
            fs.delete(path, True)
        raise
    # Delete the markers first so that partially deleted data never appears committed.
    for status in fs.listStatus(path):
        if status.isFile():
            fs.delete(status.getPath(), False)
    fs.delete(path, True)
