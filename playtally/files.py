"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last entry name, in sort order, that matches a glob pattern, or None if nothing matches."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, glob = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    sorted_matches = fs.globStatus(glob)
    return sorted_matches[-1].getPath().getName() if sorted_matches else None


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within a file system. Raise ``FileExistsError`` if the target exists."""
    fs, target = _get_filesystem_and_path(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, path)[1], target):
        raise OSError(f"cannot rename {path} to {new_path}")


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted on application exit. Its parent is left in place."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_path(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique path and recursively delete it on exit. Its parent is left in place."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
