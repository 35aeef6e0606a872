"""Marker file and directory utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


class FileInfo(NamedTuple):
    """A file's URI as Spark's readers report it, its name, and its size in bytes."""

    uri: str
    name: str
    size: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List files at or below ``path``, sorted by URI, including empty and hidden files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    files, pending_paths = [], [hadoop_path]
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            entry_path = status.getPath()
            if status.isDirectory():
                pending_paths.append(entry_path)
            else:
                uri = _to_hadoop_path(spark, entry_path.toString()).toUri().toString()
                files.append(FileInfo(uri, entry_path.getName(), status.getLen()))
    return sorted(files)


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so readers treat it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_content_summary(spark: SparkSession, folder: str) -> ContentSummary:
    """Return the recursive file count and size of ``folder`` without fetching every file name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return ContentSummary(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return ContentSummary(summary.getFileCount(), summary.getLength())


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a marker file of at most one line, creating parent folders as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a marker file, or None if the file is missing or empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        return reader.readLine()
    finally:
        reader.close()


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit or by the returned cleanup function.

    Raises ``FileExistsError`` if the path exists, so pre-existing data is never deleted.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
