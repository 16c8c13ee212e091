"""File and path utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"nothing to read at {path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. ``path`` must not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has been written by someone else")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, resolved against the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
