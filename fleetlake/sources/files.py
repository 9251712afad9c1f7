"""File operations that Spark's readers and writers lack, for any Hadoop-compatible filesystem."""

import posixpath
import uuid
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern. Intended for a table's few directories, not its data files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising `FileExistsError` if the destination already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, new_hadoop_path = _get_filesystem_and_path(spark, new_path)
    if fs.exists(new_hadoop_path):
        raise FileExistsError(new_path)
    if not fs.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"Could not rename {path} to {new_path}.")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to a hidden temporary path and rename it, so readers never see a partial write."""
    tmp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.tmp")
    fs, hadoop_path = _get_filesystem_and_path(spark, tmp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, tmp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def to_glob_pattern(path: str) -> str:
    """Convert `path` to an equivalent glob pattern, which makes Spark list the files instead of using a commit log."""
    path = path.rstrip("/")
    if not urlparse(path).path:
        return f"{path}/*"
    parent, slash, name = path.rpartition("/")
    return parent + slash + "{" + name.replace(",", r"\,") + "}"
