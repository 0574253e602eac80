"""Helpers for small control files, such as reports and markers, on any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def folder_for_block(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` that is deleted when the ``with`` block exits."""
    path = temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create or overwrite a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a UTF-8 file."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a UTF-8 file, or None if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
