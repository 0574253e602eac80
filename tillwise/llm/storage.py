"""Binary file I/O from within Spark tasks, on any file system that PyArrow supports."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tillwise.llm.tasks import Rows
from tillwise.sources import files


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path, which is an unescaped URI, to a PyArrow file system and path."""
    uri = f"file:{path}" if path.startswith("/") else re.sub("^s3a:", "s3:", path)
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder is not empty, since old and new files would be read as one dataset."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_path(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it on success, so task failures and retries are safe."""
    file_system, fs_path = _resolve_path(path)
    folder = posixpath.dirname(fs_path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def split_into_files(
    rows: Rows, size_fn: Callable[[tuple], int], target_size: int
) -> Iterator[tuple[str, Rows]]:
    """Split a task's rows into files of about ``target_size``. File names sort in row order."""
    partition_id, total_size = TaskContext.get().partitionId(), 0

    def assign_file_name(row: tuple) -> str:
        nonlocal total_size
        file_index, total_size = total_size // target_size, total_size + size_fn(row)
        return f"part-{partition_id:07d}-{file_index:05d}"

    return groupby(rows, assign_file_name)
