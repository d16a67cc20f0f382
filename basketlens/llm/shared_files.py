"""Binary files that tasks write to and read from storage that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from basketlens.session import shared_work_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """URI of a folder that doesn't exist yet, below the session's shared work folder."""
    return f"{shared_work_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (``file:/...``, ``hdfs://...``, ``s3://...``) or of a plain path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_task_file(folder: str, suffix: str) -> str:
    """URI of a file of this task attempt's own, so that a repeated task never touches an earlier file."""
    storage, path = open_storage(folder)
    storage.create_dir(path, recursive=True)
    return f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def open_for_writing(uri: str):
    """An output stream that stores bytes as they are."""
    storage, path = open_storage(uri)
    return storage.open_output_stream(path, compression=None)


def read_range(uri: str, start: int, length: int) -> bytes:
    """``length`` bytes of a file from ``start`` on."""
    storage, path = open_storage(uri)
    with storage.open_input_file(path) as file:
        return file.read_at(length, start)
