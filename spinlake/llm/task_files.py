"""Binary file I/O in tasks: write to any Arrow file system, read from any that Spark supports."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.storage.arrow_stores import is_reachable, resolve_uri
from spinlake.storage.files import FileSystem


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the output folder's URI. It must be empty to avoid mixing files from different runs."""
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    if not is_reachable(fs.uri(folder)):
        raise OSError(
            f"tasks write through Arrow's file systems, which cannot open {folder}"
        )
    return fs.uri(folder)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to `name` on success.

    A failed task leaves no visible file, and a retried task overwrites its earlier output.
    """
    fs, folder = resolve_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_file(location: str) -> pa.NativeFile:
    """Open a URI or a local path for random-access reads."""
    fs, path = resolve_uri(location if ":/" in location else os.path.abspath(location))
    return fs.open_input_file(path)


def list_stored_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the `name`, `path` and `content` of files matching a glob, for `iter_open_files`.

    If Arrow can access the file system, `content` is null and tasks stream the files. Otherwise
    Spark reads each file in full (up to 2 GB) using Hadoop's connectors and credentials.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    if is_reachable(FileSystem(spark, folder).uri(folder)):
        files_df = files_df.withColumn("content", F.lit(None).cast("binary"))
    return files_df.select(
        F.substring_index("path", "/", -1).alias("name"), "path", "content"
    )


def iter_open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each `list_stored_files` row with its open file, which closes on the next iteration."""
    for batch in batches:
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            uri = quote(row["path"], safe=":/@")
            file = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_file(uri)
            )
            with file:
                yield row, file
