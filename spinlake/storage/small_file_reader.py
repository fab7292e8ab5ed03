"""Read large numbers of small Parquet files from a mounted filesystem.

Spark's reader indexes every file and directory on the driver before any task starts, and creates a
Hadoop reader per file. For small files this overhead dominates the read time. This module instead
distributes the paths as a DataFrame, so tasks list directories and read files with Arrow.
"""

import itertools
import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinlake.operators.frames import to_ddl, create_literal_df
from spinlake.storage.arrow_stores import resolve_uri
from spinlake.storage.scratch import materialize
from spinlake.storage.small_files import DEFAULT_PARTITION_NAME

# Column of paths relative to the table root. Directory paths end with a slash.
FILE_PATH = "_file_path"

# Spark's reader is better for fewer or larger files: it splits them and prunes unneeded data.
MANY_FILES = 2_000
SMALL_FILE_BYTES = 1 << 20

_ROOT = "/"
# File and directory names that Spark's readers ignore.
_IGNORED_NAME_PATTERN = re.compile(r"^\.|^_[^=]*$|\._COPYING_$")
_PERCENT_ESCAPE_PATTERN = re.compile("%([0-9A-Fa-f]{2})")
_FILES_PER_TASK = 2_000
_ROWS_PER_BATCH = 4_096

_Batches = Iterator[pa.RecordBatch]


def detect_small_file_layout(uri: str) -> list[str]:
    """Return the partition columns if the table has many small files, otherwise an empty list.

    Only the first MANY_FILES files are sampled. This affects the choice of reader, not the result.
    """
    _, base = resolve_uri(uri)
    try:
        files = list(itertools.islice(_walk_files(base, _ROOT), MANY_FILES))
        total_bytes = sum(os.path.getsize(f"{base}{path}".encode()) for path in files)
    except OSError:
        return []
    if len(files) < MANY_FILES or total_bytes > MANY_FILES * SMALL_FILE_BYTES:
        return []
    return list(_parse_partition_values(files[0]))


def read_with_arrow(
    spark: SparkSession, columns: Mapping[str, str], folders: Sequence[str], uri: str
) -> DataFrame:
    """Read the partition directories under `uri`, adding a FILE_PATH column.

    As with Spark's reader, files are listed at call time and columns missing from a file are read
    as null. The file listing is materialized in scratch storage.
    """
    string_overrides = {name: "string" for name in columns if name.lower() in folders}
    schema = StructType.fromDDL(
        to_ddl({**columns, **string_overrides, FILE_PATH: "string"})
    )
    files_df = materialize(_list_data_files(spark, uri, len(folders)))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files_df.count() // _FILES_PER_TASK
    )
    # Drop the size estimate via an RDD. Otherwise Spark would use the listing's size for the whole
    # table and broadcast it.
    files_df = spark.createDataFrame(files_df.rdd, files_df.schema, verifySchema=False)
    read_files = partial(_read_files, uri, list(folders), to_arrow_schema(schema))
    df = files_df.repartition(num_partitions, FILE_PATH).mapInArrow(read_files, schema)
    return df.withColumns(
        {name: F.col(name).cast(columns[name]) for name in string_overrides}
    )


def _list_data_files(spark: SparkSession, uri: str, depth: int) -> DataFrame:
    """List data files in parallel, repartitioning at each directory level to avoid skew."""
    _, base = resolve_uri(uri)
    paths_df = create_literal_df(spark, [(_ROOT,)], {FILE_PATH: "string"})
    for _ in range(depth):
        paths_df = paths_df.mapInArrow(
            partial(_list_path_batches, _entries, base), paths_df.schema
        )
        paths_df = paths_df.repartition(
            spark.sparkContext.defaultParallelism, FILE_PATH
        )
    return paths_df.mapInArrow(
        partial(_list_path_batches, _walk_files, base), paths_df.schema
    )


def _list_path_batches(
    below: Callable[[str, str], Iterator[str]], base: str, batches: _Batches
) -> _Batches:
    entries = (entry for path in _iter_paths(batches) for entry in below(base, path))
    while chunk := list(itertools.islice(entries, _ROWS_PER_BATCH)):
        yield pa.record_batch([chunk], names=[FILE_PATH])


def _iter_paths(batches: _Batches) -> Iterator[str]:
    return (path for batch in batches for path in batch[FILE_PATH].to_pylist())


def _entries(base: str, path: str) -> Iterator[str]:
    """Yield a directory's subdirectories and data files, or `path` itself if it is a file."""
    if not path.endswith("/"):
        yield path
        return
    with os.scandir(f"{base}{path}".encode()) as entries:
        for entry in entries:
            name = entry.name.decode()
            if _IGNORED_NAME_PATTERN.search(name):
                continue
            if entry.is_dir():
                yield f"{path}{name}/"
            elif path != _ROOT and entry.stat().st_size:
                yield f"{path}{name}"


def _walk_files(base: str, path: str) -> Iterator[str]:
    for entry in _entries(base, path):
        yield from _walk_files(base, entry) if entry.endswith("/") else [entry]


def _parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse the partition values in a file path, keyed by lowercase column name."""
    partition_values = {}
    for segment in itertools.takewhile(lambda part: "=" in part, path.split("/")[1:-1]):
        name, value = (
            _PERCENT_ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), part)
            for part in segment.split("=", 1)
        )
        partition_values[name.lower()] = (
            None if value == DEFAULT_PARTITION_NAME else value
        )
    return partition_values


def _read_files(
    uri: str, folders: list[str], schema: pa.Schema, batches: _Batches
) -> _Batches:
    """Yield record batches, combining small files and streaming large ones to bound memory."""
    fs, base = resolve_uri(uri)
    chunks, buffered_rows = [], 0
    for path in _iter_paths(batches):
        partition_values = _parse_partition_values(path)
        if list(partition_values) != folders:
            raise ValueError(
                f"{base}{path} does not lie in folders by {', '.join(folders)}"
            )
        with fs.open_input_file(f"{base}{path}") as file:
            for batch in pq.ParquetFile(file).iter_batches(
                _ROWS_PER_BATCH, use_threads=False
            ):
                chunks.append((partition_values | {FILE_PATH: path}, batch))
                buffered_rows += batch.num_rows
                if buffered_rows >= _ROWS_PER_BATCH:
                    yield _concat_batches(chunks, schema)
                    chunks, buffered_rows = [], 0
    if chunks:
        yield _concat_batches(chunks, schema)


def _concat_batches(
    chunks: list[tuple[dict, pa.RecordBatch]], schema: pa.Schema
) -> pa.RecordBatch:
    """Concatenate batches into one that matches `schema`, adding the path-derived columns."""
    path_values, batches = zip(*chunks)
    batch_indices = np.repeat(
        np.arange(len(batches)), [batch.num_rows for batch in batches]
    )
    batch_cols = [
        dict(zip(map(str.lower, batch.schema.names), batch.columns))
        for batch in batches
    ]

    def build_column(name: str, dtype: pa.DataType) -> pa.Array:
        if name in path_values[0]:
            return pa.array([values[name] for values in path_values], dtype).take(
                batch_indices
            )
        parts = (
            columns[name] if name in columns else pa.nulls(batch.num_rows, dtype)
            for columns, batch in zip(batch_cols, batches)
        )
        return pa.concat_arrays(
            [part if part.type == dtype else part.cast(dtype) for part in parts]
        )

    arrays = [build_column(field.name.lower(), field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)
