"""Write large numbers of small Parquet files to a mounted filesystem.

Without its native library, Hadoop spawns a `chmod` process for every file and directory it
creates, which dominates the write time for small files. Tasks write with Arrow to avoid this.
"""

import itertools
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.storage.arrow_stores import resolve_uri

DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"
# Characters that must be escaped in Hive-style partition directory names.
_UNSAFE_CHAR_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_BATCHES_PER_ROW_GROUP = 32


def can_write_with_arrow(spark: SparkSession, uri: str) -> bool:
    """Return whether `uri` is on a mounted filesystem and Arrow supports the session's codec."""
    return uri.startswith("file:") and spark.conf.get(_CODEC_CONF_KEY).lower() in (
        "snappy",
        "gzip",
        "zstd",
    )


def lazy_arrow_write(
    df: DataFrame, partition_cols: Sequence[str], uri: str
) -> DataFrame:
    """Return an empty DataFrame that, when evaluated, writes `df` to partitions under `uri`.

    Pass the result to Spark's writer for the same URI, which clears the directory before the tasks
    start and marks it complete after they finish. Each file becomes visible only once it is fully
    written, and a retried task overwrites its own files.
    """
    codec = df.sparkSession.conf.get(_CODEC_CONF_KEY).lower()
    job_id = uuid.uuid4()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_uri(uri)
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{job_id}.{codec}.parquet"
        )
        for partition_dir, slices in itertools.groupby(
            _split_by_partition(batches, partition_cols), lambda item: item[0]
        ):
            fs.create_dir(f"{base}/{partition_dir}")
            temp_path, (_, first_batch) = (
                f"{base}/{partition_dir}/.draft-{uuid.uuid4().hex}",
                next(slices),
            )
            partition_batches = itertools.chain(
                [first_batch], (batch for _, batch in slices)
            )
            with pq.ParquetWriter(
                temp_path,
                first_batch.schema,
                fs,
                compression=codec,
                write_page_checksum=True,
            ) as writer:
                while row_group := list(
                    itertools.islice(partition_batches, _BATCHES_PER_ROW_GROUP)
                ):
                    writer.write_table(pa.Table.from_batches(row_group))
            fs.move(temp_path, f"{base}/{partition_dir}/{file_name}")
        return iter(())

    cast_df = df.withColumns(
        {name: F.col(name).cast("string") for name in partition_cols}
    )
    # Nulls and empty strings share a partition directory, so they must sort as one value.
    sorted_df = cast_df.fillna("", list(partition_cols)).sortWithinPartitions(
        *partition_cols
    )
    return sorted_df.mapInArrow(write_files, df.schema)


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], partition_cols: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (partition directory, batch slice) pairs with the partition columns dropped."""
    for batch in batches:
        data_batch = batch.drop_columns(list(partition_cols))
        offset = 0
        for values, group in itertools.groupby(
            zip(*(batch[name].to_pylist() for name in partition_cols))
        ):
            num_rows = len(list(group))
            yield "/".join(
                map(_partition_dir_name, partition_cols, values)
            ), data_batch.slice(offset, num_rows)
            offset += num_rows


def _partition_dir_name(column: str, value: str) -> str:
    escaped_name, escaped_value = (
        _UNSAFE_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", part)
        for part in (column, value)
    )
    return f"{escaped_name}={escaped_value or DEFAULT_PARTITION_NAME}"
