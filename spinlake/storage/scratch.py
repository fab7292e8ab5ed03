"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from spinlake.storage.files import NO_CHECKSUM_FILES, FileSystem

# Each row group is read by one task, so small row groups allow parallel reads even with few files.
SCRATCH_OPTIONS = NO_CHECKSUM_FILES | {"parquet.block.size": str(8 << 20)}


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    path = _new_path(spark, prefix)
    FileSystem(spark, path).make_temporary_folder(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer an
    accurate size for planning downstream joins.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "step"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and clean up on exit, so long-running jobs do not leak files."""
    path = _new_path(rows.sparkSession, "stage")
    with FileSystem(rows.sparkSession, path).working_folder(path):
        yield _write_and_read_back(rows, path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory, which MLlib also uses, to scratch storage if unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_folder(spark, "checkpoints"))


def _new_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**SCRATCH_OPTIONS).parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


@cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="spinlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
