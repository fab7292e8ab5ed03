"""A data lake with one Parquet directory per table under a root path, and no metastore."""

import logging
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spinlake.operators.frames import to_ddl, create_literal_df
from spinlake.session import shared_setting, shuffle_partitions
from spinlake.storage.files import NO_CHECKSUM_FILES, FileSystem
from spinlake.storage.scratch import scratch_folder
from spinlake.storage.small_file_reader import (
    FILE_PATH,
    read_with_arrow,
    detect_small_file_layout,
)
from spinlake.storage.small_files import (
    DEFAULT_PARTITION_NAME,
    can_write_with_arrow,
    lazy_arrow_write,
)

_log = logging.getLogger(__name__)

Layouts = Mapping[str, tuple[str, ...]]

# Writer option that controls whether a successful write creates a `_SUCCESS` marker.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Unlike the default INT96, this type has statistics that let timestamp filters skip row groups.
_TIMESTAMP_MICROS_CONF = "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, schema (`columns`) and partition columns (`folders`).

    `many_folders` marks small-file layouts, where opening files takes longer than writing data.
    `dealt_by_job` marks tables whose job already colocates each partition's rows before writing.
    """

    name: str
    columns: Mapping[str, str]
    folders: tuple[str, ...] = ()
    many_folders: bool = False
    dealt_by_job: bool = False


class Lake:
    """Reads and writes tables under a root. `layouts` overrides partition columns by table name.

    Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, layouts: Layouts | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._layouts = dict(layouts or {})

    @classmethod
    def scratch(cls, spark: SparkSession, layouts: Layouts | None = None) -> "Lake":
        """Create an empty lake in the shared scratch space."""
        return cls(spark, scratch_folder(spark, "lake"), layouts)

    @cached_property
    def files(self) -> FileSystem:
        """The file system that holds the lake."""
        return FileSystem(self.spark, self.root)

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        """Check whether the table's directory exists."""
        return self.files.exists(self.path(table))

    def is_finished(self, table: Table) -> bool:
        """Check whether the table has the `_SUCCESS` marker of a completed write."""
        return self.files.exists(f"{self.path(table)}/{_SUCCESS_MARKER}")

    def mark_finished(self, table: Table) -> None:
        """Add a `_SUCCESS` marker to a table whose files were committed or validated separately."""
        self.files.touch(f"{self.path(table)}/{_SUCCESS_MARKER}")

    def as_stored(self, table: Table) -> Table:
        """Return the table definition extended with any extra columns found in its data files."""
        if not any(self.files.data_files(self.path(table))):
            return table
        stored_dtypes = (
            self.spark.read.option("mergeSchema", True).parquet(self.path(table)).dtypes
        )
        extra_cols = {
            name: dtype for name, dtype in stored_dtypes if name not in table.columns
        }
        return replace(table, columns={**table.columns, **extra_cols})

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared types and column order, even when it is empty.

        Partition paths cannot encode empty strings, so those partition values are read as null.
        """
        return self.read_from(table, self.path(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.read(table) if self.has(table) else self.empty(table)

    def read_days(self, table: Table, days: Iterable[date | int | None]) -> DataFrame:
        """Read the given date or day-number partitions without listing files in any others."""
        (partition_col,) = table.folders
        path = self.path(table)
        requested = {
            f"{partition_col}={DEFAULT_PARTITION_NAME if day is None else day}"
            for day in days
        }
        partition_paths = [
            f"{path}/{name}"
            for name in sorted(requested.intersection(self.files.names(path)))
        ]
        if not partition_paths:
            return self.empty(table)
        reader = self.spark.read.schema(to_ddl(table.columns)).option("basePath", path)
        return reader.parquet(*partition_paths).select(*table.columns)

    def stored_dates(
        self, table: Table, dates: Iterable[date | None]
    ) -> list[date | None]:
        """Return the subset of `dates` that have a partition in a date-partitioned table."""
        (partition_col,) = table.folders
        names = set(self.files.names(self.path(table)))
        return [
            day
            for day in dates
            if f"{partition_col}={day or DEFAULT_PARTITION_NAME}" in names
        ]

    def read_from(self, table: Table, path: str) -> DataFrame:
        """Read an arbitrary directory using the table's schema."""
        df, _ = self._scan(table, path)
        return df.select(*table.columns)

    def read_with_file_ids(self, table: Table) -> DataFrame:
        """Read the table with a `file_id` column that identifies each row's source file."""
        df, file_path_col = self._scan(table, self.path(table))
        return df.select(*table.columns, F.xxhash64(file_path_col).alias("file_id"))

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_literal_df(self.spark, [], table.columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table, removing all existing partitions."""
        start_time = time.monotonic()
        self.write_to(table, self.path(table), df)
        _log.info(
            "stored %s in %.1f s", self.path(table), time.monotonic() - start_time
        )

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def write_to(self, table: Table, path: str, df: DataFrame) -> None:
        """Overwrite an arbitrary directory with `df`, using the table's schema and partitioning."""
        writer = self._writer(table, path, df).option(
            "partitionOverwriteMode", "static"
        )
        with shared_setting(df.sparkSession, *_TIMESTAMP_MICROS_CONF):
            writer.option(SUCCESS_MARKER_OPTION, True).parquet(path, mode="overwrite")

    def _scan(self, table: Table, path: str) -> tuple[DataFrame, str]:
        """Pick a reader for the file layout; return the DataFrame and its file path column name."""
        if table.many_folders:
            uri = FileSystem(self.spark, path).uri(path)
            if can_write_with_arrow(self.spark, uri) and (
                layout := detect_small_file_layout(uri)
            ):
                return (
                    read_with_arrow(self.spark, table.columns, layout, uri),
                    FILE_PATH,
                )
        return (
            self.spark.read.schema(to_ddl(table.columns)).parquet(path),
            "_metadata.file_path",
        )

    def _writer(self, table: Table, path: str, df: DataFrame) -> DataFrameWriter:
        """Build a writer that limits files per partition but splits large partitions across tasks."""
        partition_cols = self._layouts.get(table.name, table.folders)
        df = df.select(
            *(F.col(name).cast(dtype) for name, dtype in table.columns.items())
        )
        if partition_cols and table.many_folders:
            num_tasks = max(
                shuffle_partitions(self.spark),
                self.spark.sparkContext.defaultParallelism,
            )
            df = df.repartitionByRange(
                num_tasks, *partition_cols, F.xxhash64(*table.columns)
            )
            uri = FileSystem(self.spark, path).uri(path)
            if can_write_with_arrow(df.sparkSession, uri):
                df = lazy_arrow_write(df, partition_cols, uri)
        elif partition_cols and not table.dealt_by_job:
            df = df.hint("rebalance", *partition_cols)
        return df.write.options(**NO_CHECKSUM_FILES).partitionBy(*partition_cols)
