"""Parquet input tables containing parsed records and archived raw lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spinlake.session import run_concurrently
from spinlake.sources.archive import restore_files
from spinlake.sources.datasets import (
    LOG_FIELDS,
    LOG_FILES,
    SONG_FIELDS,
    SONG_FILES,
    Dataset,
)
from spinlake.sources.events import to_events
from spinlake.sources.json_files import read_records, with_file_date
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import scratch_folder

# The parsed log has lowercase column names, bigint session IDs and a delivery date.
PARSED_LOG = Table(
    "log_data.parquet",
    {name.lower(): dtype for name, dtype in LOG_FIELDS.items()}
    | {"sessionid": "bigint", "file_date": "date"},
)
PARSED_CATALOG = Table("song_data.parquet", SONG_FIELDS)
CATALOG_UPDATES = Table(
    "song_updates.parquet", SONG_FIELDS | {"delivered_at": "timestamp"}
)

LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "raw_line": "string"}
_ARCHIVES = {
    SONG_FILES.name: Table("song_lines.parquet", LINE_COLUMNS),
    LOG_FILES.name: Table("log_lines.parquet", LINE_COLUMNS),
}


def parse_inputs(
    spark: SparkSession, input_root: str, output_dir: str, recursive: bool = False
) -> None:
    """Parse both JSON datasets into Parquet input tables, which reports read much faster."""
    lake = Lake(spark, output_dir)
    log_df = with_file_date(read_records(spark, input_root, LOG_FILES, recursive))
    catalog = read_records(spark, input_root, SONG_FILES, recursive)
    run_concurrently(
        spark,
        lambda: lake.replace(PARSED_LOG, log_df.toDF(*PARSED_LOG.columns)),
        lambda: lake.replace(PARSED_CATALOG, catalog.hint("rebalance")),
    )


def read_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the activity log as delivered."""
    return Lake(spark, input_dir).read(PARSED_LOG)


def read_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the activity log and convert it to events."""
    return to_events(read_log(spark, input_dir))


def read_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the song catalog."""
    return Lake(spark, input_dir).read(PARSED_CATALOG)


def read_catalog_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the catalog records delivered after the initial load."""
    return Lake(spark, input_dir).read(CATALOG_UPDATES)


def read_archive(spark: SparkSession, input_dir: str, dataset: Dataset) -> DataFrame:
    """Read the archived raw lines of a dataset's JSON files."""
    return Lake(spark, input_dir).read(_ARCHIVES[dataset.name])


def restore_json(spark: SparkSession, input_dir: str, *datasets: Dataset) -> str:
    """Restore the datasets' archived JSON files to a scratch directory and return its path."""
    archives = [read_archive(spark, input_dir, dataset) for dataset in datasets]
    root = scratch_folder(spark, "input")
    restore_files(reduce(DataFrame.union, archives), root)
    return root
