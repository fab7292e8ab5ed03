"""Tests for distributed listing and reading of tables with many small files."""

import itertools
import string
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from spinlake.operators.frames import to_ddl
from spinlake.operators.sizes import fits_broadcast
from spinlake.plans.audit import audit
from spinlake.plans.compaction import SONGS_BY_YEAR, compact_songs
from spinlake.star.tables import SONGS
from spinlake.storage import small_file_reader
from spinlake.storage.lake import Lake, Table
from spinlake.storage.staging import append_once, rewrite_table
from tests.builders import at, make_df, write_files
from tests.comparison import assert_rows

NOTES = Table(
    "notes",
    {"topic": "string", "year": "int", "text": "string"},
    folders=("year", "topic"),
    many_folders=True,
)


@pytest.fixture
def two_are_many(monkeypatch):
    """Lower the file count threshold so that a two-file table uses the small-file reader."""
    monkeypatch.setattr(small_file_reader, "MANY_FILES", 2)


@pytest.fixture
def two_notes(lake, two_are_many):
    return lake.store(NOTES, notes(lake, ("a", 1, "first"), ("b", 2, "second")))


def notes(lake, *rows):
    return make_df(lake.spark, rows, **NOTES.columns)


def is_indexed_in_one_process(df):
    return bool(df.inputFiles())


def test_many_artist_partitions_are_listed_and_read_by_few_tasks(spark, lake):
    songs = [
        (f"S{n}", f"T{n}", f"A{n % 2100}", 2000 + n % 3, 200.5) for n in range(21_000)
    ]
    stored_df = lake.store(SONGS, make_df(spark, songs, **SONGS.columns))
    assert not is_indexed_in_one_process(stored_df)
    assert stored_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert stored_df.dtypes == list(SONGS.columns.items())
    assert_rows(stored_df, songs)


def test_small_file_reader_matches_native_reader(spark, tmp_path, two_are_many):
    lake = Lake(spark, str(tmp_path / "a lake, 100%"))
    topics = [None, "", "007", "%41", " O'Dé ", "..", "a\tb\n", string.punctuation]
    rows = itertools.product(topics, [None, -1, 0], [None, "", "x", "x"])
    lake.replace(NOTES, notes(lake, *rows))
    evolved_table = replace(
        NOTES, columns={**NOTES.columns, "seen": "timestamp", "plays": "bigint"}
    )
    columns = {"topic": "string", "year": "int", "SEEN": "timestamp", "plays": "int"}
    appended_df = make_df(spark, [("007", 0, at(5), 3)], **columns)
    appended_df.write.partitionBy(*NOTES.folders).parquet(
        lake.path(NOTES), mode="append"
    )
    # Simulate files left behind by interrupted jobs.
    leftover_files = [
        "_temporary/0/x",
        "stray",
        "year=0/topic=007/.draft",
        "year=0/topic=007/x._COPYING_",
    ]
    write_files(Path(lake.path(NOTES)), dict.fromkeys(leftover_files, ["no parquet"]))
    Path(lake.path(NOTES), "year=0/topic=007/empty.parquet").touch()

    stored_df = lake.read(evolved_table)
    reader = spark.read.schema(to_ddl(evolved_table.columns))
    expected_df = reader.parquet(lake.path(NOTES)).select(*evolved_table.columns)
    assert not is_indexed_in_one_process(stored_df)
    assert stored_df.schema == expected_df.schema and stored_df.count() == 97
    assert_rows(stored_df, expected_df)


def test_file_listing_is_fixed_at_read_time(lake, two_notes):
    append_once(
        lake, NOTES, "later", notes(lake, ("a", 1, "third"), ("c", 3, "fourth"))
    )
    assert_rows(two_notes.select("text"), [("first",), ("second",)])
    rewrite_table(lake, NOTES, lake.read(NOTES).filter("topic = 'a'"))
    assert_rows(lake.read(NOTES), [("a", 1, "first"), ("a", 1, "third")])


def test_large_table_with_few_files_is_not_broadcastable(
    spark, lake, two_are_many, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", 50_000)
    text = F.sha2(F.col("id").cast("string"), 256)
    df = (
        spark.range(50_000)
        .select(F.lit("a"), F.col("id") % 2, text)
        .toDF(*NOTES.columns)
    )
    stored_df = lake.store(NOTES, df)
    assert not is_indexed_in_one_process(stored_df) and not fits_broadcast(stored_df)
    assert_rows(stored_df, df)


def test_large_files_and_other_filesystems_use_native_reader(
    lake, two_notes, mounted, monkeypatch
):
    assert is_indexed_in_one_process(Lake(lake.spark, f"{mounted}/lake").read(NOTES))
    monkeypatch.setattr(small_file_reader, "SMALL_FILE_BYTES", 100)
    assert is_indexed_in_one_process(lake.read(NOTES))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        lake.read(SONGS)


def test_corrupt_file_makes_table_unreadable(lake, two_notes):
    # Simulate a corrupt Parquet file.
    write_files(
        Path(lake.path(NOTES)), {"year=1/topic=a/damaged.parquet": ["no parquet"]}
    )
    assert_rows(audit(lake, [NOTES]).select("readable", "row_count"), [(False, None)])


def test_mismatched_partition_layout_raises(lake, two_notes):
    notes(lake, ("c", 3, "third")).write.partitionBy("year").parquet(
        lake.path(NOTES), "append"
    )
    with pytest.raises(PythonException, match="does not lie in folders by year"):
        lake.read(NOTES).count()


def test_compaction_counts_input_files_with_small_file_reader(
    spark, lake, two_are_many
):
    songs = [(f"S{n}", f"T{n}", f"A{n % 12}", 0, 200.5) for n in range(90)]
    lake.replace(SONGS, make_df(spark, songs, **SONGS.columns))
    files = list(Path(lake.path(SONGS)).rglob("*.parquet"))
    assert not is_indexed_in_one_process(lake.read_with_file_ids(SONGS))
    assert_rows(compact_songs(lake), [(0, 90, 12, len(files), 1)])
    assert_rows(lake.read(SONGS_BY_YEAR), songs)
