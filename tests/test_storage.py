"""Tests for partitioned table storage and recovery from interrupted writes."""

import itertools
import string
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinlake.star.tables import SONGS
from spinlake.storage.files import FileSystem
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import materialize, shared_folder, staged
from spinlake.storage.small_files import lazy_arrow_write
from spinlake.storage.snapshots import merge_snapshot, read_snapshot
from spinlake.storage.staging import Staging, StaleLoad, append_once, rewrite_table
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.failures import Stopped, stopping_at

NOTES = Table(
    "notes", {"topic": "string", "number": "int"}, folders=("topic",), many_folders=True
)


def notes(lake, *rows):
    return make_df(lake.spark, rows, **NOTES.columns)


def list_subfolders(lake, table):
    return {path.name for path in Path(lake.path(table)).iterdir() if path.is_dir()}


def test_partition_values_round_trip_as_strings(lake):
    topics = [
        "007",
        "1e3",
        "2021-01-01",
        "a/b=c",
        "50%",
        "%41",
        " O'Dé ",
        "..",
        "*",
        None,
    ]
    stored_df = lake.store(
        NOTES, notes(lake, ("", 0), *((topic, 1) for topic in topics))
    )
    assert stored_df.dtypes == list(NOTES.columns.items())
    assert_rows(stored_df, [(None, 0), *((topic, 1) for topic in topics)])


def test_replace_removes_old_partitions_even_in_dynamic_overwrite_mode(lake, settings):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    lake.replace(NOTES, notes(lake, ("old", 1), ("both", 2)))
    lake.replace(NOTES, notes(lake, ("both", 3)))
    assert list_subfolders(lake, NOTES) == {"topic=both"}
    assert_rows(lake.store(NOTES, notes(lake)), [])


def test_skewed_partition_is_written_by_multiple_tasks(lake):
    lake.replace(NOTES, notes(lake, ("cold", 0), *(("hot", n) for n in range(400))))
    assert len(list(Path(lake.path(NOTES)).glob("topic=hot/*.parquet"))) > 2


def test_local_arrow_writer_matches_spark_partition_layout(lake, mounted, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    columns = {"topic": "string", "year": "int", "number": "int"}
    table = Table("notes", columns, folders=("topic", "year"), many_folders=True)
    topics = [None, "", "a\tb\x7f", string.punctuation]
    rows = list(itertools.product(topics, [None, -1, 2021], range(90)))
    df = make_df(lake.spark, rows, **columns)
    stored_df = lake.store(table, df)
    Lake(lake.spark, f"{mounted}/other").replace(table, df)

    arrow_dir = Path(lake.path(table))
    spark_dir = Path(lake.root).parent / "other" / table.name
    arrow_partitions, spark_partitions = (
        {file.parent.relative_to(root) for file in root.rglob("*.parquet")}
        for root in (arrow_dir, spark_dir)
    )
    assert arrow_partitions == spark_partitions and len(arrow_partitions) == 9
    assert all(
        "arrow" in pq.read_metadata(file).created_by
        for file in arrow_dir.rglob("*.parquet")
    )
    assert lake.is_finished(table)
    assert_rows(
        stored_df, [(topic or None, year, number) for topic, year, number in rows]
    )


def test_arrow_write_is_idempotent_when_tasks_rerun(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake, 100%"))
    songs = [(f"S{n}", f"T{n}", f"A{n % 7}", 2000 + n % 3, 200.5) for n in range(60)]
    songs_df = materialize(make_df(spark, songs, **SONGS.columns))
    write_job = lazy_arrow_write(
        songs_df, SONGS.folders, lake.files.uri(lake.path(SONGS))
    )
    assert write_job.collect() == write_job.collect() == []
    assert_rows(lake.read(SONGS), songs)


def test_partition_layout_can_be_overridden(lake):
    Lake(lake.spark, lake.root, {"notes": ()}).replace(NOTES, notes(lake, ("a", 1)))
    assert list_subfolders(lake, NOTES) == set()
    assert_rows(lake.read(NOTES), [("a", 1)])


@pytest.mark.parametrize(
    ("step", "call"), [("touch", 1), ("move", 1), ("move", 2), ("move", 3)]
)
def test_append_is_idempotent_after_failure_at_any_step(lake, step, call):
    append_once(lake, NOTES, "first", notes(lake, ("a", 1)))
    second_batch_df = notes(lake, ("a", 2), ("b/c", 3))
    with stopping_at(FileSystem, step, call):
        append_once(lake, NOTES, "2021/02", second_batch_df)
    for _ in range(2):
        append_once(lake, NOTES, "2021/02", second_batch_df)
    assert_rows(lake.read(NOTES), [("a", 1), ("a", 2), ("b/c", 3)])


def test_interrupted_merge_preserves_previous_snapshot(lake):
    def sum_by_topic(df):
        return df.groupBy("topic").agg(F.sum("number").cast("int").alias("number"))

    for _ in range(2):
        merge_snapshot(lake, NOTES, notes(lake, ("a", 1)), sum_by_topic)
    with stopping_at(FileSystem, "touch"):
        merge_snapshot(lake, NOTES, notes(lake, ("a", 100)), sum_by_topic)
    assert_rows(read_snapshot(lake, NOTES), [("a", 2)])
    merge_snapshot(lake, NOTES, notes(lake, ("b", 5)), sum_by_topic)
    assert_rows(read_snapshot(lake, NOTES), [("a", 2), ("b", 5)])
    assert_rows(lake.spark.read.parquet(lake.path(NOTES)), [(2, "a"), (5, "b")])


@pytest.mark.parametrize("call", [1, 2, 3])
def test_interrupted_rewrite_preserves_commit_markers(lake, call):
    append_once(lake, NOTES, "first", notes(lake, ("a", 1), ("b", 2)))
    with stopping_at(FileSystem, "move", call):
        rewrite_table(lake, NOTES, lake.read(NOTES).filter("number = 2"))
    with pytest.raises(FileNotFoundError):
        read_snapshot(lake, NOTES)
    append_once(lake, NOTES, "first", notes(lake, ("a", 1), ("b", 2)))
    assert_rows(lake.read(NOTES), [("b", 2)])
    assert not Staging(lake, NOTES).holds_rows()


def test_replaying_load_after_replace_raises_stale_load_error(lake):
    append_once(lake, NOTES, "february", notes(lake, ("a", 1)))
    lake.replace(NOTES, notes(lake, ("b", 2)))
    append_once(lake, NOTES, "march", notes(lake, ("c", 3)))
    with pytest.raises(StaleLoad):
        append_once(lake, NOTES, "february", notes(lake, ("a", 1)))
    assert_rows(lake.read(NOTES), [("b", 2), ("c", 3)])


def test_timestamps_have_min_max_statistics_despite_int96_session_config(spark, lake):
    table = Table("times", {"start_time": "timestamp"})
    lake.replace(
        table, spark.range(1, numPartitions=1).select(F.now().alias("start_time"))
    )
    (file,) = Path(lake.path(table)).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_rewrite_interrupted_after_truncate_is_recovered(lake, monkeypatch):
    filtered_df = lake.store(NOTES, notes(lake, ("a", 1), ("b", 2))).filter(
        "number = 2"
    )

    def truncate_and_fail(table, df):
        Lake.replace(lake, table, lake.empty(table) if table is NOTES else df)
        if table is NOTES:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(lake, "replace", truncate_and_fail)
        rewrite_table(lake, NOTES, filtered_df)
    append_once(lake, NOTES, "later", notes(lake, ("c", 3)))
    Staging(lake, NOTES).recover()
    assert_rows(lake.read(NOTES), [("b", 2), ("c", 3)])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_staged_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(Stopped), staged(spark.range(3, numPartitions=1)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and staged_df.count() == 3
        raise Stopped
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_existing_directory_is_rejected_as_temp_dir(lake, tmp_path):
    with pytest.raises(FileExistsError):
        lake.files.make_temporary_folder(str(tmp_path))
    with pytest.raises(FileExistsError), lake.files.working_folder(str(tmp_path)):
        pass
    assert tmp_path.exists()
