"""Tests for the full refresh and audit. All records and malformed lines are synthetic."""

from pathlib import Path

import pytest

from spinlake import Lake, audit, full_refresh, load_activity
from spinlake.star.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from tests.builders import at, make_df, log_line, play, write_files
from tests.comparison import assert_rows
from tests.failures import Stopped

SONG_LINES = [
    '{"song_id":"S1","title":"Echo","artist_id":"A1","artist_name":"Ana","year":2001}',
    '{"song_id":"S1","title":"Echo","artist_id":"A1","artist_name":"Ana","year":2001}',
    '{"song_id":"S2","title":"Echo","artist_id":"007","artist_name":"Bo","year":0}',
    '{"song_id":"S3","title":"Café","artist_id":"A1","artist_name":"Ana & Bo","year":"n/a"}',
    "not json",
]
LOG_LINES = [
    log_line(play(-0.9, lastname="Lee")),
    *[log_line(play(-0.001, lastname="Lee", level="paid", song="Café"))] * 2,
    log_line(play(0, userid="2", lastname="a/b=c", song="echo")),
    log_line(play(172800, userid="", lastname="", song=None)),
    log_line(play(ts="abc", userid="3", lastname="Berg", song="Café", sessionid="4")),
    log_line(play(100, page="Home", userid="4")),
    log_line(play(200, page="nextsong", userid="5")),
    "not json",
]
EXPECTED_ROW_COUNTS = [
    ("songs", 4),
    ("artists", 4),
    ("users", 5),
    ("time", 4),
    ("songplays", 5),
]


@pytest.fixture
def input_root(tmp_path):
    files = {"song_data/A/B/C/edge.json": SONG_LINES, "log_data/edge.json": LOG_LINES}
    return write_files(tmp_path / "input", files)


def data_files(lake, table):
    table_dir = Path(lake.path(table))
    return {path.relative_to(table_dir) for path in table_dir.rglob("*.parquet")}


def folders(lake, table):
    partition_dirs = (str(file.parent) for file in data_files(lake, table))
    return {path.replace("__HIVE_DEFAULT_PARTITION__", "") for path in partition_dirs}


def test_refresh_writes_all_tables_with_expected_partitions(input_root, lake):
    assert_rows(
        full_refresh(input_root, lake).select("table_name", "row_count"),
        EXPECTED_ROW_COUNTS,
    )
    assert folders(lake, SONGS) == {
        "year=2001/artist_id=A1",
        "year=0/artist_id=007",
        "year=/artist_id=A1",
        "year=/artist_id=",
    }
    last_names = ("Lee", "a%2Fb%3Dc", "Berg", "")
    assert folders(lake, USERS) == {f"last_name={name}" for name in last_names}
    assert folders(lake, TIME) == {
        "year=2020/month=12",
        "year=2021/month=1",
        "year=/month=",
    }
    assert folders(lake, ARTISTS) == folders(lake, SONGPLAYS) == {"."}

    songplays = lake.spark.read.parquet(lake.path(SONGPLAYS))
    assert dict(songplays.dtypes) == SONGPLAYS.columns
    assert (
        songplays.filter("songplay_id > 0").select("songplay_id").distinct().count()
        == 5
    )
    assert_rows(
        songplays.select("start_time", "user_id", "song_id", "artist_id", "session_id"),
        [
            (at(-1), "1", "S1", "A1", 1),
            (at(-1), "1", "S2", "007", 1),
            (at(-1), "1", "S3", "A1", 1),
            (at(-1), "1", "S3", "A1", 1),
            (None, "3", "S3", "A1", None),
        ],
    )


def test_refresh_overwrites_existing_data(input_root, lake):
    full_refresh(input_root, lake)
    write_files(Path(input_root), {"log_data/edge.json": [log_line(play(page="Home"))]})
    report = full_refresh(input_root, lake).select("table_name", "row_count")
    assert_rows(
        report, [*EXPECTED_ROW_COUNTS[:2], ("users", 0), ("time", 0), ("songplays", 0)]
    )
    assert folders(lake, USERS) == folders(lake, TIME) == set()


def test_restart_skips_only_tables_completed_by_same_run(input_root, lake, monkeypatch):
    def fail_on_time_table(table, df):
        if table is TIME:
            write_files(
                Path(lake.path(TIME)), {"_temporary/0/task_1/half.parquet": ["debris"]}
            )
            raise Stopped
        Lake.replace(lake, table, df)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(lake, "replace", fail_on_time_table)
        full_refresh(input_root, lake, run_id="monday")
    song_files = data_files(lake, SONGS)

    report = full_refresh(input_root, lake, run_id="monday")
    assert_rows(report.select("table_name", "row_count"), EXPECTED_ROW_COUNTS)
    assert data_files(lake, SONGS) == song_files
    assert not list(Path(lake.root).rglob("half.parquet"))

    full_refresh(input_root, lake, run_id="tuesday")
    assert data_files(lake, SONGS).isdisjoint(song_files)


def test_activity_load_requires_songs_table(input_root, lake):
    with pytest.raises(FileNotFoundError, match="load the catalogue"):
        load_activity(input_root, lake)
    assert not Path(lake.root).exists()


def test_refresh_without_logs_fails_before_writing(tmp_path, lake):
    songs_only_root = write_files(
        tmp_path / "input", {"song_data/A/B/C/edge.json": SONG_LINES}
    )
    with pytest.raises(FileNotFoundError, match="log_data"):
        full_refresh(songs_only_root, lake)
    assert not Path(lake.root).exists()


def test_audit_reports_unreadable_tables_without_modifying_lake(lake):
    lake.replace(ARTISTS, make_df(lake.spark, [("A1",), ("A2",)], **ARTISTS.columns))
    lake.replace(USERS, lake.empty(USERS))
    invalid_files = {
        "songplays/part-0.parquet": ["no parquet"],
        "time/_temporary/0/x": [""],
    }
    paths_before = set(Path(write_files(Path(lake.root), invalid_files)).rglob("*"))
    assert_rows(
        audit(lake).selectExpr(
            "table_name", "readable", "row_count", "length(error) > 0"
        ),
        [
            ("songs", False, None, True),
            ("artists", True, 2, None),
            ("users", True, 0, None),
            ("time", False, None, True),
            ("songplays", False, None, True),
        ],
    )
    assert set(Path(lake.root).rglob("*")) == paths_before
