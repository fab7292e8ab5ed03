"""End-to-end CLI tests, from JSON input files to reports."""

import json
from pathlib import Path

import pytest

from spinlake.cli import main
from spinlake.star.tables import SONGPLAYS, USERS
from spinlake.streaming.hourly import hourly_plays
from tests.builders import log_line, play, song, write_files
from tests.comparison import assert_rows


@pytest.fixture
def input_root(tmp_path):
    events = [play(0), play(1, userid="2"), play(2, userid="2", page="Close Account")]
    files = {
        "song_data/A/B/C/a.json": [json.dumps(song())],
        "log_data/2021-01-01-events.json": list(map(log_line, events)),
        "log_data/2021-01-09-events.json": [log_line(play(3))],
    }
    return write_files(tmp_path / "input", files)


def test_refresh_append_and_erase(spark, input_root, lake):
    assert (
        main(["refresh", input_root, lake.root, "--layout", "songs=year"], spark) == 0
    )
    assert list(Path(lake.root).glob("songs/year=2001/*.parquet"))
    for _ in range(2):
        assert main(["append", input_root, lake.root, "again"], spark) == 0
    assert (lake.read(SONGPLAYS).count(), lake.read(USERS).count()) == (6, 2)
    assert main(["erase", input_root, lake.root], spark) == 0
    assert (lake.read(SONGPLAYS).count(), lake.read(USERS).count()) == (4, 1)


def test_validate_and_compact_after_separate_catalog_and_activity_loads(
    spark, input_root, lake, capsys
):
    for command in ("load-catalog", "load-activity", "validate"):
        assert main([command, input_root, lake.root], spark) == 0
    for command, *extra_args in (["check-keys"], ["compact"], ["diff", lake.root]):
        assert main([command, lake.root, *extra_args], spark) == 0
    output_lines = capsys.readouterr().out.replace(" ", "").split()
    assert {"|users|2|0|0|0|0|0|3|", "|2001|1|1|1|1|", "|songplays|3|0|0|"} <= set(
        output_lines
    )


def test_catalog_updates_are_merged_and_backfilled(
    spark, input_root, lake, tmp_path, capsys
):
    write_files(
        Path(input_root), {"log_data/more.json": [log_line(play(9, song="Tide"))]}
    )
    new_song = {"song_data/A/B/C/b.json": [json.dumps(song("S2", "Tide"))]}
    updates_root = write_files(tmp_path / "updates", new_song)
    expected_rows = {
        ("refresh", input_root, lake.root): "|songplays|true|3|",
        ("backfill", input_root, lake.root, updates_root): "|1|",
        ("month", lake.root, "2021", "1"): "|1|53|6|4|2|2|",
        ("merge-users", input_root, lake.root): "|free|2|",
        ("merge-catalog", input_root, lake.root): "|unchanged|1|",
        (
            "merge-catalog",
            updates_root,
            lake.root,
            "--delivered",
            "2021-01-08",
        ): "|inserted|1|",
    }
    for command, row in expected_rows.items():
        assert main(command, spark) == 0
        assert row in capsys.readouterr().out.replace(" ", "")


def test_parse_then_query(spark, input_root, tmp_path):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "chart")
    assert main(["parse", input_root, tables_dir], spark) == 0
    assert main(["query", "top_songs", tables_dir, "--output", output_dir], spark) == 0
    assert_rows(spark.read.parquet(output_dir), [(1, "S1", "Echo", "A1", "Ana", 3, 2)])


def test_json_stream_detects_late_plays_from_file_dates(spark, input_root, lake):
    assert (
        main(
            ["stream", "hourly", input_root, lake.root, "--files-per-batch", "1"], spark
        )
        == 0
    )
    assert_rows(hourly_plays(lake).select("plays", "late_plays"), [(2, 1)])


def test_failures_return_nonzero_exit_code(spark, lake, tmp_path, capsys):
    assert main(["audit", lake.root], spark) == 1
    assert main(["refresh", str(tmp_path), lake.root], spark) == 1
    assert "no file matches song_data/*/*/*/*.json" in capsys.readouterr().err


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
