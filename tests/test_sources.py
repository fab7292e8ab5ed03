"""Tests for reading JSON files. All records and malformed lines are synthetic."""

import json
import os
from datetime import date

import pytest
from spinlake.sources.inputs import parse_inputs, read_catalog, read_log
from tests.builders import log_line, play, song, write_files
from tests.comparison import assert_rows

SONG_LINE = json.dumps(song())


def test_parse_inputs_derives_file_date_from_filename_or_mtime(spark, tmp_path):
    files = {
        "log_data/2021-01-05-events.json": [log_line(play(sessionid=5))],
        "log_data/undated.json": [log_line(play(sessionid=6))],
        "song_data/A/B/C/a.json": [SONG_LINE],
    }
    input_dir = write_files(tmp_path / "2020-02-02", files)
    tables_dir = str(tmp_path / "tables")
    os.utime(f"{input_dir}/log_data/undated.json", (0, 86400 * 10))
    parse_inputs(spark, input_dir, tables_dir)
    assert_rows(
        read_log(spark, tables_dir).select("sessionid", "file_date"),
        [(5, date(2021, 1, 5)), (6, date(1970, 1, 11))],
    )
    assert_rows(read_catalog(spark, tables_dir).select("title"), [("Echo",)])
