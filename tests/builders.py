"""Test data builders. All users, songs and malformed lines are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spinlake.sources.datasets import LOG_FIELDS
from spinlake.sources.events import to_events
from spinlake.sources.inputs import (
    CATALOG_UPDATES,
    LINE_COLUMNS,
    PARSED_CATALOG,
    PARSED_LOG,
)

NEW_YEAR = datetime(2021, 1, 1)
NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of 2021."""
    return NEW_YEAR + timedelta(seconds=seconds)


def play(seconds: float = 0, **fields) -> dict:
    """Build a parsed log row `seconds` into 2021. Defaults to user 1 playing Echo."""
    millis = int(at(seconds).replace(tzinfo=timezone.utc).timestamp() * 1000)
    return {
        "page": "NextSong",
        "ts": str(millis),
        "userid": "1",
        "sessionid": 1,
        "level": "free",
        "song": "Echo",
        "artist": "Ana",
        "length": 200.0,
        "file_date": at(seconds).date(),
    } | fields


def song(song_id: str | None = "S1", title: str | None = "Echo", **fields) -> dict:
    """Build a catalog record. The artist defaults to Ana."""
    defaults = {
        "artist_id": "A1",
        "artist_name": "Ana",
        "year": 2001,
        "duration": 200.0,
    }
    return {"song_id": song_id, "title": title} | defaults | fields


def genre_sessions() -> list[dict]:
    """Generate plays for sessions skewed to one of three genres, all sharing a popular artist."""
    rng = random.Random(3)
    genres = ("Folk", "Jazz", "Punk")
    rows = []
    for session in range(240):
        for item in range(10):
            genre = genres[session % 3] if rng.random() < 0.9 else rng.choice(genres)
            artist = f"{genre} {rng.randrange(10)}" if rng.random() < 0.8 else "Star"
            title = f"{artist} no. {rng.randrange(1 if artist == 'Star' else 3)}"
            rows.append(play(item * 900, sessionid=session, artist=artist, song=title))
    return rows


def arrow_table(rows: Sequence[Mapping], columns: Mapping[str, str]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, rows: Sequence[Sequence], **columns: str) -> DataFrame:
    return spark.createDataFrame(
        arrow_table([dict(zip(columns, row)) for row in rows], columns)
    )


def make_log(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, PARSED_LOG.columns))


def make_events(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return to_events(make_log(spark, rows))


def make_catalog(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, PARSED_CATALOG.columns))


def make_updates(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, CATALOG_UPDATES.columns))


def log_line(row: Mapping) -> str:
    """Serialize a parsed log row back to its raw JSON line."""
    return json.dumps(
        {name: row[name.lower()] for name in LOG_FIELDS if name.lower() in row}
    )


def write_files(root: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root)


def write_tables(
    data_dir: Path, log=(), catalog=(), updates=(), log_lines=(), song_lines=()
) -> str:
    """Write the input tables as Parquet. Each raw-line table always includes a blank file."""
    blank_line = {"line_no": 1, "raw_line": ""}
    tables = {
        "log_data": (log, PARSED_LOG.columns),
        "song_data": (catalog, PARSED_CATALOG.columns),
        "song_updates": (updates, CATALOG_UPDATES.columns),
        "log_lines": (
            [*log_lines, blank_line | {"file_path": "log_data/0.json"}],
            LINE_COLUMNS,
        ),
        "song_lines": (
            [*song_lines, blank_line | {"file_path": "song_data/0/0/0/0.json"}],
            LINE_COLUMNS,
        ),
    }
    for name, (rows, columns) in tables.items():
        pq.write_table(arrow_table(rows, columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write tables with nulls, ties, duplicates, hot keys, invalid numbers and edge-case text."""
    choice = random.Random(seed).choice
    titles = [
        "Echo",
        "Echo",
        "Echo",
        "Café",
        "Tide",
        "🎵 Hum",
        "ｚｚ",
        "",
        None,
        "Long " * 300,
    ]
    misspelt = ["echo", " Echo\t", "Café", "CAFÉ", "Tdie", "Late", "Later", "  "]
    artists = ["Ana", "Ana", "ana ", "Bo", "Cy", "Éa", "🎵", "ｚ", "", None]
    lengths = [
        200.0,
        201.5,
        202.0,
        198.0,
        90.5,
        86400.0,
        0.0,
        -0.0,
        -5.0,
        NAN,
        INFINITY,
        None,
    ]
    timestamps = [
        None,
        "",
        "soon",
        "-1500",
        "1609459200",
        "1.6094592E12",
        "1609459199999.0",
        "NaN",
    ]
    timestamps += ["253402300799999", "253402300800000", "1e300"]

    def generate_song(song_ids: Sequence, song_titles: Sequence) -> dict:
        return {
            "song_id": choice(song_ids),
            "title": choice(song_titles),
            "artist_id": choice(
                ["A1", "A1", "A2", "a2", "007", "x/y=1", "A9", "", None]
            ),
            "artist_name": choice(artists),
            "artist_location": choice(["Oslo", "Lima", "", None]),
            "artist_latitude": choice([59.5, -0.1, 0.0, 90.0, 91.0, NAN, None]),
            "artist_longitude": choice([10.75, -180.0, 0.0, 200.0, None]),
            "year": choice([2001, 1999, 0, -3, 97, None]),
            "duration": choice(lengths),
            "num_songs": choice([1, None]),
        }

    def generate_event() -> dict:
        day = choice([-20, -2, -1, -1, 0, 0, 0, 1, 2, 3, 9, 10, 31])
        second = choice(
            [0, 0, 1, 99, 100, 1799, 1800, 1801, 3599, 3600, 7300, 85000, 86399.9]
        )
        row = play(day * 86400 + second)
        pages = ["Home", "Upgrade", "Submit Upgrade", "nextsong", None] + [
            "NextSong"
        ] * 10
        return row | {
            "ts": choice([row["ts"]] * 60 + timestamps),
            "file_date": row["file_date"] + timedelta(choice([0, 0, 0, 0, 3, 4, 21])),
            "page": choice(pages),
            "userid": choice(
                ["1"] * 4 + ["2", "007", "7", "qa", " 3", "2147483648", "", None]
            ),
            "sessionid": choice([1, 1, 1, 2, 3, 2**40, None]),
            "iteminsession": choice([0, 1, 2, 3, 7, -2, 2**31 - 1, -(2**31), None]),
            "level": choice(["free", "free", "paid", "paid", "Paid", None]),
            "firstname": choice(["Kim", "Kim", None]),
            "lastname": choice(
                ["Lee", "Lee", "007", "a/b=c", "50%", "Dé Sül", "", None]
            ),
            "gender": choice(["F", "M", None]),
            "song": choice(titles * 2 + misspelt),
            "artist": choice(artists),
            "length": choice(lengths),
            "location": choice(["Oslo", "Lima", "", None]),
            "status": choice([200, 200, 399, 400, None]),
            "useragent": choice(
                ['"App/1 (Desk; x)"', "App (Phone)", "( ;", "App (open", "", None]
            ),
        }

    def generate_raw_lines(texts: Sequence[str], paths: Sequence[str]) -> list[dict]:
        malformed = [
            "",
            "  ",
            "not json",
            "}",
            "null",
            "12",
            '{"year":"1","status":2.5,"title":7}',
        ]
        malformed += [
            '{"year":3000000000,"sessionId":3000000000,"extra":{"a":[1]},"userId":5}'
        ]
        lines = [text for text in texts if "NaN" not in text and "Infinity" not in text]
        lines += [
            text[: choice(range(1, len(text)))] for text in lines[:20]
        ] + malformed * 3
        return [
            {"file_path": choice(paths), "line_no": line_no, "raw_line": line}
            for line_no, line in enumerate(lines, 1)
        ]

    ids = ["S1", "S1", "S2", "S3", "S4", "S5", "S6", "", None]
    catalog = [generate_song(ids, titles) for _ in range(40)] + [
        {},
        song(),
        song("S0", duration=203.0),
    ]
    updates = [
        generate_song([*ids, "S7", "S8"], [*titles, "Late", "Late"])
        | {"delivered_at": at(choice([0, 9]))}
        for _ in range(12)
    ]
    log = [generate_event() for _ in range(700)]
    log += [{"file_date": date(2021, 1, 1)}, play(page="Close Account", userid="2")]
    log_paths = [
        "log_data/a.json",
        "log_data/b c+%.json",
        "log_data/x/a.json",
        "log_data/a.tmp",
    ]
    song_paths = [
        "song_data/A/B/C/a.json",
        "song_data/A/B/é/b.json",
        "song_data/A/B/c.json",
    ]
    return write_tables(
        data_dir,
        log=log + log[:40] + [play(50)] * 30,
        catalog=catalog + catalog[:5],
        updates=updates + updates[:2],
        log_lines=generate_raw_lines([log_line(row) for row in log[:300]], log_paths),
        song_lines=generate_raw_lines([json.dumps(row) for row in catalog], song_paths),
    )
