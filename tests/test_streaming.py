"""Tests for streaming jobs with late events, failures and redelivered batches."""

import itertools
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from spinlake.cli import main
from spinlake.functions.times import utc_date
from spinlake.operators.frames import to_ddl
from spinlake.plans.refresh import refresh_from_tables
from spinlake.sources.events import EVENT_FIELDS, event_key, to_events
from spinlake.sources.inputs import PARSED_LOG
from spinlake.star import dimensions
from spinlake.star.tables import SONGPLAYS, TIME, USERS
from spinlake.storage.files import FileSystem
from spinlake.storage.lake import Lake
from spinlake.storage.staging import Staging, append_once
from spinlake.streaming import daily_view, ingest, star_load
from spinlake.streaming.hourly import LATE_PLAYS, hourly_plays, start_hourly_plays
from spinlake.streaming.ingest import DISTINCT_EVENTS, EVENTS, start_dedup, start_ingest
from spinlake.streaming.listening_sessions import (
    SESSIONS,
    listening_sessions,
    start_sessions,
)
from spinlake.streaming.runner import start_foreach_batch, await_queries
from spinlake.streaming.star_load import start_star_load
from spinlake.streaming.trending import TRENDING, start_trending, trending_songs
from spinlake.streaming.upgrades import (
    UPGRADE_LINKS,
    plays_before_upgrade,
    start_upgrade_links,
)
from tests.builders import NAN, arrow_table, at, make_catalog, make_events, play, song
from tests.comparison import as_tuples, assert_rows
from tests.failures import stopping_at
from tests.plans import collect_operator_metrics, stage_totals

HOUR = 3600
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that writes rows to the source and runs a job on all available data."""
    source_dir = tmp_path / "inbox"
    file_counter = itertools.count()
    source_dir.mkdir()

    def run(job, *rows):
        if rows:
            file = source_dir / f"{next(file_counter)}.parquet"
            pq.write_table(arrow_table(rows, PARSED_LOG.columns), file)
        stream_df = spark.readStream.schema(to_ddl(PARSED_LOG.columns)).parquet(
            str(source_dir)
        )
        await_queries(job(to_events(stream_df), lake))

    return run


def test_ingest_reads_each_file_once_and_keeps_duplicate_rows(lake, deliver):
    deliver(start_ingest, play(0), play(0))
    deliver(start_ingest)
    deliver(start_ingest, play(ts=None))
    dates_df = lake.read(EVENTS).select("event_date")
    assert_rows(dates_df, [(date(2021, 1, 1),), (date(2021, 1, 1),), (None,)])


def test_dedup_removes_duplicates_across_batches_and_after_failure(lake, deliver):
    first_batch = [play(0), play(ts="soon"), play(1, length=0.0), play(2, length=NAN)]
    deliver(start_dedup, *first_batch, *first_batch)
    duplicates = [row | {"file_date": date(2022, 1, 1)} for row in first_batch] + [
        play(1, length=-0.0)
    ]
    new_rows = [play(ts="1609459200000.0"), play(0, gender=""), play(30 * HOUR)]
    with stopping_at(FileSystem, "move", 2):
        deliver(start_dedup, *duplicates, *new_rows)
    deliver(start_dedup, *new_rows)
    deliver(start_dedup)
    assert lake.read(DISTINCT_EVENTS).count() == len(first_batch) + len(new_rows)


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_dedup_matches_distinct_on_edge_case_events(
    spark, lake, settings, broadcast_threshold
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    settings(ADVISORY_PARTITION_SIZE_KEY, "2k")
    # Synthetic bad timestamps: unparseable, in year 1, on 1582-10-10 and in year 9999.
    timestamps = (
        None,
        "",
        "soon",
        "-62135596800000",
        "-12219724800000",
        "253402300799000",
    )
    first_batch = [
        {},
        *(play(ts=ts) for ts in timestamps),
        *(play(length=n) for n in (None, NAN, 0.0)),
    ]
    second_batch = [
        *first_batch,
        play(length=-0.0),
        *(row | {"userid": ""} for row in first_batch),
        play(50 * HOUR),
    ]
    for batch_id, rows in enumerate(
        [[], first_batch * 2, second_batch * 3, [], second_batch]
    ):
        ingest.store_distinct(lake, f"{batch_id}", make_events(spark, rows))
    expected_df = make_events(spark, second_batch).select(
        *EVENT_FIELDS, "start_time", utc_date("start_time"), event_key()
    )
    assert_rows(lake.read(DISTINCT_EVENTS), expected_df.distinct())


def test_dedup_shuffles_events_for_new_dates_once(spark, lake):
    ingest.store_distinct(lake, "first", make_events(spark, [play(-1)]))
    events_df = make_events(spark, [play(second) for second in range(-1, 1000)])
    with stage_totals(spark, "shuffleWriteRecords") as metrics:
        ingest.store_distinct(lake, "second", events_df)
    assert 1000 <= metrics["shuffleWriteRecords"] < 1100
    assert lake.read(DISTINCT_EVENTS).count() == 1001


def test_dedup_splits_skewed_date_and_avoids_shuffling_bulk_duplicates(
    spark, lake, settings
):
    settings(ADVISORY_PARTITION_SIZE_KEY, "50k")
    events_df = make_events(
        spark, [play(second) for second in range(1000)] + [play(-1)] * 1000
    )
    with stage_totals(spark, "shuffleWriteRecords") as metrics:
        ingest.store_distinct(lake, "first", events_df)
    rows_per_file_df = (
        lake.read_with_file_ids(DISTINCT_EVENTS).groupBy("file_id").count()
    )
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == 1001 and max(row_counts) < 350 and len(row_counts) <= 6
    assert metrics["shuffleWriteRecords"] < 2100


@pytest.mark.parametrize("moves", [2, 8])
def test_streamed_star_schema_matches_full_refresh(spark, lake, deliver, moves):
    catalog_df = make_catalog(spark, [song("S1"), song("S2")])
    job = partial(start_star_load, songs=dimensions.songs(catalog_df))
    first_batch = [
        play(0, lastname=""),
        play(ts=None, lastname="Lee"),
        play(5, song="Unknown"),
    ]
    second_batch = [
        *first_batch,
        play(-9, userid="2", lastname=None),
        play(7, level="paid", lastname="Lee"),
    ]
    third_batch = [play(-9, userid="2", lastname="")]
    deliver(job, *first_batch)
    with stopping_at(FileSystem, "move", moves):
        deliver(job, *second_batch)
    deliver(job)
    deliver(job, *third_batch)

    refreshed_lake = Lake.scratch(spark)
    refresh_from_tables(
        catalog_df,
        make_events(spark, first_batch + second_batch + third_batch),
        refreshed_lake,
    )
    for table in (USERS, TIME, SONGPLAYS):
        streamed_df, expected_df = (
            source.read(table).drop("songplay_id") for source in (lake, refreshed_lake)
        )
        assert_rows(streamed_df, expected_df)
    assert lake.read(SONGPLAYS).select("songplay_id").distinct().count() == 14


@pytest.mark.parametrize("surname", ["Lee", "", None])
def test_star_load_continues_from_full_refresh(spark, lake, deliver, surname):
    catalog_df = make_catalog(spark, [song()])
    existing_play = play(0, lastname=surname)
    refresh_from_tables(catalog_df, make_events(spark, [existing_play]), lake)
    deliver(
        partial(start_star_load, songs=dimensions.songs(catalog_df)),
        existing_play,
        play(1, userid="2"),
    )
    assert lake.read(USERS).count() == lake.read(TIME).count() == 2
    assert lake.read(SONGPLAYS).select("songplay_id").distinct().count() == 3


def test_star_load_avoids_extra_scans_for_months_and_max_id(spark, lake, deliver):
    songs_df = dimensions.songs(make_catalog(spark, [song()]))
    with stage_totals(spark, "inputRecords") as metrics:
        deliver(partial(start_star_load, songs=songs_df), *map(play, range(1000)))
    # Six scans: the batch once, its plays once per table, and its facts twice to assign IDs.
    assert metrics["inputRecords"] // 1000 == 6
    assert lake.read(SONGPLAYS).count() == lake.read(TIME).count() == 1000


def test_star_load_computes_time_dimension_once_per_batch(
    spark, lake, no_broadcasts, monkeypatch
):
    songs_df = dimensions.songs(make_catalog(spark, [song()]))
    shuffle_counts = []
    star_load.load_batch(lake, "first", make_events(spark, [play()]), songs_df)

    def append_spy(lake, table, load_id, df):
        with stage_totals(spark, "shuffleWriteRecords") as metrics:
            append_once(lake, table, load_id, df)
        shuffle_counts.append(metrics["shuffleWriteRecords"])

    monkeypatch.setattr(star_load, "append_once", append_spy)
    star_load.load_batch(
        lake, "second", make_events(spark, [*map(play, range(1000))]), songs_df
    )
    # Three shuffles: deduplicate timestamps, join with existing rows and partition the output.
    assert max(shuffle_counts) // 1000 == 3


def test_star_load_handles_empty_and_edge_case_batches_without_gaps_or_duplicates(
    spark, lake, deliver
):
    catalog_df = make_catalog(spark, [song(), song(), song(None), song("S2", None)])
    job = partial(start_star_load, songs=dimensions.songs(catalog_df))
    # Synthetic bad timestamps: missing, unparseable and in year 1.
    edge_cases = [play(ts=ts) for ts in (None, "soon", "-62135596800000")]
    edge_cases += [{}, play(-1, userid=None), play(song=None), play(), play()]
    batches = [[play(page="Home")], edge_cases, [play(3, song="Unknown")], edge_cases]
    for batch_id, rows in enumerate(batches):
        deliver(job, *rows)
        star_load.load_batch(
            lake, f"empty-{batch_id}", make_events(spark, []), job.keywords["songs"]
        )

    events_df = make_events(spark, list(itertools.chain(*batches)))
    assert_rows(lake.read(TIME), dimensions.time(events_df))
    assert_rows(lake.read(USERS), dimensions.users(events_df))
    assert_rows(
        lake.read(SONGPLAYS).select("songplay_id"), [(n,) for n in range(1, 25)]
    )


def test_hourly_aggregates_recover_from_failure_and_quarantine_late_plays(
    lake, deliver
):
    deliver(start_hourly_plays, play(0), play(HOUR, length=NAN))
    with stopping_at(FileSystem, "touch"):
        on_time, late = (play(day, file_date=date(2021, 1, day)) for day in (4, 5))
        deliver(start_hourly_plays, on_time, late)
    deliver(start_hourly_plays)
    assert_rows(
        hourly_plays(lake),
        [(at(0), "free", 2, 400.0, 1), (at(HOUR), "free", 1, 0.0, 0)],
    )
    assert_rows(lake.read(LATE_PLAYS).select("start_time"), [(at(5),)])


def test_late_plays_update_trending_windows_after_failure(lake, deliver):
    deliver(start_trending, play(0), play(0), play(0, song="Tide"))
    with stopping_at(Staging, "commit", 2):
        deliver(start_trending, play(-1, song="Tide"), play(-1, song="Tide"))
    deliver(start_trending)
    assert_rows(
        trending_songs(lake).filter("rank = 1").select("window_start", "song", "plays"),
        [
            (at(-24 * HOUR), "Tide", 2),
            *((at(hours * HOUR), "Tide", 3) for hours in (-18, -12, -6)),
            (at(0), "Echo", 2),
        ],
    )


def test_late_play_merges_two_sessions_across_midnight(lake, deliver):
    deliver(start_sessions, play(-1700), play(1900, level="paid"), play(3701))
    assert listening_sessions(lake).count() == 3
    deliver(start_sessions, play(100))
    assert_rows(
        listening_sessions(lake),
        [("1", at(-1700), at(1900), 3, 1), ("1", at(3701), at(3701), 1, 0)],
    )


def test_plays_are_attributed_to_upgrade_regardless_of_arrival_order(lake, deliver):
    upgrade = play(600, page="Submit Upgrade", song="Not a play")
    deliver(start_upgrade_links, play(600, song=None), play(601))
    deliver(start_upgrade_links, upgrade, upgrade, upgrade | {"userid": "2"})
    deliver(start_upgrade_links, upgrade)
    deliver(
        start_upgrade_links, play(-1200, song="B"), play(-1200, song="A"), play(-1201)
    )
    assert_rows(
        plays_before_upgrade(lake), [("1", at(600), 3, "A"), ("2", at(600), 0, None)]
    )


@pytest.mark.parametrize(
    ("view", "revised"), [(TRENDING, 4), (SESSIONS, 1), (UPGRADE_LINKS, 1)]
)
def test_late_play_updates_only_affected_listener_or_track(spark, lake, view, revised):
    pages = "NextSong", "Submit Upgrade"
    rows = [
        play(60, userid=user, song=user, page=page)
        for user in "12345"
        for page in pages
    ]
    view.load_batch(lake, "first", make_events(spark, rows))
    initial_count = lake.read(view.results).count()
    view.load_batch(lake, "late", make_events(spark, [play(30, userid="3", song="3")]))
    assert (initial_count, lake.read(view.results).count()) == (
        5 * revised,
        6 * revised,
    )


@pytest.mark.parametrize("view", [TRENDING, SESSIONS, UPGRADE_LINKS])
def test_view_writes_same_versions_with_and_without_broadcast(spark, settings, view):
    pages = "NextSong", "Submit Upgrade"
    rows = [
        play(60, userid=user, song=user, page=page)
        for user in "12345"
        for page in pages
    ]

    def load_and_collect_versions():
        lake = Lake.scratch(spark)
        view.load_batch(lake, "first", make_events(spark, rows))
        view.load_batch(
            lake, "late", make_events(spark, [play(-30, userid="3", song="3")])
        )
        return as_tuples(lake.read(view.results))

    expected = load_and_collect_versions()
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert sorted(load_and_collect_versions()) == sorted(expected)


def test_trending_counts_are_shuffled_before_window_expansion(
    spark, lake, no_broadcasts, monkeypatch
):
    shuffle_counts = []

    def append_spy(lake, table, load_id, df):
        shuffle_counts.extend(
            collect_operator_metrics(df, "Exchange", "shuffleRecordsWritten")
        )
        append_once(lake, table, load_id, df)

    monkeypatch.setattr(daily_view, "append_once", append_spy)
    TRENDING.load_batch(
        lake, "first", make_events(spark, [play(song=f"{n}") for n in range(1000)])
    )
    assert max(shuffle_counts) == 1000 and sum(shuffle_counts) < 2500
    assert trending_songs(lake).count() == 40


@pytest.mark.parametrize(
    ("view", "moves"), [(TRENDING, 1), (SESSIONS, 2), (UPGRADE_LINKS, 5)]
)
def test_interrupted_compaction_recovers_and_preserves_results(
    spark, lake, view, moves
):
    batches = {"first": [play(60), play(90, page="Submit Upgrade")], "late": [play(30)]}
    for load_id, rows in batches.items():
        view.load_batch(lake, load_id, make_events(spark, rows))
    current_rows = as_tuples(view.read(lake))
    assert lake.read(view.results).count() == 2 * len(current_rows)
    with stopping_at(FileSystem, "move", moves):
        view.compact(lake)
    view.compact(lake)
    assert_rows(lake.read(view.results), current_rows)

    for load_id in ("late", "later"):
        view.load_batch(lake, load_id, make_events(spark, batches["late"]))
    assert_rows(view.read(lake).select("plays"), [(3,)] * len(current_rows))


def test_partially_compacted_results_cannot_be_read(spark, lake):
    SESSIONS.load_batch(lake, "first", make_events(spark, [play(60)]))
    with stopping_at(FileSystem, "move_into", 2):
        SESSIONS.compact(lake)
    with pytest.raises(FileNotFoundError):
        listening_sessions(lake)
    assert main(["compact-stream", "sessions", lake.root], spark) == 0
    assert main(["compact-stream", "trending", lake.root], spark) == 1
    assert listening_sessions(lake).count() == 1


def test_new_checkpoint_generates_new_load_ids(spark, deliver):
    load_ids = []

    def record_load_id(lake, load_id, batch_df):
        load_ids.append(load_id)

    def start_job(events_df, _):
        return start_foreach_batch(
            events_df, Lake.scratch(spark), "job", record_load_id, None
        )

    deliver(start_job, play())
    deliver(start_job)
    assert len(set(load_ids)) == 2
