"""Incremental loads, merges, compaction and erasure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinlake.plans import compaction, incremental, upserts
from spinlake.plans.comparison import compare_lakes
from spinlake.plans.erasure import closed_accounts, erase_users
from spinlake.plans.incremental import DELIVERED_SONGPLAYS, backfill, load_delivery
from spinlake.plans.month_report import daily_listening
from spinlake.plans.refresh import refresh_from_tables
from spinlake.quality.keys import check_lake_keys
from spinlake.star import dimensions, facts
from spinlake.star.tables import SONGPLAYS, SONGS, TIME, USERS
from spinlake.storage.files import FileSystem
from spinlake.storage.lake import Lake
from spinlake.storage.staging import Staging
from tests.builders import at, make_catalog, make_events, play, song, make_updates
from tests.comparison import as_tuples, assert_rows
from tests.failures import stopping_at
from tests.plans import collect_operator_metrics


@pytest.fixture
def songs(spark):
    return dimensions.songs(make_catalog(spark, [song()]))


def test_incremental_load_is_idempotent_and_preserves_existing_ids(spark, lake, songs):
    delivery = make_events(spark, [play(0), play(0), play(1, song="Unknown")])
    initial_rows = as_tuples(lake.store(SONGPLAYS, facts.songplays(delivery, songs)))
    with stopping_at(Staging, "commit"):
        load_delivery(lake, "january", delivery, songs)
    load_delivery(lake, "nothing", make_events(spark, []), songs)
    for name in ("february", "january", "february"):
        load_delivery(lake, name, delivery, songs)

    stored_rows = as_tuples(lake.read(SONGPLAYS))
    assert set(initial_rows) < set(stored_rows)
    assert len(stored_rows) == len({row[0] for row in stored_rows if row[0] > 0}) == 6


def test_incremental_load_does_not_broadcast_full_songs_table(
    spark, lake, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", 10_000)
    songs = dimensions.songs(
        make_catalog(spark, [song(f"S{n}", f"T{n}") for n in range(1000)])
    )
    original_append = incremental.append_facts
    broadcast_rows = []

    def append_spy(lake, load, facts, table):
        broadcast_rows.append(
            sum(collect_operator_metrics(facts, "BroadcastExchange", "numOutputRows"))
        )
        original_append(lake, load, facts, table)

    monkeypatch.setattr(incremental, "append_facts", append_spy)
    load_delivery(
        lake, "january", make_events(spark, [play(song="T7"), play(song="Lost")]), songs
    )
    assert max(broadcast_rows) < 10
    assert_rows(lake.read(SONGPLAYS).select("song_id"), [("S7",)])


def test_backfill_inserts_previously_unmatched_plays_once(spark, lake, songs):
    log = [
        play(0),
        play(0, song="Echo II"),
        play(0, song="Echo II"),
        play(9, song="Tide"),
    ]
    events = make_events(spark, log)
    initial_rows = as_tuples(lake.store(SONGPLAYS, facts.songplays(events, songs)))
    # The retitled song's new fact rows are indistinguishable from its existing one.
    updates = [song("S1", "Echo II"), song("S8", "Echo")]

    def run_backfill(records):
        inserted_df = backfill(lake, events, songs, make_updates(spark, records))
        return inserted_df.select("start_time", "song_id")

    assert_rows(run_backfill(updates), [(at(0), "S1"), (at(0), "S1")])
    assert_rows(run_backfill([*updates, song(None, "Tide")]), [(at(9), None)])
    assert_rows(run_backfill([*updates, song(None, "Tide")]), [])
    assert set(initial_rows) < set(as_tuples(lake.read(SONGPLAYS)))


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_user_upsert_is_idempotent_and_order_independent(spark, lake, order):
    deliveries = [
        [play(50, iteminsession=2, level="free", lastname=None), play(99, userid="")],
        [
            play(10, lastname="Old"),
            play(50, iteminsession=1, level="paid", lastname="Lee"),
        ],
    ]
    for index in order:
        upserts.merge_users(lake, make_events(spark, deliveries[index]))
    assert_rows(
        upserts.current_users(lake), [("1", None, None, None, "free", at(10), at(50))]
    )
    assert spark.read.parquet(f"{lake.root}/users_current").count() == 1


def test_catalog_upsert_is_idempotent_and_order_independent(spark, lake):
    newer = [song("S1", year=None, delivered_at=at(9)), song("S2", delivered_at=at(9))]
    older = [song("S2", "Typo", delivered_at=at(1)), song("S3", delivered_at=at(1))]
    initial = make_catalog(spark, [song("S1"), song("S2"), song("S4"), song(None)])
    for batch in (
        make_updates(spark, newer),
        initial,
        make_updates(spark, older + newer),
        initial,
    ):
        upserts.merge_catalog(lake, batch)
    assert_rows(
        upserts.current_songs(lake).select("song_id", "year", "delivered_at", "change"),
        [
            ("S1", None, at(9), "updated"),
            ("S2", 2001, at(9), "unchanged"),
            ("S3", 2001, at(1), "inserted"),
            ("S4", 2001, None, "unchanged"),
        ],
    )


def test_compaction_sizes_files_per_year_partition(spark, lake):
    records = [song(f"S{n}", artist_id=f"A{n % 12}", year=0) for n in range(90)]
    records += [song(artist_id=artist, year=None) for artist in ("A1", "", None)]
    stored_df = lake.store(SONGS, make_catalog(spark, records))
    report = {
        row.year: row
        for row in compaction.compact_songs(lake, rows_per_file=10).collect()
    }
    assert report[None][1:] == (3, 2, 2, 1)
    assert (
        1
        < report[0].files_after
        <= 9
        < report[0].artist_folders
        <= report[0].files_before
    )
    assert lake.is_finished(compaction.SONGS_BY_YEAR)
    assert_rows(lake.read(compaction.SONGS_BY_YEAR), stored_df)


def test_compaction_that_loses_rows_is_not_marked_finished(spark, lake, monkeypatch):
    lake.replace(SONGS, make_catalog(spark, [song("S1"), song("S2", year=0)]))
    original_write = compaction._write_by_year
    monkeypatch.setattr(
        compaction,
        "_write_by_year",
        lambda dest, df, size: original_write(dest, df.limit(1), size),
    )
    with pytest.raises(RuntimeError, match="does not hold the rows"):
        compaction.compact_songs(lake)
    assert not lake.is_finished(compaction.SONGS_BY_YEAR)


def test_erasure_purges_user_data_and_preserves_other_rows(spark, lake):
    log = [play(0, lastname="Stay"), play(1, userid=""), play(2, userid=None)]
    log += [play(3, page="Close Account", userid=user) for user in ("2", "", None)]
    events = make_events(spark, [*log, play(4, userid="2", lastname="Gone")])
    refresh_from_tables(make_catalog(spark, [song()]), events, lake)
    expected = as_tuples(lake.read(SONGPLAYS).filter("user_id IS DISTINCT FROM '2'"))

    report = erase_users(lake, closed_accounts(events))
    assert_rows(report, [("users", 4, 1, 3), ("songplays", 4, 1, 3)])
    assert_rows(lake.read(SONGPLAYS), expected)
    files = sorted(map(str, Path(lake.root).rglob("*.parquet")))
    assert not list(Path(lake.root).rglob("*Gone*"))
    for file in files:
        assert "2" not in pq.ParquetFile(file).read().to_pydict().get("user_id", ())

    rerun_report = erase_users(lake, closed_accounts(events))
    assert_rows(rerun_report, [("users", 3, 0, 3), ("songplays", 3, 0, 3)])
    assert sorted(map(str, Path(lake.root).rglob("*.parquet"))) == files


def test_erasure_preserves_columns_added_by_incremental_loads(spark, lake, songs):
    events = make_events(
        spark, [play(), play(userid="2"), play(userid="2", page="Close Account")]
    )
    lake.replace(SONGPLAYS, facts.songplays(events, songs))
    load_delivery(lake, "january", events, songs)
    erase_users(lake, closed_accounts(events), [SONGPLAYS])
    load_delivery(lake, "january", events, songs)
    stored_df = lake.read(DELIVERED_SONGPLAYS).select("user_id", "file_date")
    assert_rows(stored_df, [("1", None), ("1", at(0).date())])


def test_erasure_purges_files_left_by_failed_jobs(spark, lake, songs):
    def erase(user_id):
        erase_users(lake, spark.range(1).select(F.lit(user_id).alias("user_id")))

    def read_stored_user_ids():
        files = map(pq.ParquetFile, Path(lake.root).rglob("*.parquet"))
        return {
            user
            for file in files
            for user in file.read().to_pydict().get("user_id", ())
        }

    events = make_events(spark, [play(userid=user) for user in "123"])
    refresh_from_tables(make_catalog(spark, [song()]), events, lake)
    with stopping_at(FileSystem, "move"):
        erase("1")
    erase("1")
    for user_id in "24":
        with stopping_at(Staging, "commit"):
            load_delivery(
                lake, "late", make_events(spark, [play(userid=user_id)]), songs
            )
        erase(user_id)
        assert read_stored_user_ids() == {"3"}
    assert lake.read(SONGPLAYS).count() == 1


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bigint_session_id_appends_to_int_ids_without_overflow(
    spark, lake, songs, settings, ansi
):
    settings("spark.sql.ansi.enabled", ansi)
    int_df = make_events(spark, [play()]).withColumn(
        "session_id", F.col("session_id").cast("int")
    )
    lake.replace(SONGPLAYS, facts.songplays(int_df, songs))
    load_delivery(
        lake, "wide", make_events(spark, [play(sessionid=5_000_000_000)]), songs
    )
    stored_df = spark.read.parquet(lake.path(SONGPLAYS)).select("session_id")
    assert_rows(stored_df, [(1,), (5_000_000_000,)])


def test_appended_ids_are_contiguous_across_partitions_and_loads(spark, lake, songs):
    events = make_events(spark, [play(n) for n in range(20)]).repartition(7)
    for name in ("first", "second"):
        load_delivery(lake, name, events, songs)
    assert_rows(
        lake.read(SONGPLAYS).select("songplay_id"), [(n,) for n in range(1, 41)]
    )


def test_month_report_prunes_other_month_partitions(spark, lake, songs):
    events = make_events(
        spark, [play(-1), play(0), play(31 * 86400 - 1), play(31 * 86400)]
    )
    lake.replace(SONGPLAYS, facts.songplays(events, songs))
    lake.replace(TIME, dimensions.time(events))
    for file in Path(lake.path(TIME)).rglob("*.parquet"):
        if file.parent.name != "month=1":
            # Corrupt the file so the report fails if this partition is read.
            file.write_text("no parquet")
    assert_rows(
        daily_listening(lake, 2021, 1), [(1, 53, 6, 1, 1, 1), (31, 4, 1, 1, 1, 1)]
    )


def test_key_check_reports_orphan_facts_for_missing_users(spark, lake, songs):
    refresh_from_tables(
        make_catalog(spark, [song()]), make_events(spark, [play()]), lake
    )
    load_delivery(lake, "more", make_events(spark, [play(userid="new")] * 2), songs)
    orphans = check_lake_keys(lake).select("dimension", "orphan_facts")
    assert_rows(orphans, [("songs", 0), ("artists", 0), ("users", 2)])


def test_lake_comparison_counts_duplicates_and_ignores_surrogate_keys(
    spark, lake, songs
):
    new_lake = Lake.scratch(spark)
    logs = {
        lake: [play(0), play(0), play(0), play(1, userid=None)],
        new_lake: [play(2), play(1, userid=""), play(0)],
    }
    for target_lake, log in logs.items():
        target_lake.replace(SONGPLAYS, facts.songplays(make_events(spark, log), songs))
        target_lake.replace(USERS, target_lake.empty(USERS))
    report = compare_lakes(lake, new_lake, [SONGPLAYS, USERS])
    assert_rows(report, [("songplays", 1, 3, 2), ("users", 0, 0, 0)])
