"""Entry points that run each lake job on a folder of input tables, using its own scratch lake."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.functions.times import utc_date
from spinlake.plans import incremental, refresh, upserts
from spinlake.plans.audit import audit
from spinlake.plans.compaction import compact_songs
from spinlake.plans.comparison import compare_lakes
from spinlake.plans.erasure import closed_accounts, erase_users
from spinlake.plans.mart import LISTENING_MART, publish_listening_mart
from spinlake.plans.month_report import daily_listening
from spinlake.session import run_concurrently
from spinlake.sources.datasets import DATASETS, SONG_FILES
from spinlake.sources.inputs import (
    read_catalog,
    read_catalog_updates,
    read_events,
    restore_json,
)
from spinlake.star import dimensions, facts
from spinlake.star.tables import ARTISTS, COMPACT_LAYOUTS, SONGPLAYS, SONGS, TIME, USERS
from spinlake.storage.lake import Lake, Layouts, Table
from spinlake.storage.scratch import materialize


def lake_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from the JSON files and report each table's row count."""
    report = refresh.full_refresh(
        restore_json(spark, folder, *DATASETS), Lake.scratch(spark)
    )
    return report.drop("readable")


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load songs and artists from the JSON files and return the union of both tables."""
    lake = Lake.scratch(spark)
    refresh.load_catalog(restore_json(spark, folder, SONG_FILES), lake)
    songs, artists = (
        lake.read(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in (SONGS, ARTISTS)
    )
    return songs.unionByName(artists, allowMissingColumns=True)


def activity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load users, time and songplays from the JSON files and return the songplays."""
    lake = Lake.scratch(spark)
    input_root = restore_json(spark, folder, *DATASETS)
    refresh.load_catalog(input_root, lake)
    refresh.load_activity(input_root, lake)
    # Session IDs are 32-bit integers in the JSON log.
    return lake.read(SONGPLAYS).withColumn(
        "session_id", F.col("session_id").cast("int")
    )


def lake_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit a lake that is missing the `time` table."""
    tables = (SONGS, ARTISTS, USERS, SONGPLAYS)
    return audit(_build_lake(spark, folder, *tables, layouts=COMPACT_LAYOUTS))


def lake_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the tables produced by a full refresh with and without the catalogue updates."""
    catalog = read_catalog(spark, folder)
    events = read_events(spark, folder)
    updated_catalog = catalog.unionByName(
        read_catalog_updates(spark, folder).drop("delivered_at")
    )
    old_lake = Lake.scratch(spark, COMPACT_LAYOUTS)
    new_lake = Lake.scratch(spark, COMPACT_LAYOUTS)
    run_concurrently(
        spark,
        partial(refresh.refresh_from_tables, catalog, events, old_lake),
        partial(refresh.refresh_from_tables, updated_catalog, events, new_lake),
    )
    return compare_lakes(old_lake, new_lake)


def lake_overwrite_refresh(
    spark: SparkSession, folder: str, cutoff_date: date = date(2021, 1, 1)
) -> DataFrame:
    """Overwrite `time`, excluding logs before `cutoff_date`, and summarize the result by month."""
    lake = _build_lake(spark, folder, TIME)
    retained_events = read_events(spark, folder).filter(
        F.col("file_date") >= cutoff_date
    )
    return (
        lake.store(TIME, dimensions.time(retained_events))
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
        )
    )


def songplays_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load songplays month by month, retry the last month, and count the stored rows by date."""
    lake = Lake.scratch(spark)
    songs = materialize(dimensions.songs(read_catalog(spark, folder)))
    batches = list(incremental.split_by_month(read_events(spark, folder)))
    for name, events in batches + batches[-1:]:
        incremental.load_delivery(lake, name, events, songs)
    return (
        lake.read_or_empty(incremental.DELIVERED_SONGPLAYS)
        .groupBy("file_date", utc_date("start_time").alias("play_date"))
        .agg(
            F.count("*").alias("songplays"),
            F.count_distinct("songplay_id").alias("distinct_ids"),
        )
    )


def songplays_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill songplays from the catalogue updates and return the added facts."""
    added_facts = incremental.backfill(
        _build_lake(spark, folder, SONGPLAYS),
        read_events(spark, folder),
        dimensions.songs(read_catalog(spark, folder)),
        read_catalog_updates(spark, folder),
    )
    return added_facts.drop("songplay_id")


def users_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert users from the log in monthly batches and return each user's current row."""
    lake = Lake.scratch(spark)
    for _, events in incremental.split_by_month(read_events(spark, folder)):
        upserts.merge_users(lake, events)
    return upserts.current_users(lake)


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the catalogue and its updates, and return each song's current row and change type."""
    lake = Lake.scratch(spark)
    upserts.merge_catalog(lake, read_catalog(spark, folder))
    upserts.merge_catalog(lake, read_catalog_updates(spark, folder))
    return upserts.current_songs(lake)


def songs_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the songs table into a few files per year and compare the two layouts."""
    return compact_songs(_build_lake(spark, folder, SONGS))


def lake_month_read(
    spark: SparkSession, folder: str, year: int = 2021, month: int = 1
) -> DataFrame:
    """Return one month's daily listening metrics from the stored songplays and time tables."""
    return daily_listening(_build_lake(spark, folder, SONGPLAYS, TIME), year, month)


def lake_listening_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish play and listener counts by month and song, using only the stored star schema."""
    tables = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)
    lake = _build_lake(spark, folder, *tables, layouts=COMPACT_LAYOUTS)
    return publish_listening_mart(lake, lake.path(LISTENING_MART))


def listener_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase closed accounts from the users and songplays tables and report the row counts."""
    lake = _build_lake(spark, folder, USERS, SONGPLAYS)
    return erase_users(lake, closed_accounts(read_events(spark, folder)))


def _build_lake(
    spark: SparkSession, folder: str, *tables: Table, layouts: Layouts | None = None
) -> Lake:
    """Create a scratch lake populated with the given star schema tables."""
    catalog = read_catalog(spark, folder)
    events = read_events(spark, folder)
    builders = {
        SONGS: lambda: dimensions.songs(catalog),
        ARTISTS: lambda: dimensions.artists(catalog),
        USERS: lambda: dimensions.users(events),
        TIME: lambda: dimensions.time(events),
        SONGPLAYS: lambda: facts.songplays(events, dimensions.songs(catalog)),
    }
    lake = Lake.scratch(spark, layouts)
    run_concurrently(
        spark, *(partial(lake.replace, table, builders[table]()) for table in tables)
    )
    return lake
