"""Upserts into snapshot tables that hold one current row per key.

Each merge keeps the maximum record under a total ordering, so merges are idempotent and the
result does not depend on the order in which batches arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.sources.events import filter_logged_in, filter_timestamped
from spinlake.star.tables import SONG_VALUES, SONGS, USERS
from spinlake.storage.lake import Lake, Table
from spinlake.storage.snapshots import merge_snapshot, read_snapshot

CURRENT_USERS = Table(
    "users_current",
    {
        **USERS.columns,
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "last_item": "int",
    },
)

# `original` holds the song's values from the initial catalogue, or null if it was added later.
CURRENT_SONGS = Table(
    "songs_current",
    {
        **SONGS.columns,
        "delivered_at": "timestamp",
        "original": "struct<title: string, artist_id: string, year: int, duration: float>",
    },
)


def merge_users(lake: Lake, events: DataFrame) -> None:
    """Upsert users from a batch of events. Older events never overwrite newer attributes."""
    event_time = F.col("start_time")
    updates = filter_timestamped(filter_logged_in(events)).withColumns(
        {
            "first_seen": event_time,
            "last_seen": event_time,
            "last_item": F.col("item_in_session"),
        }
    )
    merge_snapshot(
        lake, CURRENT_USERS, updates.select(*CURRENT_USERS.columns), _latest_users
    )


def current_users(lake: Lake) -> DataFrame:
    """Return each user's latest attributes with their `first_seen` and `last_seen` timestamps."""
    return read_snapshot(lake, CURRENT_USERS).drop("last_item")


def merge_catalog(lake: Lake, records: DataFrame) -> None:
    """Upsert catalogue records. Those without `delivered_at` count as the initial, oldest load."""
    if "delivered_at" not in records.columns:
        records = records.withColumn("delivered_at", F.lit(None).cast("timestamp"))
    original = F.when(F.col("delivered_at").isNull(), F.struct(*SONG_VALUES))
    updates = records.filter(F.col("song_id").isNotNull()).withColumn(
        "original", original
    )
    merge_snapshot(
        lake, CURRENT_SONGS, updates.select(*CURRENT_SONGS.columns), _latest_songs
    )


def current_songs(lake: Lake) -> DataFrame:
    """Return each song's latest record with its change type: inserted, updated or unchanged."""
    change_type = (
        F.when(F.col("original").isNull(), "inserted")
        .when(F.col("original").eqNullSafe(F.struct(*SONG_VALUES)), "unchanged")
        .otherwise("updated")
    )
    return (
        read_snapshot(lake, CURRENT_SONGS)
        .withColumn("change", change_type)
        .drop("original")
    )


def _latest_users(rows: DataFrame) -> DataFrame:
    record = F.struct(
        "last_seen", "last_item", "level", "last_name", "first_name", "gender"
    )
    return (
        rows.groupBy("user_id")
        .agg(F.max(record).alias("latest"), F.min("first_seen").alias("first_seen"))
        .select("user_id", "first_seen", "latest.*")
    )


def _latest_songs(rows: DataFrame) -> DataFrame:
    record = F.struct("delivered_at", *SONG_VALUES)
    return (
        rows.groupBy("song_id")
        .agg(F.max(record).alias("latest"), F.max("original").alias("original"))
        .select("song_id", "original", "latest.*")
    )
