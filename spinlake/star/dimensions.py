"""Dimension tables.

Rows are deduplicated on all columns, so IDs are not unique: a user seen as both free and paid has
two rows. `users` and `time` cover every play, whether or not it matches a song.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.times import calendar_fields, format_time
from spinlake.operators.joins import skew_join
from spinlake.sources.events import plays, filter_timestamped
from spinlake.star.tables import ARTISTS, SONGS, USERS

_WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def song_attributes(catalog: DataFrame) -> DataFrame:
    """Select the song columns from the catalog."""
    return catalog.select(*SONGS.columns)


def artist_attributes(catalog: DataFrame) -> DataFrame:
    """Select the catalog's artist columns, stripping the `artist_` prefix from all but the ID."""
    renames = {f"artist_{name}": name for name in ARTISTS.columns}
    return catalog.withColumnsRenamed(renames).select(*ARTISTS.columns)


def user_attributes(events: DataFrame) -> DataFrame:
    """Select the user attributes as of each event."""
    return events.select(*USERS.columns)


def with_calendar(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add calendar columns derived from `start_time`."""
    return df.withColumns(calendar_fields("start_time", zone))


def songs(catalog: DataFrame) -> DataFrame:
    """Return the distinct songs in the catalog."""
    return song_attributes(catalog).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Return the distinct artists in the catalog."""
    return artist_attributes(catalog).distinct()


def users(events: DataFrame) -> DataFrame:
    """Return the distinct users who played a song."""
    return user_attributes(plays(events)).distinct()


def time(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Build the time dimension from play start times. Null timestamps yield one all-null row."""
    return with_calendar(_distinct_start_times(plays(events)), zone)


def local_time(events: DataFrame, zone: str) -> DataFrame:
    """Return distinct play start times with their local time and calendar columns in `zone`."""
    start_times = _distinct_start_times(filter_timestamped(plays(events)))
    return with_calendar(
        start_times.withColumn("local_time", format_time("start_time", zone)), zone
    )


def users_with_numeric_ids(events: DataFrame) -> DataFrame:
    """Return distinct users with a digits-only ID across all pages, casting the ID to int."""
    numeric_id = F.when(
        F.col("user_id").rlike(r"\A[0-9]+\z"), F.col("user_id").try_cast("int")
    )
    users_df = user_attributes(events).withColumn("user_id", numeric_id)
    return users_df.filter(F.col("user_id").isNotNull()).distinct()


def songplay_time(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a time dimension limited to timestamps in songplays, with weekday names."""
    plays_df = filter_timestamped(plays(events)).select(
        "start_time", F.col("song").alias("title")
    )
    matched_plays = skew_join(plays_df, titles(catalog), ["title"], "left_semi")
    weekday_name = F.elt(F.col("weekday"), *map(F.lit, _WEEKDAYS))
    return with_calendar(_distinct_start_times(matched_plays)).withColumn(
        "weekday", weekday_name
    )


def titles(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null titles in the catalog."""
    return catalog.select("title").filter(F.col("title").isNotNull()).distinct()


def _distinct_start_times(events: DataFrame) -> DataFrame:
    return events.select("start_time").distinct()
