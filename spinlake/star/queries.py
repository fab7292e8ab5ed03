"""Predefined queries for the star schema tables and intermediate steps over an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.sources.events import plays
from spinlake.sources.inputs import (
    read_catalog,
    read_catalog_updates,
    read_events,
    read_log,
)
from spinlake.star import dimensions, facts
from spinlake.star.artists import canonical_artists
from spinlake.star.level_history import level_history
from spinlake.star.song_history import song_history
from spinlake.star.strict_match import strict_songplays
from spinlake.star.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from spinlake.storage.lake import Lake


def filter_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter the log to song play records."""
    return plays(read_log(spark, input_dir))


def derive_start_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return play events with `start_time` at second precision."""
    return plays(read_events(spark, input_dir))


def project_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the song columns from the catalog."""
    return dimensions.song_attributes(read_catalog(spark, input_dir))


def project_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the artist columns from the catalog."""
    return dimensions.artist_attributes(read_catalog(spark, input_dir))


def project_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the user columns from play events."""
    return dimensions.user_attributes(plays(read_events(spark, input_dir)))


def project_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the start time and calendar columns for each play."""
    return dimensions.with_calendar(
        plays(read_events(spark, input_dir)).select("start_time")
    )


def dim_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the songs dimension."""
    return dimensions.songs(read_catalog(spark, input_dir))


def dim_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the artists dimension."""
    return dimensions.artists(read_catalog(spark, input_dir))


def dim_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the users dimension."""
    return dimensions.users(read_events(spark, input_dir))


def dim_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the time dimension."""
    return dimensions.time(read_events(spark, input_dir))


def join_plays_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join plays to songs on title."""
    return facts.match_plays(read_events(spark, input_dir), dim_songs(spark, input_dir))


def fact_songplays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the songplays fact table, including surrogate keys."""
    return facts.songplays(read_events(spark, input_dir), dim_songs(spark, input_dir))


def songs_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the songs dimension partitioned by year and artist, and read it back."""
    return Lake.scratch(spark).store(SONGS, dim_songs(spark, input_dir))


def artists_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the artists dimension and read it back."""
    return Lake.scratch(spark).store(ARTISTS, dim_artists(spark, input_dir))


def users_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the users dimension partitioned by last name, and read it back."""
    return Lake.scratch(spark).store(USERS, dim_users(spark, input_dir))


def time_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the time dimension partitioned by year and month, and read it back."""
    return Lake.scratch(spark).store(TIME, dim_time(spark, input_dir))


def songplays_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the songplays fact table and read it back."""
    return Lake.scratch(spark).store(SONGPLAYS, fact_songplays(spark, input_dir))


def time_table_local(
    spark: SparkSession, input_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Build the time dimension in a business time zone."""
    return dimensions.local_time(read_events(spark, input_dir), zone)


def users_documented(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the users dimension from all event types, with integer IDs."""
    return dimensions.users_with_numeric_ids(read_events(spark, input_dir))


def time_documented(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a time dimension limited to timestamps in songplays, with weekday names."""
    return dimensions.songplay_time(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def songplays_strict_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one fact row per play, matched on title, artist and duration."""
    return strict_songplays(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def songplays_stable_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return songplays with deterministic keys that are stable across refreshes."""
    return facts.with_stable_keys(join_plays_songs(spark, input_dir))


def songplays_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and read back songplays denormalized with song, artist, user and calendar columns."""
    wide_df = facts.wide_songplays(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )
    return Lake.scratch(spark).store(facts.WIDE_SONGPLAYS, wide_df)


def artists_canonical(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one canonical row per artist ID."""
    return canonical_artists(read_catalog(spark, input_dir))


def user_level_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's subscription level."""
    return level_history(read_events(spark, input_dir))


def song_version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each song across catalog deliveries."""
    return song_history(
        read_catalog(spark, input_dir), read_catalog_updates(spark, input_dir)
    )


def songplay_id_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return metrics for checking that songplay IDs are unique and positive."""
    return fact_songplays(spark, input_dir).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("songplay_id").alias("distinct_ids"),
        (F.count_if(F.col("songplay_id") <= 0) == 0).alias("all_positive"),
    )
