"""Named queries that run the analytics reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.analytics import catalog, charts, feedback, listeners, usage
from spinlake.sources.inputs import read_catalog, read_events


def top_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 100 most played songs."""
    return charts.top_songs(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def top_artists_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 10 most played artists for each month."""
    return charts.top_artists_monthly(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def weekly_song_chart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the weekly top 40, with previous ranks and weeks on the chart."""
    return charts.weekly_song_chart(read_events(spark, input_dir))


def top_songs_by_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 5 titles by listener count for each location."""
    return charts.top_songs_by_location(read_events(spark, input_dir))


def song_long_tail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distribution of plays by title popularity percentile."""
    return charts.song_long_tail(read_events(spark, input_dir))


def release_decade_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each release decade's share of songs and songplays."""
    return catalog.release_decade_plays(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def artist_catalog_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the share of each artist's songs that were played at least once."""
    return catalog.artist_catalog_coverage(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def artist_origin_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count artists and their songplays per latitude/longitude grid cell."""
    return catalog.artist_origin_grid(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def plays_by_weekday_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count songplays and listeners by weekday, hour and subscription level."""
    return usage.plays_by_weekday_hour(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def audience_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate plays by month, level and gender, with all subtotals."""
    return usage.audience_cube(read_events(spark, input_dir))


def platform_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return usage and error rates by device platform."""
    return usage.platform_usage(read_events(spark, input_dir))


def peak_concurrent_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays for each day."""
    return usage.peak_concurrent_plays(read_events(spark, input_dir))


def listener_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each listener's activity."""
    return listeners.listener_profile(read_events(spark, input_dir))


def active_listeners_rolling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active listeners for each date with activity."""
    return listeners.active_listeners_rolling(read_events(spark, input_dir))


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return listener retention by weekly cohort."""
    return listeners.cohort_retention(read_events(spark, input_dir))


def upgrade_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the free-to-paid conversion funnel."""
    return listeners.upgrade_funnel(read_events(spark, input_dir))


def song_feedback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each track's likes, dislikes and approval rate."""
    return feedback.song_feedback(read_events(spark, input_dir))
