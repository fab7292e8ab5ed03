"""Reports on the plays that the title join drops or duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.values import sum_or_zero
from spinlake.operators.joins import skew_join
from spinlake.sources.events import event_key, is_play, listener, plays
from spinlake.star import dimensions
from spinlake.star.totals import plays_per_title, songs_per_title
from spinlake.storage.scratch import materialize


def not_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose `song` is null or matches no catalog title."""
    return skew_join(df, dimensions.titles(catalog).toDF("song"), ["song"], "left_anti")


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize tracks dropped from songplays, flagging whether the artist is in the catalog."""
    tracks = (
        plays(events)
        .groupBy("artist", "song")
        .agg(
            F.count("*").alias("plays"), F.count_distinct(listener()).alias("listeners")
        )
    )
    known_artists = catalog.select(
        F.col("artist_name").alias("artist"), F.lit(1).alias("known")
    ).distinct()
    return skew_join(
        not_in_catalog(tracks, catalog), known_artists, ["artist"], "left"
    ).select(
        "artist",
        "song",
        "plays",
        "listeners",
        F.col("known").isNotNull().alias("artist_known"),
    )


def title_fanout(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find played titles shared by multiple songs, and count the extra fact rows each produces."""
    duplicate_titles = (
        dimensions.songs(catalog)
        .groupBy("title")
        .agg(
            F.count("*").alias("song_rows"),
            F.count_distinct("song_id").alias("song_ids"),
            F.count_distinct("artist_id").alias("artist_ids"),
        )
        .filter(F.col("song_rows") > 1)
    )
    songplays = F.col("plays") * F.col("song_rows")
    return duplicate_titles.join(plays_per_title(events), "title").withColumns(
        {"songplays": songplays, "extra_rows": songplays - F.col("plays")}
    )


def daily_reconciliation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile event, play and songplay counts for each daily log.

    Duplicates are detected by event key to avoid shuffling the wide rows.
    """
    event_titles = events.select(
        "file_date", is_play().alias("is_play"), F.col("song").alias("title")
    )
    match_count = F.when(F.col("is_play"), F.zeroifnull("song_rows"))
    event_counts = materialize(event_titles.groupBy(*event_titles.columns).count())

    def count_events_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    daily_totals = (
        skew_join(event_counts, songs_per_title(catalog), ["title"], "left")
        .groupBy("file_date")
        .agg(
            F.sum("count").alias("events"),
            count_events_if(F.col("is_play")).alias("plays"),
            count_events_if(match_count == 0).alias("unmatched"),
            count_events_if(match_count == 1).alias("matched_once"),
            count_events_if(match_count > 1).alias("matched_many"),
            sum_or_zero(match_count * F.col("count")).alias("songplays"),
        )
    )
    distinct_keys = plays(events).select("file_date", event_key()).distinct()
    duplicate_count = F.col("plays") - F.zeroifnull("count")
    return daily_totals.join(
        distinct_keys.groupBy("file_date").count(), "file_date", "left"
    ).select(
        "file_date",
        "events",
        "plays",
        duplicate_count.alias("repeated_plays"),
        "unmatched",
        "matched_once",
        "matched_many",
        "songplays",
    )
