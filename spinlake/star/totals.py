"""Compute songplay counts without building the songplays fact table.

A title with p plays and s songs produces p * s fact rows. Reports aggregate plays by title
before joining to the catalog, which avoids the many-to-many join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.values import is_non_empty
from spinlake.operators.joins import skew_join
from spinlake.star import dimensions
from spinlake.star.facts import titled_plays
from spinlake.storage.scratch import materialize


def plays_per_title(events: DataFrame) -> DataFrame:
    """Return the play count (`plays`) for each played `title`."""
    return titled_plays(events).groupBy("title").agg(F.count("*").alias("plays"))


def songs_per_title(catalog: DataFrame) -> DataFrame:
    """Count songs per `title` as `song_rows`, the number of fact rows each play produces."""
    return (
        dimensions.songs(catalog).groupBy("title").agg(F.count("*").alias("song_rows"))
    )


def songs_per_title_and_artist(catalog: DataFrame) -> DataFrame:
    """Count songs per `title` and `artist_id` as `song_rows`, skipping null or empty artist IDs."""
    songs_with_artist = dimensions.songs(catalog).filter(is_non_empty("artist_id"))
    return songs_with_artist.groupBy("title", "artist_id").agg(
        F.count("*").alias("song_rows")
    )


def with_songplay_counts(songs: DataFrame, events: DataFrame) -> DataFrame:
    """Add a `songplays` count column to `songs`, defaulting to 0 for songs with no plays."""
    songs_with_counts = skew_join(
        songs, materialize(plays_per_title(events)), ["title"], "left"
    )
    return songs_with_counts.withColumn(
        "songplays", F.coalesce("plays", F.lit(0))
    ).drop("plays")
