"""Normalized and fuzzy matching for titles that have no exact match in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.text import normalize_title
from spinlake.functions.values import is_non_empty
from spinlake.operators.edit_distance import edit_distance_join
from spinlake.operators.joins import skew_join
from spinlake.quality.matching import not_in_catalog
from spinlake.sources.events import plays
from spinlake.storage.scratch import materialize


def normalized_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join unmatched titles to catalog songs, ignoring case, spacing and Unicode form."""
    unmatched_titles = _count_unmatched_plays(events, catalog, "song").withColumn(
        "form", normalize_title("song")
    )
    catalog_songs = materialize(
        catalog.select("title", "song_id")
        .dropna()
        .distinct()
        .withColumn("form", normalize_title("title"))
        .filter(is_non_empty("form"))
    )
    candidate_counts = catalog_songs.groupBy("form").agg(
        F.count("*").alias("candidates")
    )
    matches = skew_join(
        skew_join(unmatched_titles, candidate_counts, ["form"]), catalog_songs, ["form"]
    )
    return matches.select("song", "title", "song_id", "plays", "candidates")


def fuzzy_matches(
    events: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find each unmatched track's closest title by the same artist, within `max_distance` edits.

    Ties are broken by title, then by song id, both ascending.
    """
    catalog_songs = (
        catalog.select(F.col("artist_name").alias("artist"), "title", "song_id")
        .dropna()
        .groupBy("artist", "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    unmatched_tracks = _count_unmatched_plays(events, catalog, "artist", "song")
    return (
        edit_distance_join(
            unmatched_tracks, catalog_songs, ["artist"], "song", "title", max_distance
        )
        .groupBy("artist", "song", "plays")
        .agg(F.min(F.struct("distance", "title", "song_id")).alias("best"))
        .select(
            "artist", "song", "best.title", "best.song_id", "best.distance", "plays"
        )
    )


def _count_unmatched_plays(
    events: DataFrame, catalog: DataFrame, *group_cols: str
) -> DataFrame:
    play_counts = (
        plays(events)
        .select(*group_cols)
        .dropna()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("plays"))
    )
    return not_in_catalog(play_counts, catalog)
