"""Songplay facts with exactly one row per play, matched on title, artist and duration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.values import is_finite
from spinlake.operators.joins import skew_join
from spinlake.sources.events import plays
from spinlake.star.facts import FACT_COLUMNS, PLAY_COLUMNS
from spinlake.storage.scratch import materialize

_RECORDING_KEY = ["song", "artist", "length"]
_BAND_MARGINS = 16


def strict_songplays(
    events: DataFrame, catalog: DataFrame, tolerance: float = 2.0
) -> DataFrame:
    """Match each play to the song with the same title and artist and the nearest duration.

    Ties resolve to the smallest song ID, then artist ID. Both IDs are null if no song is within
    `tolerance` seconds. Each distinct recording is matched once, regardless of its play count.
    """
    plays_df = plays(events).select(*_RECORDING_KEY, *PLAY_COLUMNS)
    played_recordings = _filter_complete_recordings(
        plays_df.select(*_RECORDING_KEY)
    ).distinct()
    matches = materialize(
        _match_nearest_duration(
            played_recordings, _catalog_recordings(catalog), tolerance
        )
    )
    return skew_join(plays_df, matches, _RECORDING_KEY, "left").select(*FACT_COLUMNS)


def _filter_complete_recordings(recordings: DataFrame) -> DataFrame:
    has_song_and_artist = F.col("song").isNotNull() & F.col("artist").isNotNull()
    return recordings.filter(has_song_and_artist & is_finite("length"))


def _catalog_recordings(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by title, artist and duration, keeping the smallest `ids`."""
    renames = {"title": "song", "artist_name": "artist", "duration": "length"}
    recordings = _filter_complete_recordings(
        catalog.filter(F.col("song_id").isNotNull()).withColumnsRenamed(renames)
    )
    ids = F.struct(
        "song_id", F.col("artist_id").isNull().alias("lacks_artist"), "artist_id"
    )
    return recordings.groupBy(*_RECORDING_KEY).agg(F.min(ids).alias("ids"))


def _match_nearest_duration(
    played_recordings: DataFrame, catalog_recordings: DataFrame, tolerance: float
) -> DataFrame:
    """Find the nearest catalog duration by sorting both inputs together and scanning both ways.

    This avoids a pairwise join. Rows are sorted within duration bands, with catalog rows near a
    boundary replicated to the adjacent band, so a title with many durations is spread across tasks.
    """
    length = F.col("length").cast("double")
    margin = tolerance + 1

    def get_band(offset: float) -> Column:
        return F.rint((length + offset) / (_BAND_MARGINS * margin))

    bands = F.explode(F.array_distinct(F.array(get_band(-margin), get_band(margin))))
    all_recordings = played_recordings.withColumn("band", get_band(0)).unionByName(
        catalog_recordings.withColumn("band", bands), allowMissingColumns=True
    )
    candidate = F.when(
        F.col("ids").isNotNull(), F.struct(length.alias("duration"), "ids")
    )

    def find_nearest(sort_order: Column) -> Column:
        window = Window.partitionBy("song", "artist", "band").orderBy(sort_order)
        nearest = F.last(candidate, ignorenulls=True).over(window)
        distance = F.abs(nearest["duration"] - length)
        return F.when(
            distance <= tolerance,
            F.struct(distance.alias("gap"), nearest["ids"].alias("ids")),
        )

    return (
        all_recordings.withColumn(
            "best",
            F.least(find_nearest(F.asc("length")), find_nearest(F.desc("length"))),
        )
        .filter(F.col("ids").isNull() & F.col("best").isNotNull())
        .select(*_RECORDING_KEY, "best.ids.song_id", "best.ids.artist_id")
    )
