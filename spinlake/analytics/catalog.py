"""Catalog coverage and play distribution reports, including unplayed songs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.values import is_non_empty
from spinlake.operators.joins import skew_join
from spinlake.sources.events import listener
from spinlake.star import dimensions
from spinlake.star.artists import valid_coordinates
from spinlake.star.facts import titled_plays
from spinlake.star.totals import with_songplay_counts


def release_decade_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each release decade's share of songs and songplays. Unknown years map to null."""
    decade = F.when(F.col("year") > 0, _floor_to_multiple(F.col("year"), 10)).alias(
        "decade"
    )
    titles = (
        dimensions.songs(catalog)
        .groupBy("title", decade)
        .agg(F.count("*").alias("songs"))
    )
    plays_by_decade = (
        skew_join(titled_plays(events).select("title", listener()), titles, ["title"])
        .groupBy(F.col("decade").alias("played_decade"))
        .agg(
            F.sum("songs").alias("songplays"),
            F.count_distinct("listener").alias("listeners"),
        )
    )

    def share_of_total(count_col: str) -> Column:
        return F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy()))

    return (
        titles.groupBy("decade")
        .agg(F.sum("songs").alias("songs"))
        .join(
            plays_by_decade, F.col("decade").eqNullSafe(F.col("played_decade")), "left"
        )
        .drop("played_decade")
        .fillna(0, ["songplays", "listeners"])
        .withColumns(
            {
                "catalog_share": share_of_total("songs"),
                "play_share": share_of_total("songplays"),
            }
        )
    )


def artist_catalog_coverage(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the number and share of each artist's songs that were played at least once."""
    songs = dimensions.songs(catalog).filter(
        F.col("song_id").isNotNull() & is_non_empty("artist_id")
    )
    played_song_count = F.count_if(F.col("songplays") > 0)
    return (
        with_songplay_counts(songs, events)
        .groupBy("artist_id", "song_id")
        .agg(F.sum("songplays").alias("songplays"))
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("songs"),
            played_song_count.alias("played_songs"),
            (played_song_count / F.count("*")).alias("coverage"),
            F.sum("songplays").alias("songplays"),
        )
    )


def artist_origin_grid(
    events: DataFrame, catalog: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Count artists and their songplays per latitude/longitude grid cell.

    Artists without valid coordinates share a null cell. Those with several use the smallest pair.
    """
    valid_catalog = catalog.filter(is_non_empty("artist_id"))
    artist_coordinates = (
        dimensions.artist_attributes(valid_catalog)
        .groupBy("artist_id")
        .agg(F.min(valid_coordinates()).alias("point"))
    )
    artist_totals = (
        with_songplay_counts(dimensions.songs(valid_catalog), events)
        .groupBy("artist_id")
        .agg(F.sum("songplays").alias("songplays"))
    )
    cell_cols = [
        _floor_to_multiple(F.col("point")[axis], cell_degrees).alias(f"cell_{axis}")
        for axis in ("latitude", "longitude")
    ]
    return (
        artist_coordinates.join(artist_totals, "artist_id")
        .groupBy(*cell_cols)
        .agg(F.count("*").alias("artists"), F.sum("songplays").alias("songplays"))
    )


def _floor_to_multiple(value: Column, step: int) -> Column:
    return (F.floor(value / step) * step).cast("int")
