"""Top-N song and artist charts. Ranks start at 1 and have no ties."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.times import month_start, week_start
from spinlake.functions.values import is_non_empty
from spinlake.operators.joins import skew_join
from spinlake.operators.ranking import top_overall, top_per_group
from spinlake.sources.events import (
    listener,
    filter_logged_in,
    plays,
    filter_timestamped,
)
from spinlake.star import dimensions
from spinlake.star.artists import artist_names
from spinlake.star.facts import titled_plays
from spinlake.star.totals import plays_per_title, songs_per_title_and_artist
from spinlake.storage.scratch import materialize


def top_songs(events: DataFrame, catalog: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top songs by songplays. Songs that share a title each get all of its plays.

    Distinct counts are expensive, so listeners are counted only for the top songs.
    """
    song_cols = ["song_id", "title", "artist_id"]
    song_counts = (
        dimensions.songs(catalog)
        .filter(F.col("song_id").isNotNull())
        .groupBy(*song_cols)
        .count()
    )
    songplay_counts = skew_join(
        materialize(plays_per_title(events)), song_counts, ["title"]
    ).select(*song_cols, (F.col("plays") * F.col("count")).alias("songplays"))
    order_by = [F.desc("songplays"), *map(F.asc_nulls_last, song_cols)]
    chart = materialize(top_overall(songplay_counts, order_by, top_n))
    play_events = titled_plays(events).select("title", listener())
    listener_counts = (
        play_events.filter(
            F.col("title").isin([title for (title,) in chart.select("title").collect()])
        )
        .groupBy("title")
        .agg(F.count_distinct("listener").alias("listeners"))
    )
    return (
        chart.join(listener_counts, "title")
        .join(artist_names(catalog), "artist_id", "left")
        .select("rank", *song_cols, "artist_name", "songplays", "listeners")
    )


def top_artists_monthly(
    events: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top artists by songplays, with their share of the monthly total."""
    monthly_plays = (
        filter_timestamped(titled_plays(events))
        .groupBy("title", month_start("start_time").alias("month_start"))
        .agg(F.count("*").alias("plays"))
    )
    artist_totals = materialize(
        skew_join(monthly_plays, songs_per_title_and_artist(catalog), ["title"])
        .groupBy("month_start", "artist_id")
        .agg(F.sum(F.col("plays") * F.col("song_rows")).alias("songplays"))
    )
    month_totals = artist_totals.groupBy("month_start").agg(
        F.sum("songplays").alias("month_total")
    )
    return (
        top_per_group(
            artist_totals, ["month_start"], [F.desc("songplays"), "artist_id"], top_n
        )
        .join(month_totals, "month_start")
        .join(artist_names(catalog), "artist_id")
        .select(
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            "rank",
            "artist_id",
            "artist_name",
            "songplays",
            (F.col("songplays") / F.col("month_total")).alias("share"),
        )
    )


def weekly_song_chart(events: DataFrame, top_n: int = 40) -> DataFrame:
    """Return each week's top tracks, with the previous week's rank and weeks on the chart."""
    weekly_plays = (
        plays(events)
        .select(week_start("start_time").alias("week_start"), "artist", "song")
        .dropna()
        .groupBy("week_start", "artist", "song")
        .agg(F.count("*").alias("plays"))
    )
    chart = top_per_group(
        weekly_plays, ["week_start"], [F.desc("plays"), "artist", "song"], top_n
    )
    track_window = Window.partitionBy("artist", "song").orderBy("week_start")
    charted_last_week = (
        F.datediff("week_start", F.lag("week_start").over(track_window)) == 7
    )
    return chart.select(
        "week_start",
        "rank",
        "artist",
        "song",
        "plays",
        F.when(charted_last_week, F.lag("rank").over(track_window)).alias(
            "previous_rank"
        ),
        F.row_number().over(track_window).alias("weeks_on_chart"),
    )


def top_songs_by_location(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each location's top titles by listener count, with their share of its listeners."""
    valid_plays = filter_logged_in(plays(events)).filter(
        is_non_empty("location") & is_non_empty("song")
    )
    listener_count = F.count_distinct("user_id")
    title_totals = valid_plays.groupBy("location", "song").agg(
        listener_count.alias("listeners"), F.count("*").alias("plays")
    )
    location_totals = valid_plays.groupBy("location").agg(
        listener_count.alias("audience")
    )
    order_by = [F.desc("listeners"), F.desc("plays"), "song"]
    reach = F.col("listeners") / F.col("audience")
    return (
        top_per_group(title_totals, ["location"], order_by, top_n)
        .join(location_totals, "location")
        .select("location", "rank", "song", "listeners", "plays", reach.alias("reach"))
    )


def song_long_tail(events: DataFrame) -> DataFrame:
    """Return play counts per percentile of titles, ranked from most to least played.

    Titles with equal play counts are interchangeable, so only the play count histogram is sorted.
    For n plays it has fewer than sqrt(2n) rows.
    """
    histogram = plays_per_title(events).groupBy("plays").agg(F.count("*").alias("tied"))
    rank_ranges = histogram.withColumns(
        {
            "end": F.sum("tied").over(Window.orderBy(F.desc("plays"))),
            "total": F.sum("tied").over(Window.partitionBy()),
        }
    )
    start = F.col("end") - F.col("tied")
    end = F.col("end")
    total = F.col("total")
    percentile = F.col("percentile")

    def to_percentile(position: Column) -> Column:
        return (F.call_function("div", position * 100, total) + 1).cast("int")

    def count_titles_up_to(percent: Column) -> Column:
        return F.call_function("div", percent * total + 99, F.lit(100))

    spanned_percentiles = F.explode(
        F.sequence(to_percentile(start), to_percentile(end - 1))
    )
    overlap = F.least(end, count_titles_up_to(percentile)) - F.greatest(
        start, count_titles_up_to(percentile - 1)
    )
    plays_sum = F.sum("plays")
    cumulative_share = plays_sum.over(Window.orderBy(percentile)) / plays_sum.over(
        Window.partitionBy()
    )
    return (
        rank_ranges.withColumn("percentile", spanned_percentiles)
        .groupBy(percentile)
        .agg(
            F.sum(overlap).alias("titles"),
            F.sum(overlap * F.col("plays")).alias("plays"),
            F.min(F.when(overlap > 0, F.col("plays"))).alias("min_plays"),
        )
        .filter(F.col("titles") > 0)
        .withColumn("cumulative_share", cumulative_share)
    )
