"""Service usage reports by time, audience and platform, and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.text import platform
from spinlake.functions.times import (
    SECONDS_PER_DAY,
    month_start,
    utc_date,
    utc_hour,
    utc_weekday,
)
from spinlake.functions.values import positive_or_null, sum_or_zero
from spinlake.operators.joins import skew_join
from spinlake.sources.events import is_play, listener, plays, filter_timestamped
from spinlake.star.facts import titled_plays
from spinlake.star.totals import songs_per_title


def plays_by_weekday_hour(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count songplays and listeners by weekday, hour and level, with songplay shares per level."""
    play_events = filter_timestamped(titled_plays(events)).select(
        "title",
        utc_weekday("start_time").alias("weekday"),
        utc_hour("start_time").alias("hour"),
        "level",
        listener(),
    )
    level_total = F.sum("songplays").over(Window.partitionBy("level"))
    return (
        skew_join(play_events, songs_per_title(catalog), ["title"])
        .groupBy("weekday", "hour", "level")
        .agg(
            F.sum("song_rows").alias("songplays"),
            F.count_distinct("listener").alias("listeners"),
        )
        .withColumn("share", F.col("songplays") / level_total)
    )


def audience_cube(events: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and seconds by month, level and gender, with all subtotals.

    `rolled_up` is the grouping id bitmask (month=4, level=2, gender=1), which separates subtotals
    from null values. Plays are pre-aggregated per listener before the cube expands each row 8x.
    """
    return (
        plays(events)
        .groupBy(
            month_start("start_time").alias("month_start"),
            "level",
            "gender",
            listener(),
        )
        .agg(
            F.count("*").alias("plays"),
            sum_or_zero(positive_or_null("length")).alias("seconds"),
        )
        .cube("month_start", "level", "gender")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            F.count_distinct("listener").alias("listeners"),
            F.sum("seconds").alias("seconds"),
        )
        .select(
            "rolled_up",
            "month_start",
            "level",
            "gender",
            "plays",
            "listeners",
            "seconds",
        )
    )


def platform_usage(events: DataFrame) -> DataFrame:
    """Return usage and HTTP error rate by platform, parsing each user agent once per listener."""
    return (
        events.groupBy("user_agent", listener())
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.count("status").alias("answered"),
        )
        .groupBy(platform("user_agent").alias("platform"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
            F.count_distinct("listener").alias("listeners"),
            F.sum("errors").alias("errors"),
            F.try_divide(F.sum("errors"), F.sum("answered")).alias("error_rate"),
        )
    )


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return each date's peak concurrency, measured at play starts, and when it first occurs.

    Each play emits +1 and -1 deltas, summed per second. A play that crosses midnight emits another
    +1 at midnight, so the running sum can be partitioned by date, with at most 86,400 rows each.
    """
    length = F.col("length")
    intervals = (
        filter_timestamped(plays(events))
        .filter((length > 0) & (length <= SECONDS_PER_DAY))
        .select(
            F.unix_seconds("start_time").alias("start"), F.ceil(length).alias("seconds")
        )
    )
    start = F.col("start")
    end = start + F.col("seconds")
    next_midnight = start - F.pmod(start, F.lit(SECONDS_PER_DAY)) + SECONDS_PER_DAY
    carryover_start = F.when(end >= next_midnight, next_midnight)
    deltas = F.stack(
        F.lit(3),
        *(start, F.lit(1), F.lit(1)),
        *(carryover_start, F.lit(1), F.lit(0)),
        *(end, F.lit(-1), F.lit(0)),
    )
    concurrent_plays = F.sum("change").over(
        Window.partitionBy("play_date").orderBy("second")
    )
    return (
        intervals.select(deltas.alias("second", "change", "starts"))
        .dropna()
        .groupBy("second")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
        .withColumn("play_date", utc_date(F.timestamp_seconds("second")))
        .withColumn("running", concurrent_plays)
        .filter(F.col("starts") > 0)
        .groupBy("play_date")
        .agg(
            F.sum("starts").alias("plays"),
            F.max("running").alias("peak"),
            F.timestamp_seconds(
                F.min_by("second", F.struct(-F.col("running"), "second"))
            ).alias("peak_time"),
        )
    )
