"""Daily listening report for a single month, built from the stored star schema."""

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.times import SECONDS_PER_DAY, epoch_day, utc_midnight, utc_date
from spinlake.sources.events import listener
from spinlake.star.tables import SONGPLAYS, TIME
from spinlake.storage.lake import Lake


def daily_listening(lake: Lake, year: int, month: int) -> DataFrame:
    """Count songplays, distinct listeners and distinct songs per day for the given month.

    `time` is pruned to that month's partition, and the month filter is pushed down to the fact
    scan. Both sides are reduced to one row per day before the join.
    """
    first_day = date(year, month, 1)
    end_day = epoch_day(first_day) + calendar.monthrange(year, month)[1]
    end_time = F.timestamp_seconds(F.lit(end_day * SECONDS_PER_DAY))
    in_month = (F.col("start_time") >= utc_midnight(first_day)) & (
        F.col("start_time") < end_time
    )
    play_date = utc_date("start_time").alias("play_date")
    facts = (
        lake.read(SONGPLAYS).filter(in_month).select(play_date, listener(), "song_id")
    )
    time_dim = lake.read(TIME).filter(
        (F.col("year") == year) & (F.col("month") == month)
    )
    days = time_dim.select(play_date, "day", "week", "weekday").distinct()
    totals = facts.groupBy("play_date").agg(
        F.count("*").alias("songplays"),
        F.count_distinct("listener").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )
    return days.join(totals, "play_date").drop("play_date")
