"""Completeness and timeliness checks for the event log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.times import utc_date
from spinlake.operators.sequences import with_following
from spinlake.sources.events import SESSION_KEY, filter_session_events, is_play, plays
from spinlake.storage.scratch import materialize

BASELINE_DAYS = 7


def late_arrivals(events: DataFrame) -> DataFrame:
    """Count events by arrival delay in days, with the cumulative share received at each delay."""
    days_late = F.datediff("file_date", utc_date("start_time")).alias("days_late")
    delays = events.groupBy(days_late).agg(
        F.count("*").alias("events"), F.count_if(is_play()).alias("plays")
    )
    # Unpartitioned windows are safe here: there is one row per delay, regardless of event volume.
    dated_count = F.sum(F.when(F.col("days_late").isNotNull(), F.col("events")))
    arrived_share = dated_count.over(Window.orderBy("days_late")) / dated_count.over(
        Window.partitionBy()
    )
    return delays.withColumn("arrived_share", arrived_share)


def session_item_gaps(events: DataFrame) -> DataFrame:
    """Find ranges of missing item numbers within each session, which indicate lost events.

    Items are packed into 64-bit bitmaps (`bits`) before the shuffle, so a typical session is one
    row. A gap starts after a set bit and ends at the next set bit or the next block's lowest item.
    """
    item = F.col("item_in_session")
    bitmaps = materialize(
        filter_session_events(events)
        .filter(item.isNotNull())
        .groupBy(*SESSION_KEY, (F.floor(item / 64) * 64).alias("base"))
        .agg(
            F.min(item).alias("lowest"),
            F.expr("bit_or(shiftleft(1L, pmod(item_in_session, 64)))").alias("bits"),
        )
    )
    higher_bits = F.expr("shiftrightunsigned(shiftrightunsigned(bits, place), 1)")
    trailing_zeros = F.bit_count(higher_bits.bitwiseAND(-higher_bits) - 1)
    first_missing = F.col("base") + F.col("place") + 1
    gap_size = F.when(higher_bits != 0, trailing_zeros).otherwise(
        F.col("following")[0] - first_missing
    )
    return (
        with_following(bitmaps, SESSION_KEY, "lowest")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter((F.bit_get("bits", "place") == 1) & (gap_size > 0))
        .select(
            *SESSION_KEY,
            first_missing.cast("int").alias("first_missing"),
            (first_missing + gap_size - 1).cast("int").alias("last_missing"),
            gap_size.alias("missing"),
        )
    )


def daily_volume_anomalies(events: DataFrame) -> DataFrame:
    """Classify daily play counts as 'low', 'high' or 'normal' against the prior week's median.

    Every date in the logs' date range gets a row, so an outage appears as a day with zero plays.
    """
    date_range = events.agg(
        F.sequence(F.min("file_date"), F.max("file_date")).alias("dates")
    )
    counts = plays(events).groupBy(utc_date("start_time").alias("play_date")).count()
    daily_plays = (
        date_range.select(F.explode("dates").alias("play_date"))
        .join(counts, "play_date", "left")
        .select("play_date", F.coalesce("count", F.lit(0)).alias("plays"))
    )
    # An unpartitioned window is safe here: there is only one row per date.
    baseline_window = Window.orderBy("play_date").rowsBetween(-BASELINE_DAYS, -1)
    history = F.sort_array(F.collect_list("plays").over(baseline_window))
    median = F.when(
        F.size(history) == BASELINE_DAYS, F.get(history, BASELINE_DAYS // 2)
    )
    play_count = F.col("plays")
    baseline = F.col("baseline")
    volume_status = (
        F.when(play_count * 2 < baseline, "low")
        .when(play_count > baseline * 2, "high")
        .when(baseline.isNotNull(), "normal")
    )
    return daily_plays.withColumn("baseline", median).withColumn(
        "verdict", volume_status
    )
