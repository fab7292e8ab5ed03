"""Forecast hourly play counts for the next week.

The forecast is a weekly seasonal profile scaled by the current level. The profile is each hour's
recency-weighted trimmed mean over all past weeks, smoothed with adjacent hours to the extent that
noise explains their differences. The level is the median daily ratio of last week's plays to the
profile. Both are therefore robust to outages and duplicate deliveries. All window functions here
run on aggregated data, with one row per hour or per week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.times import SECONDS_PER_HOUR, epoch_day, time_bucket
from spinlake.sources.events import plays

HALF_LIFE_WEEKS = 6

_HOURS_PER_WEEK = 168

# Used when there is too little history to estimate the noise.
_DEFAULT_SMOOTHING = 0.5


def forecast_hourly_plays(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the `forecast`, `last_week` and `actual` plays for the 168 hours from the cutoff."""
    cutoff_hour = epoch_day(cutoff) * 24
    week, play_count = F.col("week"), F.col("plays")

    def sum_plays_in_week(week_offset: int) -> Column:
        return F.sum(F.when(week == week_offset, play_count))

    weight = F.col("weight")
    mean, mean_square = (F.sum(weight * play_count**power) for power in (1, 2))
    # With equal weights, this reduces to the variance of the sample mean across weeks.
    sum_sq_weights = F.sum(weight**2)
    noise_variance = F.try_divide(
        (mean_square - mean**2) * sum_sq_weights, 1 - sum_sq_weights
    )
    hourly_stats = (
        _with_weights(_hourly_plays(events, cutoff_hour))
        .groupBy("hour")
        .agg(
            sum_plays_in_week(0).alias("actual"),
            sum_plays_in_week(-1).alias("last_week"),
            F.zeroifnull(F.sum(F.col("kept") * play_count) / F.sum("kept")).alias(
                "typical"
            ),
            noise_variance.alias("noise"),
        )
    )

    day_window = Window.partitionBy(F.floor(F.col("hour") / 24))
    day_level = F.try_divide(
        F.sum("last_week").over(day_window), F.sum("shape").over(day_window)
    )
    level = F.coalesce(
        F.nullifzero(F.median("day_level").over(Window.partitionBy())), F.lit(1)
    )
    return (
        _with_smoothed_profile(hourly_stats)
        .withColumn("day_level", day_level)
        .select(
            F.timestamp_seconds((F.col("hour") + cutoff_hour) * SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            "actual",
            "last_week",
            (F.col("shape") * level).alias("forecast"),
        )
    )


def _with_smoothed_profile(hourly_stats: DataFrame) -> DataFrame:
    """Add `shape` by shrinking each `typical` value toward its centered three-hour moving average.

    With noise alone, the difference between them would have two thirds of the hour's variance. The
    more the observed differences exceed this, the less smoothing is applied, which preserves sharp
    peaks in high-volume data.
    """
    week_window = Window.partitionBy()
    delta = F.col("step")
    moving_avg = F.avg("typical").over(Window.orderBy("hour").rowsBetween(-1, 1))
    noise_ratio = F.try_divide(
        F.median("noise").over(week_window) * 2 / 3,
        F.avg(delta * delta).over(week_window),
    )
    smoothing = F.least(F.coalesce(noise_ratio, F.lit(_DEFAULT_SMOOTHING)), F.lit(1))
    with_delta = hourly_stats.withColumn("step", moving_avg - F.col("typical"))
    return with_delta.withColumn("shape", F.col("typical") + smoothing * delta)


def _with_weights(hourly_counts: DataFrame) -> DataFrame:
    """Add each past week's recency `weight`, normalized per hour, and its trimmed weight `kept`.

    Given enough weeks, each tail of an hour's distribution is trimmed by the latest week's weight.
    """
    hour_window = Window.partitionBy("hour")
    week = F.col("history")
    weight = F.col("weight")
    ordered_window = hour_window.orderBy("plays", "week")
    max_weight = F.max(weight).over(hour_window)
    cum_weight = F.sum(weight).over(ordered_window)
    trim = F.when(max_weight < 1 / 3, max_weight).otherwise(0)
    trimmed_weight = F.greatest(
        F.least(cum_weight, 1 - trim) - F.greatest(cum_weight - weight, trim), F.lit(0)
    )
    return (
        hourly_counts.withColumn(
            "weight",
            F.pow(2.0, (week - F.max(week).over(hour_window)) / HALF_LIFE_WEEKS),
        )
        .withColumn("weight", weight / F.sum(weight).over(hour_window))
        .withColumn("kept", F.when(week.isNotNull(), trimmed_weight))
    )


def _hourly_plays(events: DataFrame, cutoff_hour: int) -> DataFrame:
    """Count `plays` for every `week` and `hour`. Past weeks are negative; the forecast week is 0.

    `history` equals `week` for past weeks with plays and is null otherwise. A past week with no
    plays is assumed to predate the event log.
    """
    offset = time_bucket("start_time", SECONDS_PER_HOUR) - cutoff_hour
    week = F.floor(offset / _HOURS_PER_WEEK)
    hour = F.pmod(offset, F.lit(_HOURS_PER_WEEK)).cast("int")
    counts_by_week = (
        plays(events)
        .groupBy(week.alias("week"), hour.alias("hour"))
        .count()
        .filter(F.col("week") <= 0)
        .groupBy("week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "counts"
            )
        )
    )
    required_weeks = events.sparkSession.range(-1, 1, numPartitions=1).toDF("week")
    is_history = (F.col("week") < 0) & F.col("counts").isNotNull()
    return (
        counts_by_week.join(required_weeks, "week", "full")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))))
        .select(
            "week",
            F.col("hour").cast("bigint"),
            F.zeroifnull(F.try_element_at("counts", "hour")).alias("plays"),
            F.when(is_history, F.col("week")).alias("history"),
        )
    )
