"""Subscription level history per user, as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.times import SECONDS_PER_DAY, time_bucket
from spinlake.operators.joins import skew_join
from spinlake.sources.events import filter_logged_in, filter_timestamped
from spinlake.storage.scratch import materialize

_USER_DAY_KEY = ["user_id", "day"]


def level_history(events: DataFrame) -> DataFrame:
    """Return one row per run of the same level, with 1-based `version`, `valid_from` and `valid_to`.

    `valid_to` is exclusive, and null for the current run. Paid takes precedence if both levels
    occur in the same second. To limit skew, runs are detected per day and the per-user window only
    sees daily summaries, so no task processes more than a day of timestamps for a hot user at once.
    """
    change_points = materialize(_daily_change_points(_candidate_change_points(events)))
    daily_run_number = F.col("mark") - F.col("continued")
    return (
        change_points.join(_link_runs_across_days(change_points), _USER_DAY_KEY)
        .filter(daily_run_number > 0)
        .select(
            "user_id",
            (F.col("earlier_runs") + daily_run_number).cast("int").alias("version"),
            F.when(F.col("paid"), "paid").otherwise("free").alias("level"),
            F.col("start_time").alias("valid_from"),
            F.coalesce("next_mark", "later_change").alias("valid_to"),
        )
    )


def _candidate_change_points(events: DataFrame) -> DataFrame:
    """Return each user's `paid` flag at the timestamps where a run could start.

    Nearly all user-days have a single level, so their first timestamp is enough. Individual
    events are shuffled only for user-days with both levels.
    """
    level_events = (
        filter_timestamped(filter_logged_in(events))
        .filter(F.col("level").isin("free", "paid"))
        .withColumns(
            {
                "day": time_bucket("start_time", SECONDS_PER_DAY),
                "paid": F.col("level") == "paid",
            }
        )
        .select(*_USER_DAY_KEY, "start_time", "paid")
    )
    any_paid = F.max("paid").alias("paid")
    is_mixed = (F.min("paid") != F.max("paid")).alias("is_mixed")
    user_days = materialize(
        level_events.groupBy(*_USER_DAY_KEY).agg(
            F.min("start_time").alias("start_time"), any_paid, is_mixed
        )
    )
    return (
        skew_join(
            level_events,
            user_days.filter("is_mixed").select(*_USER_DAY_KEY),
            _USER_DAY_KEY,
            "left_semi",
        )
        .groupBy(*_USER_DAY_KEY, "start_time")
        .agg(any_paid)
        .unionByName(user_days.filter(~F.col("is_mixed")).drop("is_mixed"))
    )


def _daily_change_points(candidates: DataFrame) -> DataFrame:
    """Return the first timestamp and every level change per user-day, numbered by `mark`."""
    day_window = Window.partitionBy(*_USER_DAY_KEY).orderBy("start_time")
    return (
        candidates.withColumn(
            "same", F.lag("paid").over(day_window).eqNullSafe(F.col("paid"))
        )
        .filter(~F.col("same"))
        .drop("same")
        .withColumns(
            {
                "mark": F.row_number().over(day_window),
                "next_mark": F.lead("start_time").over(day_window),
            }
        )
    )


def _link_runs_across_days(change_points: DataFrame) -> DataFrame:
    """Return each user-day's continuation flag, prior run count and next change after that day."""
    user_days = change_points.groupBy(*_USER_DAY_KEY).agg(
        F.count("*").alias("marks"),
        F.min("start_time").alias("first_mark"),
        F.min("next_mark").alias("second_mark"),
        F.min_by("paid", "mark").alias("opens_paid"),
        F.max_by("paid", "mark").alias("closes_paid"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    continues_run = (
        F.lag("closes_paid")
        .over(user_window)
        .eqNullSafe(F.col("opens_paid"))
        .cast("int")
    )
    new_run_count = F.col("marks") - F.col("continued")
    first_change = F.when(F.col("continued") == 1, F.col("second_mark")).otherwise(
        F.col("first_mark")
    )
    later_days_window = user_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return user_days.withColumn("continued", continues_run).select(
        *_USER_DAY_KEY,
        "continued",
        (F.sum(new_run_count).over(user_window) - new_run_count).alias("earlier_runs"),
        F.min(first_change).over(later_days_window).alias("later_change"),
    )
