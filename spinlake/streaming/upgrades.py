"""Join each upgrade to the user's plays in the preceding 30 minutes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinlake.functions.times import time_bucket
from spinlake.sources.events import (
    SUBMIT_UPGRADE_PAGE,
    is_play,
    filter_logged_in,
    filter_timestamped,
)
from spinlake.storage.lake import Lake, Table
from spinlake.streaming.daily_view import DailyView, daily_table, with_epoch_day

LOOKBACK_SECONDS = 1800


def start_upgrade_links(
    events: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the streaming queries that join upgrades to plays, regardless of arrival order."""
    return UPGRADE_LINKS.start(events, lake, interval)


def plays_before_upgrade(lake: Lake) -> DataFrame:
    """Return each upgrade with the play count and last song in its lookback window."""
    return UPGRADE_LINKS.read(lake)


def _listener_seconds(events: DataFrame) -> DataFrame:
    """Aggregate to one row per user and second to bound the rows joined to each upgrade."""
    is_upgrade = F.col("page") == SUBMIT_UPGRADE_PAGE
    per_second_df = (
        filter_timestamped(filter_logged_in(events))
        .filter(is_play() | is_upgrade)
        .groupBy("user_id", "start_time")
        .agg(
            F.count_if(is_play()).alias("plays"),
            F.min(F.when(is_play(), F.col("song"))).alias("song"),
            F.max(is_upgrade).alias("upgraded"),
        )
    )
    return with_epoch_day(per_second_df, "start_time")


def _explode_half_hour_buckets(seconds: DataFrame) -> DataFrame:
    """Assign each row to its half-hour bucket and the next, as upgrades in either can match it."""
    bucket = time_bucket("start_time", LOOKBACK_SECONDS)
    return seconds.withColumn("half_hour", F.explode(F.array(bucket, bucket + 1)))


def _join_upgrades_to_plays(seconds: DataFrame) -> DataFrame:
    """Aggregate the plays in each upgrade's lookback window, matching by user and time bucket."""
    is_original_bucket = time_bucket("start_time", LOOKBACK_SECONDS) == F.col(
        "half_hour"
    )
    upgrades = F.collect_set(
        F.when(F.col("upgraded") & is_original_bucket, F.col("start_time"))
    )
    gap_seconds = F.unix_seconds("upgraded_at") - F.unix_seconds("start_time")
    latest_song = F.min(
        F.when(F.col("song").isNotNull(), F.struct(gap_seconds, "song"))
    )["song"]
    # An upgrade always matches its own row, so upgrades without plays are retained.
    return (
        seconds.withColumn(
            "upgrades", upgrades.over(Window.partitionBy("user_id", "half_hour"))
        )
        .withColumn("upgraded_at", F.explode("upgrades"))
        .filter(gap_seconds.between(0, LOOKBACK_SECONDS))
        .groupBy("user_id", "upgraded_at")
        .agg(F.sum("plays").alias("plays"), latest_song.alias("last_song"))
    )


UPGRADE_LINKS = DailyView(
    summaries=daily_table(
        "listener_seconds",
        {
            "user_id": "string",
            "start_time": "timestamp",
            "plays": "bigint",
            "song": "string",
            "upgraded": "boolean",
        },
    ),
    summarise=_listener_seconds,
    spread=_explode_half_hour_buckets,
    reach=1,
    key=("user_id", "half_hour"),
    results=Table(
        "plays_before_upgrade",
        {
            "user_id": "string",
            "upgraded_at": "timestamp",
            "plays": "bigint",
            "last_song": "string",
        },
    ),
    derive=_join_upgrades_to_plays,
    version="plays",
    unit=("user_id", "upgraded_at"),
)
