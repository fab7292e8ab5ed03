"""Sessionize each listener's plays, starting a new session after a gap of more than 30 minutes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinlake.functions.times import time_bucket
from spinlake.sources.events import listener_plays
from spinlake.storage.lake import Lake, Table
from spinlake.streaming.daily_view import (
    EPOCH_DAY,
    DailyView,
    daily_table,
    with_epoch_day,
)

SESSION_GAP_SECONDS = 1800

_SPAN_SCHEMA = {
    "user_id": "string",
    "started": "timestamp",
    "ended": "timestamp",
    "plays": "bigint",
    "paid_plays": "bigint",
}


def start_sessions(
    events: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Start sessionization. A late play updates its listener's day and may merge two sessions."""
    return SESSIONS.start(events, lake, interval)


def listening_sessions(lake: Lake) -> DataFrame:
    """Return all sessions, merging those that were split at midnight for storage."""
    return _merge_spans(SESSIONS.read(lake), "user_id")


def _half_hour_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate plays into half-hour buckets, giving at most 48 spans per listener per day.

    Plays in the same bucket always belong to the same session.
    """
    start_time = F.col("start_time")
    is_paid = F.col("level").eqNullSafe("paid").cast("int")
    plays_df = listener_plays(events).withColumns(
        {
            "started": start_time,
            "ended": start_time,
            "plays": F.lit(1),
            "paid_plays": is_paid,
        }
    )
    spans = _aggregate_spans(
        plays_df,
        "user_id",
        time_bucket(start_time, SESSION_GAP_SECONDS).alias("half_hour"),
    )
    return with_epoch_day(spans, "started")


def _merge_spans(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge spans that overlap or are at most SESSION_GAP_SECONDS apart."""
    window = Window.partitionBy(*partition_cols).orderBy("started")
    max_prev_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = F.unix_seconds("started") - F.unix_seconds(max_prev_end)
    sessionized_df = spans.withColumn(
        "opens", gap_seconds > SESSION_GAP_SECONDS
    ).withColumn("session", F.count_if("opens").over(window))
    return _aggregate_spans(sessionized_df, *partition_cols, "session").drop("session")


def _aggregate_spans(spans: DataFrame, *group_cols: Column | str) -> DataFrame:
    return spans.groupBy(*group_cols).agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
    )


def _daily_sessions(spans: DataFrame) -> DataFrame:
    key_cols = "user_id", EPOCH_DAY
    daily_plays = F.sum("plays").over(Window.partitionBy(*key_cols))
    return _merge_spans(spans, *key_cols).withColumn("plays_of_day", daily_plays)


SESSIONS = DailyView(
    summaries=daily_table("listening_spans", _SPAN_SCHEMA),
    summarise=_half_hour_spans,
    key=("user_id", EPOCH_DAY),
    results=Table(
        "listening_sessions",
        _SPAN_SCHEMA | {EPOCH_DAY: "int", "plays_of_day": "bigint"},
    ),
    derive=_daily_sessions,
    version="plays_of_day",
)
