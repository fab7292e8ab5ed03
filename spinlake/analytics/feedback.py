"""Attribute like and dislike events, which do not identify a song, to the last track played."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.times import SECONDS_PER_HOUR, time_bucket
from spinlake.operators.sequences import ROWS_PER_CHUNK
from spinlake.operators.sizes import large_group_condition
from spinlake.sources.events import (
    PLAY_PAGE,
    SESSION_KEY,
    filter_session_events,
    is_play,
    filter_timestamped,
)

LIKE_PAGE, DISLIKE_PAGE = "Like", "Dislike"

# Window partition key. Large sessions are split by hour; all others have a null hour.
_SESSION_HOUR_KEY = (*SESSION_KEY, "hour")


def song_feedback(events: DataFrame, skew_threshold: int = ROWS_PER_CHUNK) -> DataFrame:
    """Return each track's play, like and dislike counts, and likes as a share of its votes.

    Each session needs one shuffle and one sort, which also makes duplicate rows adjacent. Sessions
    with more than `skew_threshold` rows are partitioned by hour to spread them across tasks.
    """
    session_events = filter_session_events(events).filter(
        F.col("page").isin(PLAY_PAGE, LIKE_PAGE, DISLIKE_PAGE)
    )
    is_large = large_group_condition(session_events, SESSION_KEY, above=skew_threshold)
    if is_large is None:
        is_large = F.lit(False)
    event_cols = "start_time", "item_in_session", "page", "artist", "song"
    hour = F.when(is_large, time_bucket("start_time", SECONDS_PER_HOUR)).alias("hour")
    regular_sessions, large_sessions = (
        filter_timestamped(session_events.filter(condition)).select(
            *SESSION_KEY, hour, *event_cols
        )
        for condition in (~is_large, is_large)
    )

    order_by = "start_time", "item_in_session", "is_vote", "artist", "song", "page"
    window = (
        Window.partitionBy(*_SESSION_HOUR_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    played_track = F.when(~F.col("is_vote"), F.struct("artist", "song"))
    last_track = F.last(played_track, ignorenulls=True).over(window)
    is_duplicate = F.row_number().over(window) > F.rank().over(window)
    likes, dislikes = (
        F.count_if(F.col("page") == page) for page in (LIKE_PAGE, DISLIKE_PAGE)
    )
    return (
        regular_sessions.unionByName(_with_carried_forward_plays(large_sessions))
        # Repartition first, or the window would shuffle each track twice: as columns and a struct.
        .repartition(*_SESSION_HOUR_KEY)
        .withColumn("is_vote", F.col("page").isNotNull() & ~is_play())
        .withColumns({"track": last_track, "is_repeat": is_duplicate})
        .filter(~F.col("is_repeat"))
        .select("track.artist", "track.song", "page")
        .dropna()
        .groupBy("artist", "song")
        .agg(
            F.count_if(is_play()).alias("plays"),
            likes.alias("likes"),
            dislikes.alias("dislikes"),
            F.try_divide(likes, likes + dislikes).alias("approval"),
        )
    )


def _with_carried_forward_plays(events: DataFrame) -> DataFrame:
    """Deduplicate events and add the latest earlier play to each session hour, with a null page."""
    distinct_events = events.repartition(*_SESSION_HOUR_KEY).distinct()
    play = F.when(
        is_play(), F.struct("start_time", "item_in_session", "artist", "song")
    )
    window = Window.partitionBy(*SESSION_KEY).orderBy("hour")
    carried_forward_plays = (
        distinct_events.groupBy(*_SESSION_HOUR_KEY)
        .agg(F.max(play).alias("play"))
        .withColumn(
            "play",
            F.max("play").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .dropna(subset="play")
        .select(*_SESSION_HOUR_KEY, "play.*")
    )
    return distinct_events.unionByName(carried_forward_plays, allowMissingColumns=True)
