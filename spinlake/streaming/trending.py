"""Top tracks by play count over 24-hour sliding windows with a six-hour slide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    time_bucket_start,
)
from spinlake.operators.ranking import top_per_group
from spinlake.sources.events import plays
from spinlake.storage.lake import Lake, Table
from spinlake.streaming.daily_view import DailyView, daily_table, with_epoch_day

CHART_SIZE = 10
SLIDE = 6 * SECONDS_PER_HOUR

_TRACK_PLAYS_SCHEMA = {"artist": "string", "song": "string", "plays": "bigint"}
_WINDOW_TRACK_KEY = ("window_start", "artist", "song")


def start_trending(
    events: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the trending queries. A late play updates its track's count in all four windows."""
    return TRENDING.start(events, lake, interval)


def trending_songs(lake: Lake) -> DataFrame:
    """Return the current top tracks for each window."""
    return _rank_top_tracks(TRENDING.read(lake)).select(
        "window_start", "rank", *_TRACK_PLAYS_SCHEMA
    )


def _count_plays_per_slide(events: DataFrame) -> DataFrame:
    """Pre-aggregate by six-hour slide so each play is counted once rather than once per window."""
    counts = (
        plays(events)
        .select(
            time_bucket_start("start_time", SLIDE).alias("slide_start"),
            "artist",
            "song",
        )
        .dropna()
        .groupBy("slide_start", "artist", "song")
        .agg(F.count("*").alias("plays"))
    )
    return with_epoch_day(counts, "slide_start")


def _explode_windows(slides: DataFrame) -> DataFrame:
    slide_start = F.unix_seconds("slide_start")
    starts = [
        F.timestamp_seconds(slide_start - offset)
        for offset in range(0, SECONDS_PER_DAY, SLIDE)
    ]
    return slides.select(
        F.explode(F.array(*starts)).alias("window_start"), *_TRACK_PLAYS_SCHEMA
    )


def _top_track_candidates(windows: DataFrame) -> DataFrame:
    """Return the top ten updated tracks per window.

    Counts only increase, so a track ranked below ten other updated tracks can be pruned.
    """
    return _rank_top_tracks(
        windows.groupBy(*_WINDOW_TRACK_KEY).agg(F.sum("plays").alias("plays"))
    )


def _rank_top_tracks(totals: DataFrame) -> DataFrame:
    return top_per_group(
        totals, ["window_start"], [F.desc("plays"), "artist", "song"], CHART_SIZE
    )


TRENDING = DailyView(
    summaries=daily_table(
        "track_slides", {"slide_start": "timestamp", **_TRACK_PLAYS_SCHEMA}
    ),
    summarise=_count_plays_per_slide,
    spread=_explode_windows,
    reach=1,
    key=_WINDOW_TRACK_KEY,
    results=Table(
        "trending_songs", {"window_start": "timestamp", **_TRACK_PLAYS_SCHEMA}
    ),
    derive=_top_track_candidates,
    version="plays",
    subject=("artist", "song"),
)
