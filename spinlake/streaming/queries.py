"""Entry points that replay an event log through each streaming job, with a restart halfway."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from spinlake.sources.datasets import LOG_FILES
from spinlake.sources.events import (
    EVENT_FIELDS,
    to_event_column_name,
    is_play,
    listener,
    to_events,
)
from spinlake.sources.inputs import read_archive, read_catalog, read_log
from spinlake.star import dimensions
from spinlake.star.facts import STAR_COLUMNS
from spinlake.star.tables import SONGPLAYS
from spinlake.storage.lake import Lake
from spinlake.storage.scratch import scratch_folder
from spinlake.streaming.hourly import hourly_plays, start_hourly_plays
from spinlake.streaming.ingest import DISTINCT_EVENTS, EVENTS, start_dedup, start_ingest
from spinlake.streaming.listening_sessions import listening_sessions, start_sessions
from spinlake.streaming.runner import StreamJob, replay, await_queries
from spinlake.streaming.star_load import start_star_load
from spinlake.streaming.trending import start_trending, trending_songs
from spinlake.streaming.upgrades import plays_before_upgrade, start_upgrade_links


def stream_star_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the star schema from the event stream and return the songplays fact table."""
    job = partial(
        start_star_load, songs=dimensions.songs(read_catalog(spark, input_dir))
    )
    return _replay_into_lake(spark, input_dir, job, STAR_COLUMNS).read_or_empty(
        SONGPLAYS
    )


def stream_event_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the event stream and return event and play counts by date."""
    return (
        _replay_into_lake(spark, input_dir, start_dedup)
        .read_or_empty(DISTINCT_EVENTS)
        .groupBy("event_date")
        .agg(F.count("*").alias("events"), F.count_if(is_play()).alias("plays"))
    )


def stream_hourly_plays(
    spark: SparkSession, input_dir: str, allowed_days: int = 3
) -> DataFrame:
    """Return hourly play counts by subscription level, with late plays counted separately."""
    job = partial(start_hourly_plays, allowed_days=allowed_days)
    return hourly_plays(_replay_into_lake(spark, input_dir, job))


def stream_trending_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten most played tracks in each sliding 24-hour window."""
    return trending_songs(
        _replay_into_lake(spark, input_dir, start_trending, ["artist", "song"])
    )


def stream_listening_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each listener's plays using a 30-minute inactivity gap."""
    return listening_sessions(
        _replay_into_lake(spark, input_dir, start_sessions, ["user_id", "level"])
    )


def stream_plays_before_upgrade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each upgrade with the plays from the preceding 30 minutes."""
    return plays_before_upgrade(
        _replay_into_lake(spark, input_dir, start_upgrade_links, ["user_id", "song"])
    )


def _replay_into_lake(
    spark: SparkSession,
    input_dir: str,
    job: StreamJob,
    columns: Iterable[str] = EVENT_FIELDS,
) -> Lake:
    """Replay the log through `job` into a new scratch lake and return the lake.

    The log is pruned to `columns` plus `file_date`, `page` and `ts`.
    """
    lake = Lake.scratch(spark)
    log_df = read_log(spark, input_dir)
    required_cols = {"file_date", "page", "ts", *columns}
    replay(
        log_df.select(
            *(
                name
                for name in log_df.columns
                if to_event_column_name(name) in required_cols
            )
        ),
        lake,
        job,
    )
    return lake
