"""Streaming play counts by hour and subscription level."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinlake.functions.times import SECONDS_PER_HOUR, time_bucket_start, utc_date
from spinlake.functions.values import positive_or_null, sum_or_zero
from spinlake.session import run_concurrently
from spinlake.sources.events import EVENT_FIELDS, plays, filter_timestamped
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import staged
from spinlake.storage.snapshots import merge_snapshot, read_snapshot
from spinlake.storage.staging import Staging, append_once
from spinlake.streaming.runner import start_foreach_batch

# `load` identifies the last micro-batch merged into the table.
HOURLY_PLAYS = Table(
    "hourly_plays",
    {
        "hour_start": "timestamp",
        "level": "string",
        "plays": "bigint",
        "seconds": "double",
        "late_plays": "bigint",
        "load": "string",
    },
)
LATE_PLAYS = Table(
    "late_plays", EVENT_FIELDS | {"file_date": "date", "start_time": "timestamp"}
)


def start_hourly_plays(
    events: DataFrame, lake: Lake, interval: str | None = None, allowed_days: int = 3
) -> list[StreamingQuery]:
    """Start a query that updates `hourly_plays` and routes late plays to `late_plays`.

    A play is late if its log file is dated more than `allowed_days` after it. Unlike a watermark,
    this depends only on the record itself, so the totals are independent of batch boundaries.
    """
    is_late = F.datediff("file_date", utc_date("start_time")) > allowed_days
    plays_df = filter_timestamped(plays(events)).select(
        time_bucket_start("start_time", SECONDS_PER_HOUR).alias("hour_start"),
        "level",
        (~is_late).cast("bigint").alias("plays"),
        F.when(~is_late, positive_or_null("length")).alias("seconds"),
        is_late.cast("bigint").alias("late_plays"),
        F.when(is_late, F.struct(*LATE_PLAYS.columns)).alias("late"),
    )
    return start_foreach_batch(plays_df, lake, HOURLY_PLAYS.name, _load_batch, interval)


def hourly_plays(lake: Lake) -> DataFrame:
    """Return the current hourly totals."""
    return read_snapshot(lake, HOURLY_PLAYS).drop("load")


def _load_batch(lake: Lake, load: str, batch: DataFrame) -> None:
    with staged(batch) as plays_df:
        late_df = plays_df.filter(F.col("late_plays") > 0).select("late.*")
        run_concurrently(
            lake.spark,
            partial(append_once, lake, LATE_PLAYS, load, late_df),
            partial(_merge_hourly_totals, lake, load, plays_df.drop("late")),
        )


def _merge_hourly_totals(lake: Lake, load: str, played: DataFrame) -> None:
    """Merge a micro-batch into the hourly totals unless it has already been applied.

    Only the latest batch can be replayed, so checking the table's `load` column is sufficient.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = (
            sum_or_zero(metric).alias(metric)
            for metric in ("plays", "seconds", "late_plays")
        )
        return df.groupBy("hour_start", "level").agg(*sums, F.lit(load).alias("load"))

    Staging(lake, HOURLY_PLAYS).recover()
    if read_snapshot(lake, HOURLY_PLAYS).filter(F.col("load") == load).isEmpty():
        merge_snapshot(
            lake, HOURLY_PLAYS, played.withColumn("load", F.lit(load)), aggregate_totals
        )
