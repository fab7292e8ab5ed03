"""Ingest the event stream, with or without deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinlake.functions.times import epoch_day, utc_date
from spinlake.operators.frames import create_literal_df
from spinlake.operators.joins import skew_join
from spinlake.operators.sizes import advisory_rows_per_partition, large_group_condition
from spinlake.sources.events import EVENT_FIELDS, event_key
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import staged
from spinlake.storage.staging import Staging, append_once
from spinlake.streaming.runner import start, start_foreach_batch

# Approximate shuffle size of an event's 18 fields. Used only to size partitions and files.
_EVENT_BYTES = 200

_STORED_COLUMNS = EVENT_FIELDS | {"start_time": "timestamp", "event_date": "date"}

EVENTS = Table("events", _STORED_COLUMNS, folders=("event_date",))
DISTINCT_EVENTS = Table(
    "distinct_events",
    _STORED_COLUMNS | {"event_key": "string"},
    folders=("event_date",),
    dealt_by_job=True,
)


def start_ingest(
    events: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Append every record to `events`. Spark's file sink provides exactly-once semantics."""
    dated_df = events.withColumn("event_date", utc_date("start_time")).select(
        *EVENTS.columns
    )
    writer = (
        dated_df.hint("rebalance", *EVENTS.folders)
        .writeStream.format("parquet")
        .partitionBy(*EVENTS.folders)
        .option("path", lake.path(EVENTS))
    )
    return [start(writer, lake, EVENTS.name, interval)]


def start_dedup(
    events: DataFrame, lake: Lake, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate events into `distinct_events`, regardless of how late duplicates arrive."""
    return start_foreach_batch(
        events, lake, DISTINCT_EVENTS.name, store_distinct, interval
    )


def store_distinct(lake: Lake, load: str, events: DataFrame) -> None:
    """Append a batch's new events, using one shuffle to both deduplicate and partition them."""
    if Staging(lake, DISTINCT_EVENTS).is_done(load):
        return
    rows_per_partition = advisory_rows_per_partition(lake.spark, _EVENT_BYTES)
    keyed_df = events.withColumn("event_date", utc_date("start_time")).select(
        *_STORED_COLUMNS, event_key()
    )
    with staged(keyed_df.select("event_date", "event_key")) as incoming_df:
        date_counts = dict(incoming_df.groupBy("event_date").count().collect())
        # Duplicates shuffle to one partition, so deduplicate hot keys first to avoid overloading it.
        large_dates_df = _filter_by_dates(
            incoming_df,
            [day for day, count in date_counts.items() if count > rows_per_partition],
        )
        is_hot_key = large_group_condition(
            large_dates_df, ["event_key"], above=rows_per_partition
        )
        if is_hot_key is not None:
            keyed_df = keyed_df.filter(~is_hot_key).union(
                keyed_df.filter(is_hot_key).distinct()
            )
        with staged(
            _find_existing_keys(lake, incoming_df, date_counts.keys())
        ) as existing_keys_df:
            # Keys compress poorly, so drop them before the shuffle and recompute them afterwards.
            new_df = skew_join(
                keyed_df, existing_keys_df, ["event_key"], "left_anti"
            ).drop("event_key")
            deduped_df = _deduplicate_by_date(
                new_df, date_counts, rows_per_partition
            ).select("*", event_key())
            append_once(lake, DISTINCT_EVENTS, load, deduped_df)


def _find_existing_keys(
    lake: Lake, incoming_df: DataFrame, dates: Iterable[date | None]
) -> DataFrame:
    """Return the incoming keys that are already stored.

    Duplicates have the same date, so only dates present on both sides are joined.
    """
    common_dates = lake.stored_dates(DISTINCT_EVENTS, dates)
    stored_keys_df = lake.read_days(DISTINCT_EVENTS, common_dates).select("event_key")
    incoming_keys_df = (
        _filter_by_dates(incoming_df, common_dates).select("event_key").distinct()
    )
    return stored_keys_df.join(incoming_keys_df, "event_key", "left_semi")


def _deduplicate_by_date(
    events: DataFrame, date_counts: Mapping[date | None, int], rows_per_partition: int
) -> DataFrame:
    """Deduplicate events into evenly sized partitions that each cover few dates.

    Dates get consecutive position ranges sized by their row counts in `date_counts`. An event's
    hash determines its position within its date's range, and positions are split evenly into
    partitions. `repartitionByRange` would parse the batch again to sample the boundaries.
    Deduplication reuses the sort that the writer needs, whereas `distinct` would add two hash tables.
    """
    total_rows = sum(date_counts.values())
    num_partitions = 1 + total_rows // rows_per_partition
    offsets = accumulate(date_counts.values(), initial=0)
    ranges_df = create_literal_df(
        events.sparkSession,
        [
            (day and epoch_day(day), offset, date_counts[day])
            for day, offset in zip(date_counts, offsets)
        ],
        {"day": "int", "first": "bigint", "size": "bigint"},
    )
    position = F.col("first") + F.pmod(F.xxhash64(*EVENT_FIELDS), F.col("size"))
    dedup_window = Window.partitionBy(
        "event_date", "task", "start_time", *EVENT_FIELDS
    ).orderBy("task")
    return (
        events.join(
            F.broadcast(ranges_df), F.unix_date("event_date").eqNullSafe(F.col("day"))
        )
        .select(
            *_STORED_COLUMNS,
            (position * num_partitions / total_rows).cast("int").alias("task")
        )
        .repartitionById(num_partitions, "task")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .select(*_STORED_COLUMNS)
    )


def _filter_by_dates(events: DataFrame, dates: Sequence[date | None]) -> DataFrame:
    """Filter events by date, using epoch days because Java's calendar skips ten days in 1582."""
    event_day = F.unix_date("event_date")
    matches_date = event_day.isin([epoch_day(day) for day in dates if day])
    return events.filter(
        matches_date | event_day.isNull() if None in dates else matches_date
    )
