"""Repair event timestamps sent in the wrong unit, and flag invalid ones.

The star schema parses every `ts` as milliseconds, so a value in seconds lands in 1970 and one in
microseconds is lost. The intended unit is inferred from the date of the event's log file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.text import platform
from spinlake.functions.times import SECONDS_PER_DAY
from spinlake.functions.values import null_if_empty
from spinlake.sources.events import is_play

MAX_DAYS_LATE = 90

_TICKS_PER_SECOND = {"milliseconds": 1e3, "seconds": 1.0, "microseconds": 1e6}


def repair_clocks(events: DataFrame, max_days_late: int = MAX_DAYS_LATE) -> DataFrame:
    """Reparse `start_time` in the unit that makes it plausible, returning events any job can use.

    A timestamp is plausible from `max_days_late` days before its file date to the end of the day
    after that date. The added `clock` column holds the unit. If no unit fits, `start_time` is null
    and `clock` is 'missing', 'unreadable' or 'implausible'.
    """
    ticks = F.col("ts").try_cast("double")
    log_day = F.unix_date("file_date").cast("bigint")
    lower_bound = (log_day - max_days_late) * SECONDS_PER_DAY
    upper_bound = (log_day + 2) * SECONDS_PER_DAY
    seconds_by_unit = {
        unit: F.when(
            (ticks / rate >= lower_bound) & (ticks / rate < upper_bound), ticks / rate
        )
        for unit, rate in _TICKS_PER_SECOND.items()
    }
    clock = F.when(null_if_empty("ts").isNull(), "missing").when(
        ticks.isNull(), "unreadable"
    )
    for unit, seconds in seconds_by_unit.items():
        clock = clock.when(seconds.isNotNull(), unit)
    start_time = F.timestamp_seconds(
        F.coalesce(*seconds_by_unit.values()).cast("bigint")
    )
    return events.withColumns(
        {"start_time": start_time, "clock": clock.otherwise("implausible")}
    )


def clock_faults(events: DataFrame) -> DataFrame:
    """Summarize events by device platform and detected timestamp unit or error."""
    return (
        repair_clocks(events)
        .groupBy("user_agent", "clock")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_play()).alias("plays"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
        )
        .groupBy(platform("user_agent").alias("platform"), "clock")
        .agg(
            F.sum("events").alias("events"),
            F.sum("plays").alias("plays"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )
