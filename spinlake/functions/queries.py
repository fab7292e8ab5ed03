"""Queries that apply each time function to the plays in an input directory, alongside raw `ts`."""

from pyspark.sql import Column, DataFrame, SparkSession

from spinlake.functions.times import (
    calendar_fields,
    epoch_seconds,
    format_time,
    parse_time,
)
from spinlake.sources.events import plays
from spinlake.sources.inputs import read_events


def play_epoch_seconds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's timestamp in fractional epoch seconds."""
    return _select_per_play(
        spark, input_dir, epoch_seconds("ts").alias("epoch_seconds")
    )


def play_time_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's timestamp formatted as a UTC string."""
    return _select_per_play(
        spark, input_dir, format_time("start_time").alias("time_text")
    )


def play_time_parsed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's timestamp after a round trip through its UTC string."""
    return _select_per_play(
        spark, input_dir, parse_time(format_time("start_time")).alias("start_time")
    )


def play_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's hour of the day."""
    return _select_calendar_field(spark, input_dir, "hour")


def play_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's day of the month."""
    return _select_calendar_field(spark, input_dir, "day")


def play_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's ISO week."""
    return _select_calendar_field(spark, input_dir, "week")


def play_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's month."""
    return _select_calendar_field(spark, input_dir, "month")


def play_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's calendar year."""
    return _select_calendar_field(spark, input_dir, "year")


def play_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each play's weekday (1 = Sunday, 7 = Saturday)."""
    return _select_calendar_field(spark, input_dir, "weekday")


def _select_calendar_field(
    spark: SparkSession, input_dir: str, field: str
) -> DataFrame:
    return _select_per_play(
        spark, input_dir, calendar_fields("start_time")[field].alias(field)
    )


def _select_per_play(spark: SparkSession, input_dir: str, expr: Column) -> DataFrame:
    return plays(read_events(spark, input_dir)).select("ts", expr)
