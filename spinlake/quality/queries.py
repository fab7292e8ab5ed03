"""Entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.quality import clocks, delivery, matching, recovery
from spinlake.quality.attribution import attribute_events
from spinlake.quality.keys import check_input_keys
from spinlake.quality.profile import column_profile
from spinlake.sources.events import to_events
from spinlake.sources.inputs import PARSED_LOG, read_catalog, read_events, read_log
from spinlake.storage.lake import Lake, Table


def unmatched_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report played tracks that are missing from the catalog."""
    return matching.unmatched_plays(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def title_fanout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate titles that cause join fan-out in songplays."""
    return matching.title_fanout(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def daily_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile event, play and songplay counts for each daily log."""
    return matching.daily_reconciliation(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def star_key_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report null, duplicate, unused and orphaned keys for each dimension."""
    return check_input_keys(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def input_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile missing values, cardinality, skew and maximum length for every input column."""
    log_profile = column_profile(read_log(spark, input_dir), "log_data")
    return log_profile.unionByName(
        column_profile(read_catalog(spark, input_dir), "song_data")
    )


def late_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events by arrival delay in days."""
    return delivery.late_arrivals(read_events(spark, input_dir))


def clock_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which platforms send invalid timestamps or use the wrong unit."""
    return clocks.clock_faults(read_events(spark, input_dir))


def session_item_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report ranges of missing events in each session."""
    return delivery.session_item_gaps(read_events(spark, input_dir))


def daily_volume_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag days with a sharp drop or spike in play volume."""
    return delivery.daily_volume_anomalies(read_events(spark, input_dir))


def normalized_title_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find songs for unmatched titles, ignoring case, spacing and Unicode form."""
    return recovery.normalized_matches(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def fuzzy_title_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most likely song for each misspelled title."""
    return recovery.fuzzy_matches(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def anonymous_event_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the log with user ids inferred from sessions, and return the events that had no id."""
    attributed_table = Table(
        PARSED_LOG.name, {**PARSED_LOG.columns, "candidates": "bigint"}
    )
    attributed_log = Lake.scratch(spark).store(
        attributed_table, attribute_events(read_log(spark, input_dir))
    )
    return to_events(attributed_log.filter(F.col("candidates").isNotNull())).select(
        "file_date",
        "session_id",
        "item_in_session",
        F.col("start_time").alias("event_time"),
        "page",
        "song",
        "candidates",
        F.when(F.col("candidates") == 1, F.col("user_id")).alias("user_id"),
    )
