"""Events: activity log records with standardized column names and a `start_time`.

Every job that processes the log takes events, whether the source is JSON files or a table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.times import event_time
from spinlake.functions.values import null_if_empty, fingerprint, is_non_empty
from spinlake.sources.datasets import LOG_FIELDS

# Values of `page` that jobs use to identify event types.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
CLOSE_ACCOUNT_PAGE = "Close Account"

# Session IDs are not unique across users.
SESSION_KEY = ("user_id", "session_id")

_COLUMN_RENAMES = {
    "firstname": "first_name",
    "iteminsession": "item_in_session",
    "lastname": "last_name",
    "sessionid": "session_id",
    "useragent": "user_agent",
    "userid": "user_id",
}


def to_event_column_name(field: str) -> str:
    """Map a log field to its event column name using a case-insensitive lookup."""
    return _COLUMN_RENAMES.get(field.lower(), field)


# Event column names and data types for the log fields.
EVENT_FIELDS = {
    to_event_column_name(field): dtype for field, dtype in LOG_FIELDS.items()
} | {"session_id": "bigint"}


def to_events(log_df: DataFrame) -> DataFrame:
    """Rename the log columns and add `start_time`, which is null where `ts` is invalid."""
    # Skip no-op renames, which would prevent shuffle reuse across the branches of a union.
    renames = {
        field: to_event_column_name(field)
        for field in log_df.columns
        if to_event_column_name(field) != field
    }
    return log_df.withColumnsRenamed(renames).withColumn("start_time", event_time("ts"))


def is_play() -> Column:
    """Return a predicate that matches song play events."""
    return F.col("page") == PLAY_PAGE


def listener() -> Column:
    """Return the user ID as `listener`, which is null for logged-out events."""
    return null_if_empty("user_id").alias("listener")


def event_key() -> Column:
    """Hash all log fields into an `event_key` that identifies duplicates, such as redeliveries."""
    fields = (F.col(name).cast(dtype) for name, dtype in EVENT_FIELDS.items())
    return fingerprint(*fields).alias("event_key")


def plays(events: DataFrame) -> DataFrame:
    """Filter to song play events, without deduplicating."""
    return events.filter(is_play())


def filter_timestamped(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null `start_time`."""
    return events.filter(F.col("start_time").isNotNull())


def filter_logged_in(events: DataFrame) -> DataFrame:
    """Filter to events from logged-in users."""
    return events.filter(is_non_empty("user_id"))


def filter_session_events(events: DataFrame) -> DataFrame:
    """Filter to logged-in events with a session ID."""
    return filter_logged_in(events).filter(F.col("session_id").isNotNull())


def listener_plays(events: DataFrame) -> DataFrame:
    """Filter to plays with both a user ID and a timestamp."""
    return filter_timestamped(filter_logged_in(plays(events)))
