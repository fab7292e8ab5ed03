"""Incrementally load the songplays, users and time tables from the event stream."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinlake.functions.values import fingerprint
from spinlake.operators.joins import find_new_rows
from spinlake.operators.sizes import MANY_USES
from spinlake.plans.incremental import append_facts
from spinlake.session import run_concurrently
from spinlake.star import dimensions
from spinlake.star.facts import STAR_COLUMNS, match_plays, song_keys, star_plays
from spinlake.star.tables import TIME, USERS
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import materialize, staged
from spinlake.storage.staging import Staging, append_once
from spinlake.streaming.runner import start_foreach_batch

# Index of stored user fingerprints. It avoids listing every `last_name` partition in each batch,
# and distinguishes empty from null last names, which partition paths cannot. It is stored inside
# the users table directory so that replacing the table also drops the index.
_USER_KEYS = Table(f"{USERS.name}/_index/keys", {"user_key": "string"})


def start_star_load(
    events: DataFrame, lake: Lake, interval: str | None = None, *, songs: DataFrame
) -> list[StreamingQuery]:
    """Stream plays into the star schema, matching them against a startup snapshot of `songs`."""
    process_batch = partial(load_batch, songs=materialize(song_keys(songs)))
    return start_foreach_batch(
        star_plays(events), lake, "star_load", process_batch, interval
    )


def load_batch(lake: Lake, load: str, events: DataFrame, songs: DataFrame) -> None:
    """Append a micro-batch's facts and any new `users` and `time` dimension rows.

    An Observation collects the batch's months during staging, which avoids an extra scan.
    """
    observation = Observation()
    dated_df = dimensions.with_calendar(star_plays(events))
    observed_df = dated_df.observe(
        observation, F.collect_set(_month_number()).alias("months")
    )
    with staged(observed_df.select(*STAR_COLUMNS)) as plays_df:
        run_concurrently(
            lake.spark,
            partial(
                append_facts, lake, load, match_plays(plays_df, songs, loads=MANY_USES)
            ),
            partial(_append_new_users, lake, load, plays_df),
            partial(_append_new_times, lake, load, plays_df, observation.get["months"]),
        )


def _append_new_times(
    lake: Lake, load: str, events: DataFrame, months: list[int]
) -> None:
    """Append new timestamps to the time dimension, reading only the partitions for `months`."""
    if Staging(lake, TIME).is_done(load):
        return
    stored_df = lake.read_or_empty(TIME).filter(_month_number().isin(months))
    # Drop the calendar columns so that both joins share the same input, which is computed once.
    new_df = find_new_rows(
        dimensions.time(events).select("start_time"), stored_df, "start_time"
    )
    append_once(lake, TIME, load, dimensions.with_calendar(new_df))


def _month_number() -> Column:
    return F.zeroifnull(F.col("year") * 12 + F.col("month"))


def _append_new_users(lake: Lake, load: str, events: DataFrame) -> None:
    """Append new users, then index their keys. Adding only missing keys makes retries safe."""
    is_loaded = Staging(lake, USERS).is_done(load)
    if not lake.is_finished(_USER_KEYS) and is_loaded:
        return
    if lake.is_finished(USERS) and not lake.is_finished(_USER_KEYS):
        stored_df = lake.read(USERS)
        empty_last_name_df = stored_df.filter(F.col("last_name").isNull()).fillna(
            "", ["last_name"]
        )
        lake.replace(_USER_KEYS, _with_user_key(stored_df.union(empty_last_name_df)))
    Staging(lake, _USER_KEYS).recover()
    incoming_df = _with_user_key(dimensions.users(events))
    with staged(
        find_new_rows(incoming_df, lake.read_or_empty(_USER_KEYS), "user_key")
    ) as new_df:
        append_once(lake, USERS, load, new_df)
        append_once(lake, _USER_KEYS, uuid.uuid4().hex, new_df)


def _with_user_key(users_df: DataFrame) -> DataFrame:
    return users_df.withColumn("user_key", fingerprint(*USERS.columns))
