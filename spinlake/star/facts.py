"""The songplays fact table.

Plays are inner-joined to songs on exact title, so duplicate titles cause fan-out and unmatched
plays are dropped. Use `strict_match` for exactly one row per play.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.times import utc_hour, utc_weekday
from spinlake.functions.values import fingerprint
from spinlake.operators.joins import skew_join
from spinlake.operators.sequences import number_copies
from spinlake.sources.events import plays
from spinlake.star import dimensions
from spinlake.star.artists import artist_names
from spinlake.star.tables import SONGPLAYS, USERS
from spinlake.storage.lake import Table

PLAY_COLUMNS = (
    "start_time",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
)
STAR_COLUMNS = tuple(dict.fromkeys(["page", "song", *USERS.columns, *PLAY_COLUMNS]))
FACT_COLUMNS = tuple(name for name in SONGPLAYS.columns if name != "songplay_id")

WIDE_SONGPLAYS = Table(
    "songplays_wide",
    {
        "start_time": "timestamp",
        "hour": "int",
        "weekday": "int",
        "user_id": "string",
        "gender": "string",
        "level": "string",
        "session_id": "bigint",
        "song_id": "string",
        "title": "string",
        "release_year": "int",
        "duration": "float",
        "artist_id": "string",
        "artist_name": "string",
    },
)


def star_plays(events: DataFrame) -> DataFrame:
    """Return plays with only the columns needed to build songplays, users and time."""
    return plays(events).select(*STAR_COLUMNS)


def titled_plays(events: DataFrame) -> DataFrame:
    """Return plays with a non-null `song`, renamed to `title` for joining to the catalog."""
    return (
        plays(events)
        .filter(F.col("song").isNotNull())
        .withColumnRenamed("song", "title")
    )


def song_keys(songs: DataFrame) -> DataFrame:
    """Select the join key (`title`) and the song and artist IDs needed by the fact table."""
    return songs.select("title", "song_id", "artist_id")


def match_plays(
    events: DataFrame, songs: DataFrame, *extra_cols: str, loads: int = 1
) -> DataFrame:
    """Join plays to songs on title, returning one fact row per match without a `songplay_id`.

    `extra_cols` lists additional event columns to keep. `loads` is the number of event batches
    expected to be joined to the same songs.
    """
    plays_df = titled_plays(events).select("title", *PLAY_COLUMNS, *extra_cols)
    matched_plays = skew_join(plays_df, song_keys(songs), ["title"], uses=loads)
    return matched_plays.select(*FACT_COLUMNS, *extra_cols)


def with_ids(facts: DataFrame) -> DataFrame:
    """Add a unique, positive `songplay_id` without a shuffle.

    The IDs have gaps and differ between runs; use `with_stable_keys` for deterministic keys.
    """
    songplay_id = F.monotonically_increasing_id() + 1
    return facts.select(songplay_id.alias("songplay_id"), "*")


def songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the songplays fact table."""
    return with_ids(match_plays(events, songs))


def with_stable_keys(facts: DataFrame) -> DataFrame:
    """Add a deterministic `songplay_key` by hashing a fact and its `occurrence` among duplicates."""
    fact_cols = (F.col(name).cast(SONGPLAYS.columns[name]) for name in FACT_COLUMNS)
    key = fingerprint(*fact_cols, "occurrence")
    numbered_facts = number_copies(facts.select(*FACT_COLUMNS), "occurrence")
    return numbered_facts.select(key.alias("songplay_key"), "*")


def wide_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build denormalized songplays at the same grain: one row per play and matching song.

    User and calendar attributes come from the play itself and each artist has a single name,
    because joining the dimensions would fan out facts on duplicate IDs.
    """
    songs = skew_join(
        dimensions.songs(catalog), artist_names(catalog), ["artist_id"], "left"
    )
    plays_df = titled_plays(events).select(
        "title", "start_time", "user_id", "gender", "level", "session_id"
    )
    return (
        skew_join(plays_df, songs.withColumnRenamed("year", "release_year"), ["title"])
        .withColumns(
            {"hour": utc_hour("start_time"), "weekday": utc_weekday("start_time")}
        )
        .select(*WIDE_SONGPLAYS.columns)
    )
