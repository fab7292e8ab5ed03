"""Incremental loads and backfills for the songplays table."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.operators.joins import skew_join
from spinlake.operators.ranking import to_contiguous_ids, with_partition_row_numbers
from spinlake.operators.sequences import repeat_rows
from spinlake.operators.sizes import MANY_USES
from spinlake.star import dimensions
from spinlake.star.facts import FACT_COLUMNS, match_plays
from spinlake.star.tables import SONGPLAYS
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import materialize, staged
from spinlake.storage.staging import Staging

# Songplays with the date of each row's source log file.
DELIVERED_SONGPLAYS = Table(SONGPLAYS.name, {**SONGPLAYS.columns, "file_date": "date"})


def split_by_month(events: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a (name, events) batch for each month of `file_date`, oldest first."""
    months = events.select(F.trunc("file_date", "month")).distinct().collect()
    for (month,) in sorted(months):
        in_month = F.col("file_date").between(month, F.last_day(F.lit(month)))
        yield f"{month:%Y-%m}", events.filter(in_month)


def load_delivery(lake: Lake, name: str, events: DataFrame, songs: DataFrame) -> None:
    """Append a batch of plays to songplays, unless a batch with this name was already loaded."""
    if not Staging(lake, DELIVERED_SONGPLAYS).is_done(name):
        facts = match_plays(events, songs, "file_date", loads=MANY_USES)
        append_facts(lake, name, facts, DELIVERED_SONGPLAYS)


def append_facts(
    lake: Lake, load: str, facts: DataFrame, table: Table = SONGPLAYS
) -> None:
    """Assign the next sequential IDs to `facts` and append them exactly once per `load` name."""
    staging = Staging(lake, table)
    if staging.is_done(load):
        return
    last_id = last_songplay_id(lake)
    with staged(with_partition_row_numbers(facts)) as staged_facts:
        numbered, row_count = to_contiguous_ids(staged_facts, "number")
        staging.stage(numbered.withColumn("songplay_id", F.col("number") + last_id))
        _record_last_id(lake, last_id + row_count)
    staging.commit(load)


def last_songplay_id(lake: Lake) -> int:
    """Return the highest ID assigned so far. Only the first load after a refresh needs a scan."""
    marker_names = lake.files.names(_last_id_folder(lake))
    if marker_names:
        return max(map(int, marker_names))
    return _max_songplay_id(lake.read(SONGPLAYS)) if lake.has(SONGPLAYS) else 0


def backfill(
    lake: Lake, events: DataFrame, songs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Backfill plays for titles introduced by the catalogue updates and return the added rows.

    `events` and `songs` must be the inputs the stored songplays were built from. The job reconciles
    expected and existing facts for the new songs, so it is idempotent, and a run with further
    updates adds only the rows that are still missing.
    """
    Staging(lake, SONGPLAYS).recover()
    new_songs = materialize(
        skew_join(
            dimensions.songs(updates), dimensions.titles(songs), ["title"], "left_anti"
        )
    )
    # A retitled song keeps its ID, so the comparison must include the facts for its old title.
    expected = match_plays(
        events, new_songs.unionByName(_filter_by_song_ids(songs, new_songs))
    )
    existing = _filter_by_song_ids(
        lake.read(SONGPLAYS).select(*FACT_COLUMNS), new_songs
    )
    missing_counts = materialize(
        expected.withColumn("lacking", F.lit(1))
        .unionByName(existing.withColumn("lacking", F.lit(-1)))
        .groupBy(*FACT_COLUMNS)
        .agg(F.sum("lacking").alias("lacking"))
    )
    last_id = last_songplay_id(lake)
    append_facts(
        lake,
        f"backfill-{uuid.uuid4().hex}",
        repeat_rows(missing_counts, "lacking", "copy"),
    )
    return lake.read(SONGPLAYS).filter(F.col("songplay_id") > last_id)


def _filter_by_song_ids(rows: DataFrame, songs: DataFrame) -> DataFrame:
    """Keep rows whose `song_id` is in `songs` (null-safe). Hash collisions may keep extra rows."""
    id_hash = F.xxhash64("song_id").alias("id_hash")
    song_hashes = songs.select(id_hash).distinct()
    return skew_join(
        rows.select("*", id_hash), song_hashes, ["id_hash"], "left_semi"
    ).drop("id_hash")


def _max_songplay_id(songplays: DataFrame) -> int:
    return songplays.agg(F.max("songplay_id")).first()[0] or 0


def _last_id_folder(lake: Lake) -> str:
    """Return the ID marker directory, kept inside the table so that an overwrite clears it."""
    return f"{lake.path(SONGPLAYS)}/_last_id"


def _record_last_id(lake: Lake, last_id: int) -> None:
    marker_dir = _last_id_folder(lake)
    marker_names = lake.files.names(marker_dir)
    if not marker_names:
        lake.files.touch(f"{marker_dir}/{last_id}")
    elif str(last_id) not in marker_names:
        lake.files.move(f"{marker_dir}/{marker_names[0]}", f"{marker_dir}/{last_id}")
