"""Full refresh of the star schema from the catalogue and the activity log.

Each table is fully overwritten, so an interrupted refresh can be repaired by running it again.
A retry with the same `run_id` also skips the tables that were already completed.
"""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from spinlake.plans.audit import audit
from spinlake.session import run_concurrently
from spinlake.sources.datasets import DATASETS, LOG_FILES, SONG_FILES
from spinlake.sources.events import to_events
from spinlake.sources.json_files import read_records, require_files
from spinlake.star import dimensions, facts
from spinlake.star.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import materialize, staged
from spinlake.storage.staging import Staging

Builder = Callable[[DataFrame], DataFrame]


def full_refresh(
    input_root: str, lake: Lake, recursive: bool = False, run_id: str | None = None
) -> DataFrame:
    """Rebuild all five tables from the JSON files under `input_root` and audit them.

    If either input has no files, the lake is not modified.
    """
    for dataset in DATASETS:
        require_files(lake.spark, input_root, dataset, recursive)
    load_catalog(input_root, lake, recursive, run_id)
    load_activity(input_root, lake, recursive, run_id)
    return audit(lake)


def load_catalog(
    input_root: str, lake: Lake, recursive: bool = False, run_id: str | None = None
) -> None:
    """Load `songs` and `artists` from the catalogue's JSON files."""
    catalog = read_records(lake.spark, input_root, SONG_FILES, recursive).hint(
        "rebalance"
    )
    _rebuild_tables(lake, catalog, _catalog_builders(), run_id, parse_once=True)


def load_activity(
    input_root: str, lake: Lake, recursive: bool = False, run_id: str | None = None
) -> None:
    """Load `users`, `time` and `songplays` from the JSON logs and the stored songs table."""
    events = to_events(read_records(lake.spark, input_root, LOG_FILES, recursive))
    _rebuild_tables(
        lake,
        facts.star_plays(events),
        _activity_builders(lake),
        run_id,
        parse_once=True,
    )


def refresh_from_tables(
    catalog: DataFrame, events: DataFrame, lake: Lake, run_id: str | None = None
) -> DataFrame:
    """Rebuild all five tables from already parsed records and audit them."""
    _rebuild_tables(lake, catalog, _catalog_builders(), run_id, parse_once=False)
    _rebuild_tables(lake, events, _activity_builders(lake), run_id, parse_once=False)
    return audit(lake)


def stored_song_keys(lake: Lake) -> DataFrame:
    """Materialize the song lookup for matching plays, so the many small files are read once."""
    if not lake.is_finished(SONGS):
        raise FileNotFoundError(
            f"{lake.path(SONGS)} is missing or unfinished; load the catalogue"
        )
    return materialize(facts.song_keys(lake.read(SONGS)).hint("rebalance"))


def _catalog_builders() -> dict[Table, Builder]:
    return {SONGS: dimensions.songs, ARTISTS: dimensions.artists}


def _activity_builders(lake: Lake) -> dict[Table, Builder]:
    build_songplays = partial(facts.songplays, songs=stored_song_keys(lake))
    return {USERS: dimensions.users, TIME: dimensions.time, SONGPLAYS: build_songplays}


def _rebuild_tables(
    lake: Lake,
    source: DataFrame,
    builders: Mapping[Table, Builder],
    run_id: str | None,
    parse_once: bool,
) -> None:
    """Rebuild several tables concurrently from one source.

    With `parse_once`, the parsed JSON is staged as Parquet and each build scans only its columns.
    """

    def get_marker_path(table: Table) -> str:
        return f"{lake.path(table)}/_RUN_{quote(run_id, safe='')}"

    def rebuild_table(table: Table, records: DataFrame) -> None:
        Staging(lake, table).recover()
        lake.replace(table, builders[table](records))
        if run_id:
            lake.files.touch(get_marker_path(table))

    pending_tables = [
        table
        for table in builders
        if not (run_id and lake.files.exists(get_marker_path(table)))
    ]
    with (
        staged(source) if parse_once and pending_tables else nullcontext(source)
    ) as records:
        run_concurrently(
            lake.spark,
            *(partial(rebuild_table, table, records) for table in pending_tables),
        )
