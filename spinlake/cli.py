"""Build, maintain and query a listening-analytics lake."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spinlake.functions.times import utc_midnight
from spinlake.plans import refresh, upserts
from spinlake.plans.audit import audit
from spinlake.plans.compaction import compact_songs
from spinlake.plans.comparison import compare_lakes
from spinlake.plans.erasure import closed_accounts, erase_users
from spinlake.plans.incremental import backfill
from spinlake.plans.mart import publish_listening_mart
from spinlake.plans.month_report import daily_listening
from spinlake.quality.attribution import attribute_events
from spinlake.quality.keys import check_lake_keys
from spinlake.session import application_session
from spinlake.sources.datasets import LOG_FILES, SONG_FILES
from spinlake.sources.drift import schema_drift
from spinlake.sources.events import to_events
from spinlake.sources.inputs import PARSED_LOG, parse_inputs, read_log
from spinlake.sources.inventory import file_inventory
from spinlake.sources.json_files import read_records, stream_records, with_file_date
from spinlake.sources.quarantine import QUARANTINE, validate_inputs
from spinlake.star.tables import ARTISTS, SONGS, STAR_TABLES
from spinlake.storage.lake import Lake
from spinlake.storage.scratch import materialize
from spinlake.storage.staging import StaleLoad
from spinlake.streaming import (
    hourly,
    ingest,
    listening_sessions,
    star_load,
    trending,
    upgrades,
)
from spinlake.streaming.runner import await_queries

QUERY_PACKAGES = (
    "sources",
    "functions",
    "star",
    "plans",
    "quality",
    "analytics",
    "streaming",
    "sketches",
    "graph",
    "models",
)

_STREAM_JOBS = {
    "ingest": ingest.start_ingest,
    "dedup": ingest.start_dedup,
    "star": star_load.start_star_load,
    "hourly": hourly.start_hourly_plays,
    "trending": trending.start_trending,
    "sessions": listening_sessions.start_sessions,
    "upgrades": upgrades.start_upgrade_links,
}
_STREAM_VIEWS = {
    "trending": trending.TRENDING,
    "sessions": listening_sessions.SESSIONS,
    "upgrades": upgrades.UPGRADE_LINKS,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"spinlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its report. Return exit code 1 if an input or table is unreadable."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s spinlake: %(message)s")
    logging.getLogger("spinlake").setLevel(logging.INFO)
    if options.run is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0
    try:
        report = options.run(spark or application_session(), options)
        if report is None:
            return 0
        report.show(options.rows, truncate=False)
    except (FileNotFoundError, AnalysisException, StaleLoad) as error:
        print(f"spinlake: {error}", file=sys.stderr)
        return 1
    return int(
        "readable" in report.columns and not report.filter("NOT readable").isEmpty()
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the five star schema tables from the JSON inputs and report row counts."""
    lake = _lake(spark, options)
    return refresh.full_refresh(options.input, lake, options.recursive, options.run_id)


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild only songs and artists."""
    lake = _lake(spark, options)
    refresh.load_catalog(options.input, lake, options.recursive, options.run_id)
    return audit(lake, (SONGS, ARTISTS))


def _load_activity(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild only users, time and songplays, using the existing songs table."""
    lake = _lake(spark, options)
    refresh.load_activity(options.input, lake, options.recursive, options.run_id)
    return audit(lake)


def _append(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append a named batch of JSON logs to songplays, users and time, exactly once."""
    lake = _lake(spark, options)
    events = _read_log_events(spark, options)
    star_load.load_batch(lake, options.delivery, events, refresh.stored_song_keys(lake))
    return audit(lake)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill songplays for previously unmatched plays whose titles are in a catalog update."""
    lake = _lake(spark, options)
    updates = read_records(spark, options.updates, SONG_FILES, options.recursive)
    added = backfill(
        lake, _read_log_events(spark, options), materialize(lake.read(SONGS)), updates
    )
    return added.selectExpr("count(*) AS added_songplays")


def _merge_users(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert listeners from the JSON logs into the current users table."""
    lake = Lake(spark, options.lake)
    upserts.merge_users(lake, _read_log_events(spark, options))
    return upserts.current_users(lake).groupBy("level").count()


def _merge_catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert JSON song records into the current songs table."""
    lake = Lake(spark, options.lake)
    records = read_records(spark, options.input, SONG_FILES, options.recursive)
    if options.delivered:
        records = records.withColumn("delivered_at", utc_midnight(options.delivered))
    upserts.merge_catalog(lake, records)
    return upserts.current_songs(lake).groupBy("change").count()


def _month(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report daily listening activity for one month from the stored tables."""
    return daily_listening(
        Lake(spark, options.lake), options.year, options.month
    ).orderBy("day")


def _mart(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish a data mart of plays and listeners by month and song from the stored tables."""
    mart = publish_listening_mart(Lake(spark, options.lake), options.output)
    return mart.orderBy(mart.songplays.desc())


def _drift(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the fields and value types in the JSON inputs alongside the declared schema."""
    return schema_drift(spark, options.input, options.recursive).orderBy(
        "dataset", "field", "kind"
    )


def _inventory(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the JSON files that a load using the default directory layout would miss."""
    return file_inventory(spark, options.input).filter(
        "NOT in_default_layout OR records IS NULL"
    )


def _attribute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the parsed log with user ids inferred from its sessions."""
    attributed_log = attribute_events(read_log(spark, options.tables))
    attributed_log.select(*PARSED_LOG.columns).write.parquet(options.output)


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows of the stored tables."""
    return audit(Lake(spark, options.lake))


def _check_keys(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check referential integrity between the stored songplays and their dimensions."""
    return check_lake_keys(Lake(spark, options.lake))


def _diff(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows that are unchanged, removed and added in a newer lake."""
    return compare_lakes(Lake(spark, options.lake), Lake(spark, options.newer))


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store valid JSON records and quarantine invalid lines."""
    lake = Lake(spark, options.lake)
    validate_inputs(lake, options.input, options.recursive)
    return lake.read(QUARANTINE).groupBy("dataset", "reason").count()


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the songs table into a few large files by year."""
    return compact_songs(Lake(spark, options.lake))


def _erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Delete accounts marked as closed in the JSON logs from users and songplays."""
    return erase_users(
        _lake(spark, options), closed_accounts(_read_log_events(spark, options))
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the JSON log files as they arrive."""
    lake = _lake(spark, options)
    job = _STREAM_JOBS[options.job]
    if options.job == "star":
        job = partial(job, songs=refresh.stored_song_keys(lake))
    records = stream_records(spark, options.input, LOG_FILES, options.files_per_batch)
    await_queries(job(to_events(with_file_date(records)), lake, options.interval))


def _compact_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Drop the superseded results of a stopped streaming job and compact its small files."""
    lake = Lake(spark, options.lake)
    view = _STREAM_VIEWS[options.view]
    if not lake.has(view.summaries):
        raise FileNotFoundError(f"{options.view} has stored nothing in {lake.root}")
    view.compact(lake)
    return audit(lake, (view.summaries, view.results))


def _parse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse the JSON files into the input tables that the queries read."""
    parse_inputs(spark, options.input, options.tables, options.recursive)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a directory of input tables."""
    result = discover_queries()[options.name](spark, options.tables)
    return result.write.parquet(options.output) if options.output else result


def _lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.lake, dict(options.layout))


def _read_log_events(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return to_events(read_records(spark, options.input, LOG_FILES, options.recursive))


def _layout(text: str) -> tuple[str, tuple[str, ...]]:
    name, _, column_spec = text.partition("=")
    columns = tuple(filter(None, column_spec.split(",")))
    if not any(
        table.name == name and set(columns) <= set(table.columns)
        for table in STAR_TABLES
    ):
        raise argparse.ArgumentTypeError(
            f"{text!r} does not name a table and columns of it"
        )
    return name, columns


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "input": {"help": "root that holds song_data/ and log_data/"},
        "lake": {"help": "root of the lake"},
        "newer": {"help": "root of the lake to compare it with"},
        "tables": {"help": "folder of input tables"},
        "delivery": {
            "help": "name of the delivery; a name that is loaded already adds nothing"
        },
        "updates": {"help": "root that holds the later catalogue's song_data/"},
        "output": {"help": "Parquet folder to write"},
        "year": {"type": int},
        "month": {"type": int, "choices": range(1, 13), "metavar": "month"},
        "job": {"choices": _STREAM_JOBS},
        "view": {"choices": _STREAM_VIEWS},
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "see the list command",
        },
        "--recursive": {"action": "store_true", "help": "read JSON files at any depth"},
        "--run-id": {"help": "skip the tables that a run with this id has finished"},
        "--layout": {
            "action": "append",
            "default": [],
            "type": _layout,
            "metavar": "TABLE=COLUMN,...",
            "help": "other folder columns for a table, or none",
        },
        "--delivered": {
            "type": date.fromisoformat,
            "metavar": "YYYY-MM-DD",
            "help": "date of a later delivery; without it the files are the first catalogue",
        },
        "--interval": {
            "help": "keep running, with a batch every interval, such as '1 minute'"
        },
        "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
    }
    load_args = ("input", "lake", "--recursive", "--layout")
    commands = {
        "refresh": (_refresh, *load_args, "--run-id"),
        "load-catalog": (_load_catalog, *load_args, "--run-id"),
        "load-activity": (_load_activity, *load_args, "--run-id"),
        "append": (_append, *load_args, "delivery"),
        "backfill": (_backfill, *load_args, "updates"),
        "merge-users": (_merge_users, "input", "lake", "--recursive"),
        "merge-catalog": (
            _merge_catalog,
            "input",
            "lake",
            "--recursive",
            "--delivered",
        ),
        "erase": (_erase, *load_args),
        "audit": (_audit, "lake"),
        "check-keys": (_check_keys, "lake"),
        "diff": (_diff, "lake", "newer"),
        "month": (_month, "lake", "year", "month"),
        "mart": (_mart, "lake", "output"),
        "drift": (_drift, "input", "--recursive"),
        "inventory": (_inventory, "input"),
        "attribute": (_attribute, "tables", "output"),
        "compact": (_compact, "lake"),
        "validate": (_validate, "input", "lake", "--recursive"),
        "stream": (
            _stream,
            "job",
            "input",
            "lake",
            "--layout",
            "--interval",
            "--files-per-batch",
        ),
        "compact-stream": (_compact_stream, "view", "lake"),
        "parse": (_parse, "input", "tables", "--recursive"),
        "query": (_query, "name", "tables", "--output"),
    }

    parser = argparse.ArgumentParser(prog="spinlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in commands.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for arg_name in arg_names:
            command.add_argument(arg_name, **arg_specs[arg_name])
        command.add_argument(
            "--rows", type=int, default=100, help="rows of the report to show"
        )
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser
