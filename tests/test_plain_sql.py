"""Compare query results with their reference SQL, where available."""

from importlib.resources import files

import pytest

from spinlake.cli import discover_queries
from spinlake.plain_sql import load_sql
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if (files("spinlake") / package / "sql" / f"{name}.sql").is_file()
]

# Columns that the reference SQL cannot reproduce.
SURROGATE_KEYS = {
    "activity_load": "songplay_id",
    "fact_songplays": "songplay_id",
    "songplays_table": "songplay_id",
    "stream_star_load": "songplay_id",
    "songplays_stable_ids": "songplay_key",
}
EXCLUDED_COLUMNS = {name: [key] for name, key in SURROGATE_KEYS.items()} | {
    "lake_audit": ["error"],
    "songs_compaction": ["files_before", "files_after"],
}


def check(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir).toArrow()
    assert_matches_sql(
        result, data_dir, load_sql(PACKAGES[name], name), EXCLUDED_COLUMNS.get(name, ())
    )
    if name in SURROGATE_KEYS:
        assert len(result[SURROGATE_KEYS[name]].drop_null().unique()) == len(result)
    return result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_tables(spark, medium_tables, name):
    assert len(check(spark, name, medium_tables)) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_shuffle_joins_and_non_utc_time_zone(
    spark, odd_tables, no_broadcasts, settings, name
):
    settings("spark.sql.session.timeZone", "Pacific/Chatham")
    assert len(check(spark, name, odd_tables)) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_tables, name):
    if name in QUERIES_WITH_SQL:
        check(spark, name, empty_tables)
    else:
        expected_count = 168 if name == "hourly_play_forecast" else 0
        assert len(QUERIES[name](spark, empty_tables).collect()) == expected_count
