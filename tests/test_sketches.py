"""Tests that compare approximate query results with exact results."""

import math
from collections import defaultdict

import pytest

from spinlake.sketches import queries
from spinlake.sketches.distributions import heavy_titles
from spinlake.sketches.sampling import sample_listeners
from spinlake.sketches.similar_audiences import (
    LARGE_BUCKET_THRESHOLD,
    _verify,
    similar_audiences,
    split_crowds,
)
from tests.builders import make_events, make_log, play
from tests.comparison import as_tuples, assert_rows, sql_rows
from tests.plans import collect_operator_metrics


@pytest.fixture(params=["large_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that the keys match and nearly all counts (the last column) are within 5%."""
    approx_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert approx_counts.keys() == exact_counts.keys()
    errors = [
        (abs(approx_counts[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(5, 0.15 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_artist_listeners(spark, folder):
    exact_sql = """
        SELECT artist_id, count(*), count(DISTINCT listener)
        FROM pairs WHERE artist_id <> '' GROUP BY ALL"""
    approx_df = queries.approx_artist_listeners(spark, folder)
    assert_close_counts(as_tuples(approx_df), sql_rows(folder, exact_sql))


def test_audience_rollup(spark, folder):
    exact_sql = """
        SELECT grain, date_trunc(nullif(grain, 'all'), start_time)::DATE,
               count(*), count(DISTINCT listener)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM listener_plays)
        GROUP BY ALL"""
    approx_df = queries.approx_audience_rollup(spark, folder)
    assert_close_counts(as_tuples(approx_df), sql_rows(folder, exact_sql))


def test_session_quantiles(spark, folder):
    exact_sql = """
        SELECT if(bool_or(level = 'paid'), 'paid', 'free'),
               date_diff('second', min(start_time), max(start_time))
        FROM log_events WHERE listener IS NOT NULL AND sessionid IS NOT NULL
         AND start_time IS NOT NULL
        GROUP BY listener, sessionid"""
    durations = defaultdict(list)
    for tier, seconds in sql_rows(folder, exact_sql):
        durations[tier].append(seconds)
    rows = as_tuples(queries.approx_session_quantiles(spark, folder))
    assert len(rows) == 5 * len(durations)
    for tier, percentile, session_count, seconds in rows:
        assert session_count == len(durations[tier]) and seconds in durations[tier]
        assert (
            sum(s <= seconds for s in durations[tier])
            >= (percentile - 0.5) / 100 * session_count
        )
        assert (
            sum(s < seconds for s in durations[tier])
            <= (percentile + 0.5) / 100 * session_count
        )


def test_heavy_songs(spark, folder):
    exact_sql = "SELECT song, count(*) FROM plays WHERE song IS NOT NULL GROUP BY ALL"
    counts = dict(sql_rows(folder, exact_sql))
    total = sum(counts.values())
    rows = as_tuples(queries.approx_heavy_songs(spark, folder))
    assert {row[0] for row in rows} >= {
        song for song in counts if counts[song] >= 0.002 * total
    }
    for song, plays, total_plays in rows:
        assert total_plays == total and counts[song] >= 0.001 * total
        assert abs(plays - counts[song]) <= 0.001 * total


def test_heavy_titles_finds_heavy_hitters_with_more_titles_than_counters(spark):
    titles = [f"Rare {n}" for n in range(8600)] + ["Hit"] * 1000 + ["Near miss"] * 400
    events_df = make_events(spark, [play(song=title) for title in titles]).repartition(
        5
    )
    ((song, plays, total),) = as_tuples(heavy_titles(events_df, share=0.1))
    assert (song, total) == ("Hit", 10_000) and abs(plays - 1000) <= 250


def test_heavy_titles_merges_across_empty_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    assert_rows(heavy_titles(make_events(spark, [play()])), [("Echo", 1, 1)])


def test_similar_audiences(spark, folder):
    exact_sql = """
        WITH fans AS (
            SELECT *, count(*) OVER (PARTITION BY artist) AS size
            FROM (SELECT DISTINCT artist, listener FROM plays WHERE listener IS NOT NULL)
            QUALIFY size >= 5)
        SELECT a.artist, b.artist AS other, count(*),
               count(*) / (a.size + b.size - count(*)) AS ratio
        FROM fans a JOIN fans b USING (listener) WHERE a.artist < b.artist
        GROUP BY a.artist, b.artist, a.size, b.size HAVING ratio >= 0.3"""
    expected = set(sql_rows(folder, exact_sql))
    actual = as_tuples(queries.approx_similar_audiences(spark, folder))
    assert actual and len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(0.1 * len(expected))


def test_similar_audiences_finds_smallest_pairs_at_threshold(spark):
    rows = []
    for pair in range(100):
        users = ["plays everything", *(f"{pair}-{n}" for n in range(9))]
        rows += [play(artist=f"{pair} left", userid=user) for user in users[:6]]
        rows += [
            play(artist=f"{pair} right", userid=user) for user in users[:3] + users[6:]
        ]
    actual = as_tuples(similar_audiences(make_events(spark, rows)))
    assert len(actual) >= 90 and {row[2:] for row in actual} == {(3, 0.3)}


def test_similar_audiences_splits_buckets_skewed_by_two_heavy_users(spark, monkeypatch):
    rows = []
    for pair in range(600):
        users = ["robot", "shop", *(f"{pair}-{n}" for n in range(5))]
        rows += [play(artist=f"{pair} left", userid=user) for user in users[:5]]
        rows += [
            play(artist=f"{pair} right", userid=user) for user in users[:3] + users[5:]
        ]
    split_dfs = []

    def split_spy(*args):
        split_dfs.append(split_crowds(*args))
        return split_dfs[-1]

    monkeypatch.setattr(f"{similar_audiences.__module__}.split_crowds", split_spy)
    assert similar_audiences(make_events(spark, rows)).count() >= 0.98 * 600
    assert (
        split_dfs[0]
        .groupBy("bucket", "part")
        .count()
        .filter(f"count > {LARGE_BUCKET_THRESHOLD}")
        .isEmpty()
    )
    assert not split_dfs[0].filter("part <> 0").isEmpty()


def test_audience_is_not_shuffled_per_candidate_pair(spark, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", 1000)
    rows = [
        play(artist=f"{artist}", userid=f"{user}")
        for artist in range(20)
        for user in range(300)
    ]
    shuffle_counts = []

    def verify_spy(*args):
        shuffle_counts.extend(
            collect_operator_metrics(
                _verify(*args), "Exchange", "shuffleRecordsWritten"
            )
        )
        return _verify(*args)

    monkeypatch.setattr(f"{similar_audiences.__module__}._verify", verify_spy)
    pairs_df = similar_audiences(make_events(spark, rows))
    assert_rows(pairs_df.select("shared_listeners", "similarity"), [(300, 1.0)] * 190)
    assert max(shuffle_counts) == len(rows)


def test_samples_are_nested_and_keep_all_rows_per_listener(spark):
    users = [*map(str, range(2000)), "", None]
    log_df = make_log(
        spark,
        [play(userid=user, page=page) for user in users for page in ("Home", None)],
    )
    samples = (sample_listeners(log_df, rate) for rate in (0.1, 0.5))
    counts_10pct, counts_50pct = (
        dict(df.groupBy("userid").count().collect()) for df in samples
    )
    assert abs(len(counts_10pct) - 200) <= 1 + 1.5 * math.sqrt(2000)
    assert counts_10pct.keys() < counts_50pct.keys() and set(counts_50pct.values()) == {
        2
    }
    assert sample_listeners(log_df, 1.0).count() == 4000


def test_listener_sample_includes_all_rows_of_sampled_listeners(spark, medium_tables):
    exact_sql = "SELECT userid, count(*), count(*) FILTER (page = 'NextSong') FROM log_data GROUP BY 1"
    sample = as_tuples(queries.listener_sample(spark, medium_tables))
    sampled_ids = {row[0] for row in sample}
    assert sampled_ids
    assert_rows(
        sample,
        [row for row in sql_rows(medium_tables, exact_sql) if row[0] in sampled_ids],
    )
