"""Evaluate models against held-out plays and known patterns in synthetic data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlake.functions.times import utc_midnight
from spinlake.models import queries, recommendations
from spinlake.models.churn import predict_churn
from spinlake.models.forecast import forecast_hourly_plays
from spinlake.models.recommendations import top_unheard_songs, recommend_songs
from spinlake.models.segments import FEATURE_COLUMNS, segment_listeners
from spinlake.sources.inputs import read_events
from tests.builders import make_events, make_df, play
from tests.comparison import as_tuples, assert_rows, sql_rows

HOUR, DAY = 3600, 86400


def before(events, cutoff):
    return events.filter(F.col("start_time") < utc_midnight(cutoff))


def create_vectors_df(spark, vectors):
    return make_df(
        spark, list(enumerate(vectors.tolist())), id="bigint", vector="array<float>"
    )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, medium_tables):
    train = defaultdict(set)
    holdout = defaultdict(set)
    plays_sql = """
        SELECT listener, song, start_time < '2021-01-25' FROM listener_plays WHERE song NOTNULL"""
    for user, title, is_training in sql_rows(medium_tables, plays_sql):
        (train if is_training else holdout)[user].add(title)
    listener_counts = Counter(title for titles in train.values() for title in titles)
    popular = sorted(
        listener_counts, key=lambda title: (-listener_counts[title], title)
    )

    recs_by_user = defaultdict(list)
    for user, *entry in sorted(
        as_tuples(queries.song_recommendations(spark, medium_tables))
    ):
        recs_by_user[user].append(entry)
    assert recs_by_user.keys() == train.keys()
    hits = baseline_hits = 0
    for user, entries in recs_by_user.items():
        ranks, titles, scores = zip(*entries)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(titles) & listener_counts.keys() - train[user]) == 10
        hits += not holdout[user].isdisjoint(titles)
        baseline_hits += not holdout[user].isdisjoint(
            [t for t in popular if t not in train[user]][:10]
        )
    assert hits > 1.2 * baseline_hits


def test_recommends_all_unheard_songs_when_few_remain(spark):
    rows = [play(n, userid="all", song=f"T{n}", sessionid=None) for n in range(40)]
    rows += [play(n, userid="most", song=f"T{n}", sessionid=None) for n in range(38)]
    rows += [
        play(DAY, song="Too late"),
        play(song=None),
        play(userid="", song="Anonymous"),
    ]
    recs = recommend_songs(make_events(spark, rows), date(2021, 1, 2))
    assert_rows(recs.drop("score"), [("most", 1, "T38"), ("most", 2, "T39")])


def test_recommendations_are_independent_of_future_plays_and_block_size(
    spark, small_tables, monkeypatch
):
    events = read_events(spark, small_tables)
    cutoff = date(2021, 1, 25)
    expected = as_tuples(recommend_songs(events, cutoff))
    monkeypatch.setattr(recommendations, "FIRST_BLOCK", 25)
    assert expected
    assert_rows(recommend_songs(before(events, cutoff), cutoff), expected)


def test_norm_ordered_top_k_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "FIRST_BLOCK", 8)
    rng = np.random.default_rng(2)
    users = rng.normal(size=(30, 4)).astype("float32")
    songs = (rng.normal(size=(400, 4)) * rng.pareto(2, (400, 1))).astype("float32")
    is_heard = rng.random((30, 400)) < 0.3
    history = make_df(
        spark, np.argwhere(is_heard).tolist(), user_id="bigint", song="bigint"
    )
    recs = top_unheard_songs(
        create_vectors_df(spark, users),
        create_vectors_df(spark, songs),
        history,
        size=3,
    )
    expected = np.argsort(np.where(is_heard, np.inf, -users @ songs.T), axis=1)[:, :3]
    assert_rows(recs.select("user_id", "best.song"), list(enumerate(expected.tolist())))


def test_scoring_task_input_is_bounded_regardless_of_block_size(spark, monkeypatch):
    original_score = recommendations._score_tile

    def score_with_limit(user_batch, song_tile, size):
        if len(song_tile) > 50 or len(user_batch) > 20:
            raise MemoryError
        return original_score(user_batch, song_tile, size)

    for name, value in {
        "TILE_SIZE": 50,
        "TEAM_SIZE": 8,
        "_score_tile": score_with_limit,
    }.items():
        monkeypatch.setattr(recommendations, name, value)
    rng = np.random.default_rng(4)
    users, songs = (
        rng.normal(size=(count, 4)).astype("float32") for count in (60, 400)
    )
    is_heard = rng.random((60, 400)) < 0.3
    history = make_df(
        spark, np.argwhere(is_heard).tolist(), user_id="bigint", song="bigint"
    )
    recs = top_unheard_songs(
        create_vectors_df(spark, users),
        create_vectors_df(spark, songs),
        history,
        size=3,
    )
    expected = np.argsort(np.where(is_heard, np.inf, -users @ songs.T), axis=1)[:, :3]
    assert_rows(recs.select("user_id", "best.song"), list(enumerate(expected.tolist())))


def test_churn_ranks_churned_users_higher_without_data_leakage(spark, large_tables):
    events = read_events(spark, large_tables)
    cutoff = date(2021, 1, 25)
    rows = as_tuples(predict_churn(events, cutoff))
    labels_sql = """
        SELECT listener, count(*) FILTER (start_time < '2021-01-25') AS recent, recent = count(*)
        FROM listener_plays WHERE start_time >= '2020-12-28' AND start_time < '2021-02-08'
        GROUP BY listener HAVING recent > 0"""
    assert_rows([row[:3] for row in rows], sql_rows(large_tables, labels_sql))

    churned, retained = (
        np.array([row[3] for row in rows if row[2] == y]) for y in (True, False)
    )
    assert (churned[:, None] > retained).mean() > 0.7
    history_only_df = predict_churn(before(events, cutoff), cutoff).select(
        "user_id", "probability"
    )
    assert_rows(history_only_df, [(row[0], row[3]) for row in rows])


def test_churn_falls_back_to_base_rate_without_history(spark):
    events = make_events(
        spark, [play(0), play(0, userid="2"), play(DAY, userid="2"), play(ts=None)]
    )
    predictions = predict_churn(events, date(2021, 1, 2))
    assert_rows(predictions, [("1", 1, True, 0.5), ("2", 1, False, 0.5)])


def test_churn_handles_edge_case_rows(spark, odd_tables):
    probabilities = [
        row[3] for row in as_tuples(queries.churn_prediction(spark, odd_tables))
    ]
    assert probabilities and all(0 < probability < 1 for probability in probabilities)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.listener_segments(spark, data_dir).toArrow()
    features_sql = """
        SELECT listener, ln(count(*)), count(*) FILTER (level = 'paid') / count(*),
               count(*) FILTER (isodow(start_time) > 5) / count(*),
               count(*) FILTER (hour(start_time) NOT BETWEEN 6 AND 17) / count(*)
        FROM listener_plays GROUP BY listener"""
    assert_rows(result.drop_columns("segment"), sql_rows(data_dir, features_sql))

    features, segments = (
        np.array([result[c] for c in FEATURE_COLUMNS]).T,
        result["segment"].to_numpy(),
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (features**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_fewer_listeners_than_segments(spark):
    events = make_events(spark, [play(), play(), play(userid="2"), play(userid="3")])
    segments = segment_listeners(events).select("user_id", "segment")
    assert_rows(segments, [("1", 1), ("2", 0), ("3", 0)])


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, large_tables
):
    events = read_events(spark, large_tables)
    cutoff = date(2021, 2, 1)
    result = forecast_hourly_plays(events, cutoff).toArrow()
    counts_sql = """
        SELECT range, count(*) FILTER (date_trunc('hour', start_time) = range),
               count(*) FILTER (date_trunc('hour', start_time) = range - INTERVAL 7 DAY)
        FROM range(TIMESTAMP '2021-02-01', TIMESTAMP '2021-02-08', INTERVAL 1 HOUR), plays
        GROUP BY range"""
    assert_rows(result.drop_columns("forecast"), sql_rows(large_tables, counts_sql))

    actual, last_week, forecast = (column.to_numpy() for column in result.columns[1:])
    assert np.linalg.norm(forecast - actual) < np.linalg.norm(last_week - actual)
    history_only_df = forecast_hourly_plays(before(events, cutoff), cutoff).drop(
        "actual"
    )
    assert_rows(history_only_df, result.drop_columns("actual"))


def test_forecast_is_robust_to_outage_and_duplicate_delivery(spark):
    hourly_plays = {-3: 0, -10: 6}
    hours = range(-35 * 24, 0)
    rows = [
        play(hour * HOUR)
        for hour in hours
        for _ in range(hourly_plays.get(hour // 24, 2))
    ]
    result = forecast_hourly_plays(
        make_events(spark, [*rows, play(ts="soon")]), date(2021, 1, 1)
    )
    assert_rows(result.select("forecast"), [(2.0,)] * 168)


def test_forecast_uses_plays_ten_weeks_before_cutoff(spark):
    def forecast_first_hour(rows):
        forecast_df = forecast_hourly_plays(make_events(spark, rows), date(2021, 1, 1))
        return forecast_df.orderBy("hour_start").first().forecast

    recent = [play(-7 * DAY + 12 * HOUR)]
    assert (
        forecast_first_hour(recent)
        == 0
        < forecast_first_hour([*recent, play(-70 * DAY)])
    )
