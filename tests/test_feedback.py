"""Vote attribution is consistent and shuffles stay small, with or without hourly session splits."""

import random

import pytest

from spinlake.analytics.feedback import song_feedback
from spinlake.plain_sql import load_sql
from spinlake.sources.inputs import read_events
from tests.builders import make_events, play, write_tables
from tests.comparison import assert_matches_sql, assert_rows
from tests.plans import collect_operator_metrics, stage_totals

HOUR = 3600


@pytest.mark.parametrize("huge_above", [0, 200, 10_000])
def test_matches_reference_sql_with_ties_nulls_and_duplicates(
    spark, tmp_path, huge_above
):
    # Synthetic low-cardinality values, including invalid ones, to force ties and duplicates.
    column_values = {
        "userid": ["1"] * 5 + ["2", "", None],
        "sessionid": [1] * 5 + [2, None],
        "iteminsession": [0, 1, None],
        "page": ["NextSong", "Like", "Dislike", "Home", None],
        "artist": ["Ana", "ana", None],
        "song": ["Echo", "Écho", "", None],
    }
    rng = random.Random(5)
    seconds = [-1, 0, HOUR - 1, *range(HOUR, 60 * HOUR, HOUR)]
    events = [
        play(
            rng.choice(seconds),
            **{name: rng.choice(values) for name, values in column_values.items()},
        )
        for _ in range(2000)
    ]
    events += [
        *events[::3],
        {},
        play(ts="soon"),
        play(9),
        play(9, page="Like"),
        play(9, page="Dislike"),
    ]
    tables_dir = write_tables(tmp_path, events)
    result = song_feedback(read_events(spark, tables_dir), huge_above)
    assert_matches_sql(result, tables_dir, load_sql("analytics", "song_feedback"))


def test_regular_sessions_are_shuffled_once(spark):
    events = make_events(spark, [play(60 * n, sessionid=n // 100) for n in range(1000)])
    with stage_totals(spark, "shuffleWriteRecords", "shuffleReadRecords") as totals:
        assert_rows(song_feedback(events), [("Ana", "Echo", 1000, 0, 0, None)])
    assert 1000 <= totals["shuffleWriteRecords"] <= totals["shuffleReadRecords"] < 1100


def test_skewed_session_forward_fills_last_play_across_hours(spark):
    votes = [play(60 * n, page="Like") for n in range(600)]
    events = make_events(
        spark, [play(), *votes, play(sessionid=2), play(HOUR, sessionid=2)]
    )
    assert_rows(song_feedback(events, 100), [("Ana", "Echo", 3, 600, 0, 1.0)])
    assert (
        max(
            collect_operator_metrics(
                song_feedback(events, 100), "Exchange", "shuffleRecordsWritten"
            )
        )
        == 603 + 9
    )
