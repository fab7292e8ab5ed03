"""Check fuzzy matching, event gaps and timestamp repair against brute force and known results."""

import itertools
import random
from collections import Counter

import pytest

from spinlake.quality.clocks import repair_clocks
from spinlake.quality.delivery import session_item_gaps
from spinlake.quality.queries import fuzzy_title_match
from spinlake.quality.recovery import fuzzy_matches
from tests.builders import at, make_catalog, make_events, play, song
from tests.comparison import assert_rows, edit_distance, sql_rows


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_fuzzy_matches_equal_brute_force_results(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    catalog = sql_rows(
        data_dir, "SELECT DISTINCT artist_name, title, song_id FROM song_data"
    )
    unmatched_counts = Counter(sql_rows(data_dir, "SELECT artist, song FROM unmatched"))
    expected = []
    for (artist, logged_title), play_count in unmatched_counts.items():
        candidates = [
            (edit_distance(logged_title, title), title, song_id)
            for catalog_artist, title, song_id in catalog
            if catalog_artist == artist
            and None not in (artist, logged_title, title, song_id)
        ]
        distance, title, song_id = min(candidates, default=(3, None, None))
        if distance <= 2:
            expected.append(
                (artist, logged_title, title, song_id, distance, play_count)
            )
    assert expected
    assert_rows(fuzzy_title_match(spark, data_dir), expected)


def test_fuzzy_matching_does_not_truncate_long_titles(spark):
    prefix = "la " * 2000
    catalog = make_catalog(
        spark, [song("S1", prefix + "one"), song("S2", prefix + "three")]
    )
    events = make_events(
        spark, [play(song=prefix + "thre"), play(song=prefix + "seventy")]
    )
    assert_rows(
        fuzzy_matches(events, catalog).select("song_id", "distance"), [("S2", 1)]
    )


def test_detects_session_gaps_within_and_across_blocks(spark):
    rng = random.Random(2)
    sessions = [
        sorted(rng.sample(range(-200, 200), size)) for size in (1, 3, 30, 200, 390, 400)
    ]
    sessions += [[62, 63, 64], [0, 63], [63, 65], [-(2**31), 2**31 - 1]]
    log = [
        play(sessionid=n, iteminsession=i)
        for n, items in enumerate(sessions)
        for i in items
    ]
    expected = [
        ("1", session_id, item + 1, next_item - 1, next_item - item - 1)
        for session_id, items in enumerate(sessions)
        for item, next_item in itertools.pairwise(items)
        if next_item > item + 1
    ]
    assert_rows(session_item_gaps(make_events(spark, log * 2)), expected)


def test_timestamp_unit_is_inferred_from_log(spark):
    cases = [
        ("1609459205999", "milliseconds", at(5)),
        ("1.609459205E12", "milliseconds", at(5)),
        ("1609459205", "seconds", at(5)),
        ("1609459205999999", "microseconds", at(5)),
        ("1709459205000", "implausible", None),
        ("-1", "implausible", None),
        ("NaN", "implausible", None),
        ("soon", "unreadable", None),
        ("", "missing", None),
        (None, "missing", None),
    ]
    repaired = repair_clocks(make_events(spark, [play(ts=ts) for ts, *_ in cases]))
    assert_rows(repaired.select("ts", "clock", "start_time"), cases)
