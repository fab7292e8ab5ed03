"""Check reports on small inputs against hand-calculated results. 2021-01-01 was a Friday."""

from datetime import date

import pytest

from spinlake.cli import discover_queries
from spinlake.plans.mart import publish_listening_mart
from tests.builders import NAN, at, play, song, write_tables
from tests.comparison import assert_rows

HOUR, DAY = 3600, 86400
QUERIES = discover_queries()
WEEK_53 = date(2020, 12, 28)
WEEK_1 = date(2021, 1, 4)
WEEK_3 = date(2021, 1, 18)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query over the given rows."""
    return lambda name, *rows, **kwargs: QUERIES[name](
        spark, write_tables(tmp_path, *rows, **kwargs)
    )


def test_top_songs_breaks_same_title_ties_by_song_id(report):
    log = [
        play(),
        play(),
        play(userid=""),
        play(song="Tide", userid="2"),
        play(song="Unlisted"),
    ]
    catalog = [song("S2", artist_id=None), song("S1"), song(None), song("S0", "Tide")]
    assert_rows(
        report("top_songs", log, catalog),
        [
            (1, "S1", "Echo", "A1", "Ana", 3, 1),
            (2, "S2", "Echo", None, None, 3, 1),
            (3, "S0", "Tide", "A1", "Ana", 1, 1),
        ],
    )


def test_artists_are_ranked_within_calendar_months(report):
    log = [play(-1), play(0), play(0, song="Tide"), play(0, song="Tide"), play(ts=None)]
    catalog = [
        song(),
        song("S2", "Tide", artist_id="A2", artist_name=None),
        song(artist_id=""),
    ]
    assert_rows(
        report("top_artists_monthly", log, catalog),
        [
            (2020, 12, 1, "A1", "Ana", 1, 1.0),
            (2021, 1, 1, "A2", None, 2, 2 / 3),
            (2021, 1, 2, "A1", "Ana", 1, 1 / 3),
        ],
    )


def test_weekly_chart_handles_week_53_across_year_boundary(report):
    log = [
        play(-1),
        play(3 * DAY - 1),
        play(3 * DAY),
        play(3 * DAY, song="Air"),
        play(17 * DAY),
    ]
    assert_rows(
        report("weekly_song_chart", log).drop("artist"),
        [
            (WEEK_53, 1, "Echo", 2, None, 1),
            (WEEK_1, 1, "Air", 1, None, 1),
            (WEEK_1, 2, "Echo", 1, 1, 2),
            (WEEK_3, 1, "Echo", 1, None, 3),
        ],
    )


def test_top_songs_by_location_ranks_by_listeners_then_plays(report):
    listens = [("1", "Echo")] * 3 + [
        ("1", "Tide"),
        ("2", "Tide"),
        ("3", "Air"),
        ("", "Air"),
    ]
    log = [
        play(userid=user, song=title, location="Here") for user, title in listens
    ] + [play()]
    assert_rows(
        report("top_songs_by_location", log).drop("location"),
        [(1, "Tide", 2, 2, 2 / 3), (2, "Echo", 1, 3, 1 / 3), (3, "Air", 1, 1, 1 / 3)],
    )


def test_long_tail_assigns_three_titles_to_distinct_percentiles(report):
    log = [play(song=title) for title in ["A", "A", "B", "C", None]]
    assert_rows(
        report("song_long_tail", log),
        [(1, 1, 2, 2, 0.5), (34, 1, 1, 1, 0.75), (67, 1, 1, 1, 1.0)],
    )


def test_unknown_release_years_are_grouped_under_null_decade(report):
    catalog = [
        song(year=1999),
        song("S2", "Tide", year=0),
        song("S3", "Air", year=None),
    ]
    log = [play(), play(), play(userid="2"), play(song="Tide", userid="")]
    assert_rows(
        report(
            "release_decade_plays", log, [*catalog, song("S4", "Unplayed", year=2000)]
        ),
        [
            (1990, 1, 3, 2, 0.25, 0.75),
            (2000, 1, 0, 0, 0.25, 0.0),
            (None, 2, 1, 0, 0.5, 0.25),
        ],
    )


def test_coverage_includes_artists_with_no_plays(report):
    catalog = [
        song(),
        song(year=1),
        song("S2", "Tide"),
        song("S3", "Air", artist_id="A2"),
    ]
    assert_rows(
        report(
            "artist_catalog_coverage", [play(artist="Other")], [*catalog, song(None)]
        ),
        [("A1", 2, 1, 0.5, 2), ("A2", 1, 0, 0.0, 0)],
    )


def test_artist_grid_cell_uses_minimum_valid_coordinates(report):
    coordinates = [(-0.1, 9.9), (40.0, 0.0), (-95.0, 0.0)]
    catalog = [
        song(artist_latitude=lat, artist_longitude=lon) for lat, lon in coordinates
    ]
    assert_rows(
        report(
            "artist_origin_grid",
            [play()],
            [*catalog, song("S2", "Air", artist_id="A2")],
        ),
        [(-5, 5, 1, 1), (None, None, 1, 0)],
    )


def test_weekday_and_hour_roll_over_at_midnight(report):
    log = [play(2 * DAY - 1), play(2 * DAY), play(2 * DAY, userid=""), play(level=None)]
    assert_rows(
        report("plays_by_weekday_hour", log, [song()]),
        [
            (7, 23, "free", 1, 1, 1 / 3),
            (1, 0, "free", 2, 1, 2 / 3),
            (6, 0, None, 1, 1, 1.0),
        ],
    )


def test_cube_distinguishes_subtotals_from_null_genders(report):
    groups = [(0, "F", 1, 1, 200.0), (0, None, 1, 1, 0.0), (1, None, 2, 1, 200.0)]
    expected = [
        (month_bit + level_bit + gender_bit, month, level, *values)
        for month_bit, month in [(0, date(2021, 1, 1)), (4, None)]
        for level_bit, level in [(0, "free"), (2, None)]
        for gender_bit, *values in groups
    ]
    assert_rows(report("audience_cube", [play(gender="F"), play(length=NAN)]), expected)


def test_error_rates_count_only_known_statuses(report):
    log = [
        play(useragent='"A ( X11 ; b) (c)"', status=status)
        for status in (200, 400, None)
    ]
    log += [
        play(useragent=agent, page="Home", userid="")
        for agent in (None, "A ()", "A (open")
    ]
    assert_rows(
        report("platform_usage", log),
        [("X11", 3, 3, 1, 1, 0.5), ("unknown", 3, 0, 0, 0, None)],
    )


def test_peak_concurrency_spans_midnight_with_exclusive_end_times(report):
    log = [
        play(-10, length=14.2),
        play(4, length=1.0),
        play(5),
        play(6),
        play(7, length=0.0),
    ]
    assert_rows(
        report("peak_concurrent_plays", log),
        [(date(2020, 12, 31), 1, 1, at(-10)), (date(2021, 1, 1), 3, 2, at(4))],
    )


def test_profile_streak_spans_year_boundary_and_top_artist_ties_break_by_name(report):
    log = [
        play(-1, artist="Bo"),
        play(0, length=-1.0),
        play(2 * DAY, artist=None, song="Air"),
    ]
    assert_rows(
        report("listener_profile", [*log, play(ts=None, artist="Bo")]),
        [("1", 3, 2, 2, 400.0, "Ana", at(-1), at(2 * DAY), 3, 2)],
    )


def test_listeners_expire_from_rolling_windows_after_7_and_28_days(report):
    log = [play(0), *(play(day * DAY, userid="2") for day in (6, 7, 27, 28))]
    assert_rows(
        report("active_listeners_rolling", log),
        [
            (date(2021, 1, 1), 1, 1, 1, 1, 1.0),
            (date(2021, 1, 7), 1, 2, 2, 1, 0.5),
            (date(2021, 1, 8), 1, 1, 2, 0, 0.5),
            (date(2021, 1, 28), 1, 1, 2, 0, 0.5),
            (date(2021, 1, 29), 1, 1, 1, 0, 1.0),
        ],
    )


def test_retention_counts_listeners_returning_after_inactive_weeks(report):
    log = [
        play(-1),
        play(0, userid="2"),
        play(17 * DAY),
        play(3 * DAY, userid="3"),
        play(ts="5"),
    ]
    assert_rows(
        report("cohort_retention", log),
        [(WEEK_53, 0, 2, 2, 1.0), (WEEK_53, 3, 1, 2, 0.5), (WEEK_1, 0, 1, 1, 1.0)],
    )


def test_funnel_steps_count_only_in_order(report):
    steps = [{}, {"page": "Upgrade"}, {"page": "Submit Upgrade"}, {"level": "paid"}]
    times = {"1": (0, 0, 0, 0), "2": (5, 4, 6, 7), "3": (1, 2, 4, 3)}
    log = [
        play(t, userid=user, **step)
        for user in times
        for t, step in zip(times[user], steps)
    ]
    assert_rows(
        report("upgrade_funnel", log).drop("stage"),
        [(1, 3, None), (2, 2, 2 / 3), (3, 2, 1.0), (4, 1, 0.5)],
    )


def test_feedback_is_attributed_to_preceding_play_without_time_limit(report):
    log = [play(-5, page="Like"), play(0), play(0, page="Like"), play(0, page="Like")]
    log += [play(5 * HOUR, page="Dislike", song="Tide"), play(DAY, page="Like")]
    log += [
        play(2 * DAY, song="Tide"),
        play(3 * DAY, artist=None),
        play(4 * DAY, page="Like"),
    ]
    assert_rows(
        report("song_feedback", log),
        [("Ana", "Echo", 1, 2, 1, 2 / 3), ("Ana", "Tide", 1, 0, 0, None)],
    )


def test_anonymous_event_is_attributed_to_sole_candidate_within_30_minutes(report):
    outcomes = {-1801: (0, None), -1800: (1, "1"), 1199: (1, "1"), 1200: (2, None)}
    outcomes |= {
        1800: (2, None),
        1801: (1, "2"),
        1802: (2, None),
        4801: (1, "1"),
        5403: (0, None),
    }
    log = [
        play(0),
        play(3000, userid="2"),
        play(3602),
        *(play(t, userid="") for t in outcomes),
    ]
    assert_rows(
        report("anonymous_event_attribution", log).select(
            "event_time", "candidates", "user_id"
        ),
        [(at(second), *outcome) for second, outcome in outcomes.items()],
    )


def test_mart_counts_plays_once_despite_duplicate_dimension_keys(report):
    log = [
        play(gender="F"),
        play(level="paid"),
        play(song="Air", gender="M"),
        play(userid=""),
    ]
    catalog = [song(), song(artist_name="Ada"), song(title="Aecho")]
    assert_rows(
        report("lake_listening_mart", log, catalog),
        [(2021, 1, "S1", "A1", "Aecho", "Ada", 3, 1, 1, 1, 1)],
    )


@pytest.mark.parametrize("below", ["", "/users", "/songs/mart", "/.."])
def test_mart_rejects_output_path_overlapping_lake_tables(lake, below):
    with pytest.raises(ValueError):
        publish_listening_mart(lake, lake.root + below)


def test_unchanged_record_does_not_create_song_version(report):
    updates = [
        song(year=year, delivered_at=at(n)) for n, year in enumerate((2001, 1999, 2001))
    ]
    assert_rows(
        report("song_version_history", [], [song()], updates).select(
            "version", "year", "valid_from", "valid_to"
        ),
        [(1, 2001, None, at(1)), (2, 1999, at(1), at(2)), (3, 2001, at(2), None)],
    )


def test_schema_drift_counts_only_ingested_files(report):
    files = {
        "a.json": '{"status": 200}',
        "b.json": '{"status": "ok", "new": []}',
        "c.json": "{}",
    }
    lines = [
        {"file_path": f"log_data/{name}", "line_no": 1, "raw_line": line}
        for name, line in (files | {"d.json.tmp": '{"status": true}'}).items()
    ]
    assert_rows(
        report("json_schema_drift", log_lines=lines).filter(
            "field IN ('status', 'new')"
        ),
        [
            ("log_data", "status", "int", kind, 1)
            for kind in ("number", "text", "missing")
        ]
        + [("log_data", "new", None, "array", 1)],
    )
