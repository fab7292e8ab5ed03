"""Tests for variants of the fact and dimension tables."""

from pyspark.sql import functions as F

from spinlake.operators import sizes
from spinlake.star import dimensions
from spinlake.star.facts import FACT_COLUMNS, match_plays, with_stable_keys
from spinlake.star.level_history import level_history
from spinlake.star.strict_match import strict_songplays
from tests.builders import INFINITY, NAN, at, make_catalog, make_events, play, song
from tests.comparison import as_tuples, assert_rows

DAY = 86400


def test_keys_are_stable_across_new_events_row_order_and_time_zone(spark, settings):
    songs_df = dimensions.songs(make_catalog(spark, [song()]))
    initial_rows = [play(0), play(0), play(5, userid=None), play(5, userid="")]
    before = as_tuples(
        with_stable_keys(match_plays(make_events(spark, initial_rows), songs_df))
    )
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    extended_df = make_events(
        spark, [play(0), play(9), *reversed(initial_rows)]
    ).repartition(3)
    after = as_tuples(with_stable_keys(match_plays(extended_df, songs_df)))
    assert set(before) < set(after)
    assert len({row[0] for row in after}) == 6


def test_key_generation_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 1000)
    facts_df = spark.range(20_000).select(
        *(F.col("id").alias(name) for name in FACT_COLUMNS)
    )
    partition_counts_df = (
        with_stable_keys(facts_df).groupBy(F.spark_partition_id()).count()
    )
    row_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(row_counts) == 20_000 and max(row_counts) < 1200


def test_strict_match_picks_nearest_duration_then_smallest_ids(spark):
    catalog = [
        song("S2", duration=201.0),
        song("S1", duration=204.0, artist_id=None),
        song("S1", duration=204.0, artist_id="A9"),
        song(None, duration=202.0),
        song("S0", duration=202.0, artist_name="Bo"),
        song("S3", duration=NAN),
        song("S4", duration=INFINITY),
    ]
    cases = [
        (198.9, None, None),
        (199.0, "S2", "A1"),
        (202.4, "S2", "A1"),
        (202.5, "S1", "A9"),
        (204.0, "S1", "A9"),
        (206.0, "S1", "A9"),
        (206.1, None, None),
        (NAN, None, None),
        (INFINITY, None, None),
        (None, None, None),
    ]
    plays = [play(sessionid=n, length=case[0]) for n, case in enumerate(cases)]
    facts_df = strict_songplays(make_events(spark, plays), make_catalog(spark, catalog))
    assert_rows(
        facts_df.select("session_id", "song_id", "artist_id"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_level_history_merges_unchanged_levels_across_days(spark):
    levels = [
        (0, "free"),
        (DAY, "free"),
        (2 * DAY, "free"),
        (2 * DAY + 5, "free"),
        (2 * DAY + 5, "paid"),
        (3 * DAY, "paid"),
        (4 * DAY, "Free"),
        (9 * DAY, "free"),
    ]
    assert_rows(
        level_history(
            make_events(spark, [play(time, level=level) for time, level in levels])
        ),
        [
            ("1", 1, "free", at(0), at(2 * DAY + 5)),
            ("1", 2, "paid", at(2 * DAY + 5), at(9 * DAY)),
            ("1", 3, "free", at(9 * DAY), None),
        ],
    )
