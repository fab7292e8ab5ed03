"""Estimate distinct listeners with HyperLogLog sketches, which merge without rereading the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.times import utc_date
from spinlake.operators.joins import skew_join
from spinlake.sources.events import listener, listener_plays
from spinlake.star.facts import titled_plays
from spinlake.star.totals import songs_per_title_and_artist
from spinlake.storage.lake import Table

DAILY_AUDIENCES = Table(
    "daily_audiences", {"play_date": "date", "plays": "bigint", "audience": "binary"}
)

# 2**13 registers give a standard error of 1.2% and use at most 8 KB.
_REGISTER_BITS = 13


def artist_listeners(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the exact songplay count and estimated distinct listeners for each artist.

    Plays are pre-aggregated into sketches by title, so the catalog is joined to one row per title.
    """
    title_sketches = titled_plays(events).groupBy("title").agg(*_summary_aggregates())
    return (
        skew_join(title_sketches, songs_per_title_and_artist(catalog), ["title"])
        .groupBy("artist_id")
        .agg(
            F.sum(F.col("plays") * F.col("song_rows")).alias("songplays"),
            _estimate_listeners(),
        )
    )


def daily_audiences(events: DataFrame) -> DataFrame:
    """Build the `DAILY_AUDIENCES` rows: a play count and a listener sketch for each date."""
    plays_by_date = listener_plays(events).groupBy(
        utc_date("start_time").alias("play_date")
    )
    return plays_by_date.agg(*_summary_aggregates())


def audience_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into play and listener counts by day, week, month and overall."""
    periods = F.create_map(
        *(F.lit("day"), "play_date"),
        *(F.lit("week"), F.trunc("play_date", "week")),
        *(F.lit("month"), F.trunc("play_date", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        daily_sketches.select(
            F.explode(periods).alias("grain", "period_start"), "plays", "audience"
        )
        .groupBy("grain", "period_start")
        .agg(F.sum("plays").alias("plays"), _estimate_listeners())
    )


def _summary_aggregates() -> tuple[Column, Column]:
    sketch = F.hll_sketch_agg(listener(), _REGISTER_BITS)
    return F.count("*").alias("plays"), sketch.alias("audience")


def _estimate_listeners() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("listeners")
