"""Estimate session duration quantiles and heavy-hitter titles with mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.sources.events import (
    SESSION_KEY,
    filter_session_events,
    plays,
    filter_timestamped,
)

# The relative rank error of each quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles by tier. A session is 'paid' if any event in it is."""
    epoch_seconds = F.unix_seconds("start_time")
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        filter_timestamped(filter_session_events(events))
        .groupBy(*SESSION_KEY)
        .agg(
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("seconds"),
            F.when(F.max(F.col("level") == "paid"), "paid")
            .otherwise("free")
            .alias("tier"),
        )
        .groupBy("tier")
        .agg(
            F.count("*").alias("sessions"),
            F.percentile_approx("seconds", fractions, _RANK_ACCURACY).alias("seconds"),
        )
        .withColumn("percent", F.lit(list(percentiles)))
        .select("tier", "sessions", F.inline(F.arrays_zip("percent", "seconds")))
        .select("tier", "percent", "sessions", "seconds")
    )


def heavy_titles(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every title with at least `share` of all plays, and none with less than half that.

    Each task keeps a fixed number of counters (Misra-Gries), which avoids shuffling by title.
    The error of each estimated count is less than `share / 4` of all plays.
    """
    max_items_tracked = F.lit(int(20 / share))
    k = F.lit(int(2 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("song"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        plays(events)
        .filter(F.col("song").isNotNull())
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total_plays"))
        # Without a grouping key, an empty partition would produce an empty merged sketch, which
        # Spark cannot serialize.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total_plays").alias("total_plays"))
        .select(F.inline(top_k).alias("song", "plays"), "total_plays")
        .filter(F.col("plays") >= F.col("total_plays") * share * 0.75)
    )
