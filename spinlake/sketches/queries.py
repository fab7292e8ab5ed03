"""Entry points that run the approximate queries and sampling on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.sketches import audiences
from spinlake.sketches.distributions import heavy_titles, session_quantiles
from spinlake.sketches.sampling import SAMPLED_LOG, sample_listeners
from spinlake.sketches.similar_audiences import similar_audiences
from spinlake.sources.events import is_play, to_events
from spinlake.sources.inputs import read_catalog, read_events, read_log
from spinlake.storage.lake import Lake


def approx_artist_listeners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners for each artist."""
    return audiences.artist_listeners(
        read_events(spark, input_dir), read_catalog(spark, input_dir)
    )


def approx_audience_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily, weekly, monthly and overall audiences from stored daily sketches."""
    daily_sketches = audiences.daily_audiences(read_events(spark, input_dir))
    return audiences.audience_rollup(
        Lake.scratch(spark).store(audiences.DAILY_AUDIENCES, daily_sketches)
    )


def approx_session_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate duration percentiles for free and paid sessions."""
    return session_quantiles(read_events(spark, input_dir))


def approx_heavy_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the titles that account for a large share of all plays."""
    return heavy_titles(read_events(spark, input_dir))


def approx_similar_audiences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of artists with high audience overlap."""
    return similar_audiences(read_events(spark, input_dir))


def listener_sample(
    spark: SparkSession, input_dir: str, rate: float = 0.1
) -> DataFrame:
    """Store a listener-level sample of the log, and count its events and plays per listener."""
    sample = sample_listeners(read_log(spark, input_dir), rate)
    return (
        to_events(Lake.scratch(spark).store(SAMPLED_LOG, sample))
        .groupBy("user_id")
        .agg(F.count("*").alias("events"), F.count_if(is_play()).alias("plays"))
    )
