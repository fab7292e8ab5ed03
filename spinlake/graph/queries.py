"""Queries that run the graph jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.graph import co_listening, communities, components, pagerank
from spinlake.sources.inputs import read_catalog, read_events


def artist_co_listening(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by shared sessions."""
    return co_listening.artist_co_listening(read_events(spark, input_dir))


def song_pagerank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each title's PageRank in the song transition graph."""
    return pagerank.song_pagerank(read_events(spark, input_dir))


def artist_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group artist ids that likely refer to the same artist."""
    return components.artist_identity_groups(read_catalog(spark, input_dir))


def artist_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect genre-like communities of artists."""
    return communities.artist_communities(read_events(spark, input_dir))
