"""Predefined queries that run the JSON readers on the archived files in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.sources.datasets import DATASETS, LOG_FILES, SONG_FILES
from spinlake.sources.drift import schema_drift
from spinlake.sources.inputs import restore_json
from spinlake.storage.lake import Lake


def json_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the fields and value types in the JSON files with the declared schema."""
    return schema_drift(spark, restore_json(spark, input_dir, *DATASETS))
