"""Entry points that run each model on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spinlake.models import segments
from spinlake.models.churn import predict_churn
from spinlake.models.forecast import forecast_hourly_plays
from spinlake.models.recommendations import recommend_songs
from spinlake.sources.inputs import read_events
from spinlake.storage.lake import Lake


def song_recommendations(
    spark: SparkSession, folder: str, cutoff: date = date(2021, 1, 25)
) -> DataFrame:
    """Recommend ten songs per listener that they had not played before the cutoff."""
    return recommend_songs(read_events(spark, folder), cutoff)


def churn_prediction(
    spark: SparkSession, folder: str, cutoff: date = date(2021, 1, 25)
) -> DataFrame:
    """Predict which recently active listeners will have no plays in the two weeks from the cutoff."""
    return predict_churn(read_events(spark, folder), cutoff)


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into five segments."""
    return segments.segment_listeners(read_events(spark, folder))


def hourly_play_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2021, 2, 1)
) -> DataFrame:
    """Forecast hourly play counts for the week starting at the cutoff."""
    return forecast_hourly_plays(read_events(spark, folder), cutoff)
