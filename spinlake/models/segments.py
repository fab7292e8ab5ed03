"""Segment listeners by play volume, when they listen and subscription plan."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.times import utc_hour, utc_weekday
from spinlake.session import run_concurrently
from spinlake.sources.events import listener_plays
from spinlake.storage.scratch import materialize

FEATURE_COLUMNS = ("log_plays", "paid_share", "weekend_share", "night_share")

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3, 4)


def build_listener_features(events: DataFrame) -> DataFrame:
    """Compute each listener's log play count and their shares of paid, weekend and night plays."""

    def compute_share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    return (
        listener_plays(events)
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")),
            compute_share(F.col("level") == "paid"),
            compute_share(utc_weekday("start_time").isin(1, 7)),
            compute_share(~utc_hour("start_time").between(6, 17)),
        )
        .toDF("user_id", *FEATURE_COLUMNS)
    )


def segment_listeners(events: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each listener's features and `segment`, using k-means on unit-variance features.

    Segments are numbered from 0 in ascending order of play volume.
    """
    features = materialize(
        build_listener_features(events).sortWithinPartitions("user_id")
    )
    stddevs = features.agg(
        *(F.stddev_pop(name).alias(name) for name in FEATURE_COLUMNS)
    ).first()
    scaled_cols = [
        F.col(name) / stddevs[name]
        for name in FEATURE_COLUMNS
        if (stddevs[name] or 0) > 1e-12
    ]
    if not scaled_cols:
        return features.withColumn("segment", F.lit(0))

    dataset = features.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    estimators = (
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01) for seed in _SEEDS
    )
    models = run_concurrently(
        events.sparkSession, *(partial(kmeans.fit, dataset) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(segment_ids, F.col("prediction")).alias("segment")
    return best_model.transform(dataset).select("user_id", *FEATURE_COLUMNS, segment)
