"""Churn prediction for recently active listeners.

A logistic regression predicts churn in the next two weeks from a listener's last four weeks of
activity. It is trained on historical snapshots whose labels were known by the cutoff.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.times import SECONDS_PER_DAY, epoch_day, time_bucket
from spinlake.functions.values import sum_or_zero
from spinlake.sources.events import (
    CLOSE_ACCOUNT_PAGE,
    is_play,
    filter_logged_in,
    filter_timestamped,
)
from spinlake.storage.scratch import materialize

HISTORY_DAYS = 28
OUTCOME_DAYS = 14


def predict_churn(events: DataFrame, cutoff: date, n_snapshots: int = 26) -> DataFrame:
    """Predict the churn `probability` of each listener active in the weeks before the cutoff.

    `churned` is the outcome observed after the cutoff. It is included for evaluation only and does
    not affect the prediction.

    `n_snapshots` limits the training set to that many historical snapshots, OUTCOME_DAYS apart.
    The default covers a year, which excludes stale behavior and events from clocks reset to 1970.
    """
    examples = materialize(_build_examples(events, epoch_day(cutoff), n_snapshots))
    is_training = F.col("as_of") < epoch_day(cutoff)
    probability = _fit_churn_model(examples.filter(is_training)).alias("probability")
    return examples.filter(~is_training).select(
        "user_id", "recent_plays", "churned", probability
    )


def _fit_churn_model(examples: DataFrame) -> Column:
    """Fit the model and return the churn probability as a column expression over `signals`."""
    n_examples, n_churned = examples.agg(F.count("*"), F.count_if("churned")).first()
    if not 0 < n_churned < n_examples:
        # Fall back to a Laplace-smoothed base rate if the training set is empty or has one class.
        return F.lit((n_churned + 1) / (n_examples + 2))
    features = array_to_vector(F.col("signals")).alias("features")
    training_set = examples.select(
        features, F.col("churned").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(training_set)
    terms = (
        F.col("signals")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def _build_examples(events: DataFrame, cutoff_day: int, n_snapshots: int) -> DataFrame:
    """Build listener features (`signals`) and labels as of the cutoff and each training snapshot."""
    first_snapshot_day = cutoff_day - OUTCOME_DAYS * n_snapshots
    day = time_bucket("start_time", SECONDS_PER_DAY)
    daily_activity = (
        filter_timestamped(filter_logged_in(events))
        .filter(
            day.between(
                first_snapshot_day - HISTORY_DAYS, cutoff_day + OUTCOME_DAYS - 1
            )
        )
        .groupBy("user_id", day.alias("day"))
        .agg(
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_play() & (F.col("level") == "paid")).alias("paid_plays"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.count_if(F.col("page") == CLOSE_ACCOUNT_PAGE).alias("closings"),
        )
    )
    days_ago = F.col("as_of") - F.col("day")
    has_plays = F.col("plays") > 0

    def sum_recent(column: str, lookback_days: int = HISTORY_DAYS) -> Column:
        return sum_or_zero(F.when(days_ago.between(1, lookback_days), F.col(column)))

    days_since_play = F.when(has_plays & (days_ago > 0), days_ago)
    active_days = F.count(days_since_play)
    recency_days = F.min(days_since_play)
    features = F.array(
        F.log1p(sum_recent("plays")),
        F.log1p(sum_recent("plays", 14)),
        F.log1p(sum_recent("plays", 7)),
        F.log1p(active_days),
        F.log1p(recency_days),
        F.log1p(recency_days * active_days),
        F.max(days_since_play),
        F.try_divide(sum_recent("paid_plays"), sum_recent("plays")),
        F.log1p(sum_recent("errors")),
        F.least(sum_recent("closings"), F.lit(1)),
    )
    period_start = F.col("day") - F.pmod(F.col("day") - cutoff_day, F.lit(OUTCOME_DAYS))
    snapshot_days = F.sequence(
        period_start, F.col("day") + HISTORY_DAYS, F.lit(OUTCOME_DAYS)
    )
    return (
        daily_activity.withColumn("as_of", F.explode(snapshot_days))
        .filter(F.col("as_of").between(first_snapshot_day, cutoff_day))
        .groupBy("user_id", "as_of")
        .agg(
            sum_recent("plays").alias("recent_plays"),
            (F.count_if(has_plays & (days_ago <= 0)) == 0).alias("churned"),
            features.alias("signals"),
        )
        .filter(F.col("recent_plays") > 0)
    )
