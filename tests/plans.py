"""Helpers for collecting runtime metrics from physical plans and stages."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute the DataFrame and return the metric's value for each operator with the given name."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    matching_nodes = [node for node in _walk_plan(plan) if node.nodeName() == operator]
    return [node.metrics().apply(metric).value() for node in matching_nodes]


@contextmanager
def stage_totals(spark: SparkSession, *metrics: str) -> Iterator[Counter]:
    """Sum stage metrics over all jobs run in the block. The counter is only populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        totals.update({metric: getattr(stage, metric)() for metric in metrics})


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
