"""PageRank of titles over the song-to-song transition graph.

The scores are proportional to the solution of `visits = 1 + step(visits)`, where a step propagates
the damped share of each node's value along its edges. In this form, dangling nodes need no special
handling. The `residual` is `1 + step(visits) - visits` for a candidate solution, and the largest
residual bounds the relative error of every node.

Power iteration may shrink the residual by only the damping factor per step. Here, each cycle runs
a few steps and then combines their results to minimize the residual (reduced rank extrapolation),
which needs fewer than half as many passes over the edges.
"""

import itertools
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.analytics.sessions import transition_counts
from spinlake.graph.adjacency import EdgeJoin, cached_adjacency
from spinlake.operators.joins import skew_join
from spinlake.operators.numbering import Numbering
from spinlake.operators.sizes import MANY_USES
from spinlake.storage.scratch import enable_checkpoints, materialize

_STEPS_PER_CYCLE = 10
_MAX_CYCLES = 50
_TERM_COLUMNS = [f"term_{step}" for step in range(_STEPS_PER_CYCLE + 1)]


def song_pagerank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute each title's PageRank `score` within a relative `tolerance`. The scores sum to 1."""
    transitions = materialize(transition_counts(events)).toDF(
        "source", "target", "weight"
    )
    title_ids = Numbering(transitions, "source")
    nodes = title_ids.entries.select(F.col("id").alias("node"))
    edges = materialize(title_ids.encode(transitions, "source", "target"))
    scores = pagerank(nodes, edges, damping, tolerance).toDF("id", "score")
    return scores.join(title_ids.entries, "id").select(
        F.col("value").alias("song"), "score"
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the `score` of each `node`, given edges from `source` to `target` with a `weight`."""
    enable_checkpoints(nodes.sparkSession)
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    damped_weight = (F.col("weight") / F.col("total") * damping).alias("share")
    normalized_edges = skew_join(edges, out_weights, ["source"]).select(
        "source", "target", damped_weight
    )
    state = nodes.withColumns({"visits": F.lit(0.0), "residual": F.lit(1.0)})
    with cached_adjacency(normalized_edges, state, sends=MANY_USES) as join_edges:
        for _ in range(_MAX_CYCLES):
            state = _extrapolate(_take_steps(state, join_edges))
            max_residual, total_visits = state.agg(
                F.max(F.abs("residual")), F.sum("visits")
            ).first()
            if max_residual is None or max_residual <= tolerance / 2:
                return state.select(
                    "node", (F.col("visits") / total_visits).alias("score")
                )
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _take_steps(state: DataFrame, join_edges: EdgeJoin) -> DataFrame:
    """Run one cycle of steps; return each node's visits and its initial and per-step residuals."""
    residuals = [state]
    incoming_residual = F.sum(F.col("residual") * F.col("share")).alias("residual")
    for _ in range(_STEPS_PER_CYCLE):
        messages = join_edges(residuals[-1].select("node", "residual"))
        residuals.append(
            messages.groupBy(F.col("target").alias("node"))
            .agg(incoming_residual)
            .checkpoint()
        )
    terms = [
        df.select("node", F.lit(name), "residual")
        for name, df in zip(_TERM_COLUMNS, residuals)
    ]
    visits = state.select(
        "node", F.lit("visits").alias("name"), F.col("visits").alias("value")
    )
    by_node = reduce(DataFrame.union, terms, visits).groupBy("node")
    return materialize(
        by_node.pivot("name", ["visits", *_TERM_COLUMNS]).sum("value").fillna(0.0)
    )


def _extrapolate(steps: DataFrame) -> DataFrame:
    """Combine a cycle's iterates using weights that sum to 1 and minimize the residual."""
    dot_products_sql = ", ".join(
        f"sum({a} * {b})" for a, b in itertools.product(_TERM_COLUMNS, repeat=2)
    )
    dot_products = steps.agg(F.expr(f"array({dot_products_sql})")).first()[0]
    gram = np.nan_to_num(np.array(dot_products, dtype=float)).reshape(
        len(_TERM_COLUMNS), -1
    )
    weights = _solve_min_residual_weights(gram)
    # The solution after k steps is the initial solution plus the first k residuals.
    update_weights = 1 - np.cumsum(weights)
    return steps.select(
        "node",
        (F.col("visits") + _weighted_sum(update_weights)).alias("visits"),
        _weighted_sum(weights).alias("residual"),
    )


def _solve_min_residual_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for the weights as a correction to the last step, which is kept if already optimal."""
    last_step = np.eye(len(gram))[-1]
    directions = np.eye(len(gram))[:-1] - last_step
    coefficients = np.linalg.lstsq(
        directions @ gram @ directions.T, -directions @ gram @ last_step
    )[0]
    return last_step + coefficients @ directions


def _weighted_sum(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{term} * {weight:.17e}" for term, weight in zip(_TERM_COLUMNS, weights)
        )
    )
