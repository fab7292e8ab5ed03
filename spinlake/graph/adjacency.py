"""Cached, pre-partitioned edges for iterative message-passing algorithms."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.operators.frames import cached
from spinlake.operators.sizes import fits_broadcast, large_group_condition
from spinlake.session import shuffle_partitions
from spinlake.storage.scratch import materialize

HUB_DEGREE = 20_000
HUB_SALT_BUCKETS = 256

_MIN_EDGES_PER_TASK = 100_000
_MAX_EDGES_PER_TASK = 4_000_000

EdgeJoin = Callable[[DataFrame], DataFrame]


def cached_adjacency(
    edges: DataFrame, nodes: DataFrame, hub_degree: int = HUB_DEGREE, sends: int = 1
) -> AbstractContextManager[EdgeJoin]:
    """Yield a function that joins a DataFrame like `nodes` to the edges on `node` = `source`.

    The edges are materialized, partitioned once and cached, so no call reshuffles them and blocks
    lost with an executor are recovered from storage. The nodes are broadcast only if the driver
    can handle it for the expected number of joins, `sends`.
    """
    edges = materialize(edges)
    edge_count = edges.count()
    tasks = min(
        shuffle_partitions(edges.sparkSession), 1 + edge_count // _MIN_EDGES_PER_TASK
    )
    if fits_broadcast(nodes, sends):
        return _partition_by_target(edges, tasks, max(hub_degree, edge_count // tasks))
    # Each task shuffles one partial sum per target, so fewer, larger tasks minimize shuffle volume.
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    return _partition_by_source(
        edges,
        max(min(tasks, num_cores), 1 + edge_count // _MAX_EDGES_PER_TASK),
        hub_degree,
    )


@contextmanager
def _partition_by_target(
    edges: DataFrame, tasks: int, hub_degree: int
) -> Iterator[EdgeJoin]:
    """Partition edges by target and broadcast the nodes, so aggregating by target needs no shuffle.

    A target with more edges than one task's share is salted across partitions. In that case only
    partial sums are shuffled.
    """
    is_hub = (
        large_group_condition(edges, ["target"], above=hub_degree)
        if tasks > 1
        else None
    )
    salt_cols = (
        []
        if is_hub is None
        else [F.when(is_hub, F.pmod(F.hash("source"), F.lit(8 * tasks)))]
    )
    with cached(edges.repartition(tasks, "target", *salt_cols)) as cached_edges:
        yield lambda nodes: cached_edges.join(F.broadcast(_as_sources(nodes)), "source")


@contextmanager
def _partition_by_source(
    edges: DataFrame, tasks: int, hub_degree: int
) -> Iterator[EdgeJoin]:
    """Shuffle the nodes to the edges, salting each hub's edges and replicating its row per salt."""
    is_hub = large_group_condition(edges, ["source"], above=hub_degree)
    num_salts = (
        F.lit(1) if is_hub is None else F.when(is_hub, HUB_SALT_BUCKETS).otherwise(1)
    )
    salted_edges = edges.withColumn("shard", F.pmod(F.hash("target"), num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    with cached(salted_edges.repartition(tasks, "source", "shard")) as cached_edges:

        def join_edges(nodes: DataFrame) -> DataFrame:
            replicated_nodes = _as_sources(nodes).withColumn("shard", all_salts)
            return cached_edges.join(
                replicated_nodes.hint("shuffle_hash"), ["source", "shard"]
            )

        yield join_edges


def _as_sources(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("node", "source")
