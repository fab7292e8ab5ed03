"""Detect genre-like artist communities from shared sessions with the Louvain method.

Artists and sessions form a bipartite graph with an edge between each session and the artists it
plays, so the graph grows with the number of plays rather than pairs of plays. Each node starts in
its own community and repeatedly moves to the neighbouring community with the highest modularity
gain, where its edge weight most exceeds that expected in a random graph. This null model keeps
popular artists from merging all artists into one community, and the number of communities follows
from the data. The communities are then contracted into the nodes of a smaller graph, where the same
process merges fragments of a genre.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.graph.adjacency import EdgeJoin, cached_adjacency
from spinlake.operators.frames import symmetrize_pairs
from spinlake.operators.joins import skew_join
from spinlake.operators.numbering import Numbering
from spinlake.sources.events import SESSION_KEY, filter_session_events, plays
from spinlake.storage.scratch import materialize

# If all nodes moved at once, two neighbours could swap communities indefinitely.
_MOVE_PERCENT = 75

# Smaller gains count as no improvement. Modularity is at most 1, so this guarantees termination.
_MIN_MODULARITY_GAIN = 0.005
# Concurrent moves can conflict, so a level ends only after several sweeps without improvement.
_MAX_STALLED_SWEEPS = 2


def artist_communities(events: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each played artist with their play count, `community` and community size.

    A community is named after its most played artist. An artist who shares no session forms a
    singleton community. A higher `resolution` gives smaller communities.
    """
    artist_ids = Numbering(plays(events), "artist")
    labels = detect_communities(
        _build_artist_session_edges(events, artist_ids), resolution
    )
    artists = materialize(
        artist_ids.entries.join(labels.toDF("id", "label"), "id", "left")
        .select("value", "count", F.coalesce("label", "id"))
        .toDF("artist", "plays", "label")
    )
    communities = artists.groupBy("label").agg(
        F.min(F.struct(-F.col("plays"), "artist"))["artist"].alias("community"),
        F.count("*").alias("community_size"),
    )
    return skew_join(artists, communities, ["label"]).select(
        "artist", "community", "community_size", "plays"
    )


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a `community` to each `node`, given weighted edges in both directions."""
    labels, has_improved = _move_nodes(edges, resolution)
    if not has_improved:
        return labels
    merged_labels = detect_communities(_contract_graph(edges, labels), resolution)
    relabelled = skew_join(
        labels, merged_labels.toDF("community", "merged"), ["community"]
    )
    return materialize(relabelled.select("node", F.col("merged").alias("community")))


def _build_artist_session_edges(events: DataFrame, artist_ids: Numbering) -> DataFrame:
    """Build edges between artists and their sessions. Session ids are negative hashes of the key."""
    session_id = F.xxhash64(*SESSION_KEY).bitwiseOR(-(2**63)).alias("session")
    memberships = artist_ids.encode(
        filter_session_events(plays(events)).select(session_id, "artist"), "artist"
    )
    edges = materialize(memberships.distinct()).toDF("source", "target")
    return symmetrize_pairs(edges, "source", "target").withColumn(
        "weight", F.lit(1).cast("bigint")
    )


def _move_nodes(edges: DataFrame, resolution: float) -> tuple[DataFrame, bool]:
    """Move nodes until convergence; return their communities and whether modularity improved."""
    degrees = materialize(edges.groupBy("target").agg(F.sum("weight").alias("degree")))
    nodes = degrees.select("target", "degree", "target").toDF(
        "node", "degree", "community"
    )
    total_degree = degrees.agg(F.sum("degree")).first()[0]
    if not total_degree:
        return nodes.drop("degree"), False
    neighbour_edges = skew_join(
        edges.filter(F.col("source") != F.col("target")), degrees, ["target"]
    )
    # A zero-weight self-loop passes each node its own current community.
    self_loops = degrees.withColumns({"source": F.col("target"), "weight": F.lit(0)})
    best_assignment = nodes
    best_modularity = -math.inf
    last_improved_sweep = 0
    with cached_adjacency(neighbour_edges.unionByName(self_loops), nodes) as join_edges:
        for sweep in itertools.count():
            updated_nodes = materialize(
                _run_sweep(nodes, join_edges, resolution / total_degree, sweep)
            )
            modularity, potential_modularity = updated_nodes.agg(
                F.sum("gain") / total_degree, F.sum("best") / total_degree
            ).first()
            if modularity > best_modularity:
                last_improved_sweep = (
                    sweep
                    if modularity > best_modularity + _MIN_MODULARITY_GAIN
                    else last_improved_sweep
                )
                best_assignment, best_modularity = nodes, modularity
            if (
                potential_modularity - modularity < _MIN_MODULARITY_GAIN
                or sweep - last_improved_sweep >= _MAX_STALLED_SWEEPS
            ):
                return (
                    best_assignment.select("node", "community"),
                    last_improved_sweep > 0,
                )
            nodes = updated_nodes


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each community into one node. Edges within a community become a self-loop."""
    for endpoint in ("source", "target"):
        labelled = skew_join(edges, labels.toDF(endpoint, "community"), [endpoint])
        edges = labelled.withColumn(endpoint, F.col("community")).drop("community")
    return materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _run_sweep(
    nodes: DataFrame, join_edges: EdgeJoin, null_model_scale: float, sweep: int
) -> DataFrame:
    """Move a sample of nodes to their best community; ties favour the current community.

    `gain` is a node's modularity contribution before the moves, and `best` is the most it could
    contribute if it moved alone. In the first sweep, nodes move only to a higher community id,
    which prevents swaps.
    """
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    candidates = (
        join_edges(skew_join(nodes.select("node", "community"), volumes, ["community"]))
        .groupBy(F.col("target").alias("node"), "degree", "community", "volume")
        .agg(
            F.sum("weight").alias("links"),
            F.max(F.col("source") == F.col("target")).alias("own"),
        )
    )
    degree, is_current = F.col("degree"), F.col("own")
    volume_without_node = F.col("volume") - F.when(is_current, degree).otherwise(0)
    gain = F.col("links") - degree * null_model_scale * volume_without_node
    best_label = F.max(F.struct(gain, is_current, "community"))["community"]
    current_label = F.max(F.when(is_current, F.col("community")))
    is_sampled = F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(100)) < _MOVE_PERCENT
    return candidates.groupBy("node", "degree").agg(
        F.when(is_sampled if sweep else best_label > current_label, best_label)
        .otherwise(current_label)
        .alias("community"),
        F.max(F.when(is_current, gain)).alias("gain"),
        F.max(gain).alias("best"),
    )
