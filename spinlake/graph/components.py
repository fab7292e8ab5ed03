"""Connected components, and entity resolution of artist ids by shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.text import lower_case
from spinlake.functions.values import is_non_empty
from spinlake.operators.frames import symmetrize_pairs
from spinlake.operators.joins import skew_join
from spinlake.storage.scratch import materialize


def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Group artist ids transitively linked by a shared name, ignoring case and surrounding spaces."""
    valid_catalog = catalog.filter(is_non_empty("artist_id"))
    normalized_name = lower_case(F.trim("artist_name")).alias("name")
    raw_names = valid_catalog.select("artist_id", "artist_name").distinct()
    names = materialize(raw_names.select("artist_id", normalized_name)).filter(
        is_non_empty("name")
    )
    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    min_ids = names.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    members = connected_components(skew_join(names, min_ids, ["name"]).drop("name"))
    members = members.toDF("artist_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    artist_groups = (
        valid_catalog.select("artist_id")
        .distinct()
        .join(members, "artist_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "artist_id"))
    )
    return skew_join(artist_groups, group_sizes, ["group_id"], "left").select(
        "artist_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `edges` must have two node columns. Alternating large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014) converge in a number of iterations
    logarithmic in the path length, and never increase the edge count.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    root_edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(root_edges):
        root_edges = materialize(_small_star(materialize(_large_star(root_edges))))
    return root_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    redirected = skew_join(edges, min_roots, ["node"]).select(source_node, "smallest")
    return redirected.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    has_root = F.max(F.col("root") < F.col("node"))
    has_extra_edges = (has_root & (F.count("*") > 1)).alias("tangled")
    return (
        symmetrize_pairs(edges, "node", "root")
        .groupBy("node")
        .agg(has_extra_edges)
        .filter("tangled")
        .isEmpty()
    )
