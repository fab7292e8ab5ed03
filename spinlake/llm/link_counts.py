"""Exact link counts within arbitrarily large neighbourhoods of similar texts.

Neighbourhoods are compared block by block. For those that span multiple blocks, three pruning rules
resolve most pairs without a comparison. A shingle is private if it occurs in only one member.

- Jaccard distance is a metric, so members within half the maximum distance of a common centre are
  all linked. These are flagged `core`, and let large groups of near-duplicates run in linear time.
- Members are equivalent (the `twin_*` columns) if they have the same size and differ only in
  private shingles, such as documents generated from one template. They have the same similarity to
  every other member, so only one representative (`first`) is compared.
- A member is an outlier (`aloof`) if its private shingles account for more than half the allowed
  difference, as in distinct pages with a lot of shared boilerplate. No two outliers are linked.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spinlake.llm.buffers import iter_chunks
from spinlake.llm.corpus import broadcast_if_small, store
from spinlake.llm.shingle_sets import (
    union_components,
    pairwise_intersection_sizes,
    shingle_sets,
)
from spinlake.operators.joins import join_group_aggregates, skew_join
from spinlake.operators.ranking import top_per_group

_CENTRE_SAMPLE_SIZE = 15
_LINKS_SCHEMA = "doc_id bigint, links bigint, root bigint"
_PROFILE_SCHEMA = (
    "neighbourhood bigint, doc_id bigint, copies bigint, "
    "size bigint, core boolean, central binary, extras array<bigint>"
)

_ArrayOrColumn = np.ndarray | Column


class LinkCounter:
    """Counts links between members whose `width`-word shingle sets meet a Jaccard `threshold`.

    Member rows have `doc_id`, `text`, `neighbourhood`, `copies` (the number of documents the row
    represents) and `load` (the fraction of block capacity it uses).
    """

    def __init__(self, threshold: Fraction, width: int):
        self._threshold, self._width = threshold, width

    def links(self, members: DataFrame) -> DataFrame:
        """Return rows of `doc_id`, a partial `links` count and a `root` in the same component."""
        members = store(members)
        roles = self.roles(members)
        representatives = with_block_counts(members, roles)
        core_links = representatives.filter("core").select(
            "doc_id", F.col("core_size") - F.col("copies"), "core_root"
        )
        block_links = (
            block_pairs(representatives)
            .groupBy("neighbourhood", "low", "high")
            .applyInArrow(lambda table: self._compare(table), _LINKS_SCHEMA)
        )
        representative_links = store(block_links.union(core_links))
        return representative_links.union(
            _expand_duplicate_links(roles, representative_links)
        )

    def roles(self, members: DataFrame) -> DataFrame:
        """Classify the members of multi-block neighbourhoods for pruning.

        Each member gets `core` and `aloof` flags, plus the representative id (`first`) and total
        document count (`twin_copies`) of its equivalence group.
        """
        keyed = store(self._with_twin_key(store(self._profiles(members))))
        group_stats = keyed.groupBy("twin_key").agg(
            F.min("doc_id").alias("first"),
            F.sum("copies").alias("twin_copies"),
            F.count("*").alias("twins"),
        )
        return store(
            join_group_aggregates(
                keyed, store(group_stats), ["twin_key"], "twins"
            ).drop("twin_key")
        )

    def _profiles(self, members: DataFrame) -> DataFrame:
        """Profile each member of a multi-block neighbourhood against the neighbourhood's centre.

        `central` is a digest of the shingles shared with the centre, and `extras` lists the rest.
        The same small sample is replicated to every block, so all blocks compute the same centre.
        """
        sizes = members.groupBy("neighbourhood").agg(
            _block_count(F.col("load")).alias("blocks")
        )
        multi_block = skew_join(
            members, store(sizes.filter(F.col("blocks") > 1)), ["neighbourhood"]
        )
        order_by = [F.xxhash64("doc_id")]
        sample = top_per_group(
            multi_block, ["neighbourhood"], order_by, _CENTRE_SAMPLE_SIZE
        )
        columns = "neighbourhood", "doc_id", "copies", "text"
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        return (
            sample.select(
                *columns, block_ids.alias("block"), F.lit(True).alias("sampled")
            )
            .union(multi_block.select(*columns, _assign_block("blocks"), F.lit(False)))
            .groupBy("neighbourhood", "block")
            .applyInArrow(lambda block: self._against_centre(block), _PROFILE_SCHEMA)
        )

    def _with_twin_key(self, profiles: DataFrame) -> DataFrame:
        """Compute each member's equivalence key (`twin_key`) and outlier flag (`aloof`).

        Document frequencies come from an aggregation, so common shingles do not become hot keys.
        """
        private_shingles = (
            profiles.select(
                "neighbourhood", "doc_id", F.explode("extras").alias("shingle")
            )
            .groupBy("neighbourhood", "shingle")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("holders") == 1)
            .groupBy("doc_id")
            .agg(F.collect_list("shingle").alias("private"))
        )
        size = F.col("size")
        private = F.coalesce("private", F.array())
        matches_equivalent = _meets_threshold(
            size - F.size(private), size + F.size(private), self._threshold
        )
        key_fields = F.struct(
            "neighbourhood", "size", "central", F.array_except("extras", private)
        )
        return profiles.join(private_shingles, "doc_id", "left").select(
            "doc_id",
            "copies",
            "core",
            (~matches_equivalent).alias("aloof"),
            F.unhex(F.sha2(F.to_json(key_fields), 256)).alias("twin_key"),
        )

    def _against_centre(self, table: pa.Table) -> pa.Table:
        sets = self._sets(table)
        is_sampled = table["sampled"].to_numpy()
        sample_sets = [sets[i] for i in np.flatnonzero(is_sampled)]
        shingles, counts = np.unique(np.concatenate(sample_sets), return_counts=True)
        centre = shingles[2 * counts > len(sample_sets)]
        central = [np.intersect1d(s, centre, assume_unique=True) for s in sets]
        extras = [
            np.setdiff1d(s, centre, assume_unique=True).view(np.int64) for s in sets
        ]
        sizes, overlaps = (
            np.array([len(s) for s in set_list]) for set_list in (sets, central)
        )
        profiles = {
            **{name: table[name] for name in ("neighbourhood", "doc_id", "copies")},
            "size": sizes,
            "core": _meets_threshold(
                overlaps, sizes + len(centre) - overlaps, (1 + self._threshold) / 2
            ),
            "central": [xxh3_128_digest(s) for s in central],
            "extras": pa.array(extras, pa.list_(pa.int64())),
        }
        return pa.table(profiles).filter(~is_sampled)

    def _compare(self, table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, copies, block, other_block = (
            table[name].to_numpy() for name in ("doc_id", "copies", "block", "other")
        )
        sets = self._sets(table)
        sizes = np.array([len(s) for s in sets])
        overlaps = pairwise_intersection_sizes(sets)
        is_linked = _meets_threshold(
            overlaps, sizes[:, None] + sizes - overlaps, self._threshold
        )
        left, right = np.nonzero(is_linked & (other_block[:, None] == block))
        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = np.arange(len(ids))
        union_components(roots, left, right)
        return pa.table(
            {"doc_id": ids, "links": link_counts, "root": ids[roots]}
        ).filter(link_counts > 0)

    def _sets(self, table: pa.Table) -> list[np.ndarray]:
        chunks = iter_chunks(table.select(["text"]).to_batches())
        return [s for chunk in chunks for s in shingle_sets(chunk["text"], self._width)]


def with_block_counts(members: DataFrame, roles: DataFrame) -> DataFrame:
    """Return the representatives to compare, with their neighbourhood's block counts by role."""
    representatives = (
        members.join(broadcast_if_small(roles.drop("copies")), "doc_id", "left")
        .filter(F.col("doc_id") == F.coalesce("first", "doc_id"))
        .withColumn("copies", F.coalesce("twin_copies", "copies"))
        .fillna({"core": False, "aloof": False})
    )
    is_core = F.col("core")
    is_outlier = F.col("aloof")
    load = F.col("load")
    layout = representatives.groupBy("neighbourhood").agg(
        _block_count(F.when(is_core, load)).alias("core_blocks"),
        _block_count(F.when(~is_core & ~is_outlier, load)).alias("rim_blocks"),
        _block_count(F.when(is_outlier, load)).alias("aloof_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_size"),
        F.min(F.when(is_core, F.col("doc_id"))).alias("core_root"),
    )
    return skew_join(representatives, store(layout), ["neighbourhood"])


def block_pairs(representatives: DataFrame) -> DataFrame:
    """Replicate each member's row for every `other` block that its `block` is compared with.

    Blocks are numbered in the order core, rim (neither core nor outlier), outlier. All block pairs
    are compared except core-core and outlier-outlier.
    """
    is_core = F.col("core")
    is_outlier = F.col("aloof")
    rim_start = F.col("core_blocks")
    outlier_start = rim_start + F.col("rim_blocks")
    block = (
        F.when(is_core, _assign_block("core_blocks"))
        .when(is_outlier, outlier_start + _assign_block("aloof_blocks"))
        .otherwise(rim_start + _assign_block("rim_blocks"))
    )
    first_block = F.when(is_core, rim_start).otherwise(0)
    last_block = (
        outlier_start + F.when(is_outlier, 0).otherwise(F.col("aloof_blocks")) - 1
    )
    columns = "neighbourhood", "doc_id", "copies", "text"
    return (
        representatives.filter(first_block <= last_block)
        .select(
            *columns,
            block.alias("block"),
            F.explode(F.sequence(first_block, last_block)).alias("other")
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _expand_duplicate_links(
    roles: DataFrame, representative_links: DataFrame
) -> DataFrame:
    """Propagate each representative's links to the rest of its equivalence group.

    Members of a group are also linked to each other unless they are outliers.
    """
    equivalents = roles.filter(F.col("twin_copies") > F.col("copies"))
    intra_group_links = equivalents.filter(~F.col("aloof")).select(
        "doc_id", (F.col("twin_copies") - F.col("copies")).alias("links"), "first"
    )
    totals = representative_links.groupBy(F.col("doc_id").alias("first")).agg(
        F.sum("links").alias("links")
    )
    is_representative = F.col("doc_id") == F.col("first")
    group_totals = totals.filter(F.col("links") > 0).join(
        equivalents.filter(is_representative), "first", "left_semi"
    )
    propagated = skew_join(
        equivalents.filter(~is_representative), store(group_totals), ["first"]
    )
    return intra_group_links.union(propagated.select("doc_id", "links", "first"))


def _meets_threshold(
    overlap: _ArrayOrColumn, union_size: _ArrayOrColumn, threshold: Fraction
) -> _ArrayOrColumn:
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _block_count(load: Column) -> Column:
    return F.ceil(F.zeroifnull(F.sum(load)))


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_column))
