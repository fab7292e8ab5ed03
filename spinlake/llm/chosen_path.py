"""Candidate generation for the chosen-path similarity join.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Sets are
embedded as MinHash signatures, so all have the same number of tokens. A run starts with all sets in
one bucket. Each bucket samples tokens and assigns the sets containing each one to a child bucket,
at a rate such that a pair at the threshold collides in one child bucket on average. Small buckets
are searched by brute force, and runs are repeated until the target recall is reached.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.llm.buffers import iter_chunks, offsets_of
from spinlake.llm.corpus import broadcast_if_small, store
from spinlake.llm.shingle_sets import (
    SIGNATURE_SIZE,
    union_components,
    iter_pairs_in_ranges,
)
from spinlake.operators.joins import skew_join

SKETCH_COLUMNS = ("low_0", "low_1", "high_0", "high_1")

# The first runs are planned for this depth. If buckets need more splits, more runs are added.
_BASE_DEPTH = 4
# Fraction of the false negative budget allocated to comparing sketches instead of full sets.
_SKETCH_SHARE = 0.1
_MEMBERS_PER_CHUNK = 8192


@dataclass(frozen=True)
class ChosenPath:
    """A search that connects a pair of similarity `threshold` with probability `recall` or more."""

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 1000

    def __post_init__(self):
        if not (
            0.2 <= self.threshold <= 1
            and 0 < self.recall <= 1 - 1e-9
            and self.bucket_limit
        ):
            raise ValueError(
                f"{self} needs a threshold from 0.2 to 1 and a recall below 1"
            )

    def candidate_links(self, sets: DataFrame) -> DataFrame:
        """Return an edge list of ids that connects similar sets and is small enough to store.

        `sets` must be materialized and have `doc_id`, `signature` and the `SKETCH_COLUMNS`.
        """
        links, depths = [], []
        while num_runs := self.runs_needed(depths):
            run_links, depth = self._run(
                sets, range(len(depths), len(depths) + num_runs)
            )
            links.append(run_links)
            depths += [depth] * num_runs
        return reduce(DataFrame.union, links)

    def runs_needed(self, depths: list[int]) -> int:
        """Return how many more runs the target recall requires, given completed runs' depths."""
        num_runs = 0
        while (
            self.recall_after(depths + (depths[-1:] or [_BASE_DEPTH]) * num_runs)
            < self.recall
        ):
            num_runs += 1
        return num_runs

    def recall_after(self, depths: list[int]) -> float:
        """Return the probability that a threshold pair collides and passes the sketch filter."""
        match_counts = np.arange(SIGNATURE_SIZE + 1)
        p_collide = [np.ones(len(match_counts))]
        for _ in range(max(depths, default=0)):
            p_collide.append(
                1 - (1 - self._sampling_rate * p_collide[-1]) ** match_counts
            )
        p_any_run = 1 - math.prod(
            (1 - p_collide[depth] for depth in depths), start=p_collide[0]
        )
        return float(_agreement_pmf(self.threshold) @ p_any_run) - self._sketch_misses

    @property
    def _sampling_rate(self) -> float:
        return 1 / (self.threshold * SIGNATURE_SIZE)

    @property
    def _sketch_misses(self) -> float:
        return (1 - self.recall) * _SKETCH_SHARE

    @property
    def _most_differences(self) -> int:
        """Maximum Hamming distance of similar sketches. Unequal values collide 1/4 of the time."""
        cdf = np.cumsum(_agreement_pmf(self.threshold + (1 - self.threshold) / 4))
        return SIGNATURE_SIZE - int(np.searchsorted(cdf, self._sketch_misses))

    def _run(self, sets: DataFrame, run_ids: range) -> tuple[DataFrame, int]:
        """Execute a batch of runs and return their links and the split depth reached.

        Splitting cannot shrink a cluster of near duplicates, so each oversized bucket gets a pivot.
        Members similar to it are linked to it and marked `settled`, and need not be compared with
        each other. A bucket is split until at most `bucket_limit` members are unsettled (`loose`).
        """
        root_paths = F.explode(F.lit(list(run_ids)).cast("array<bigint>"))
        members = sets.select(
            "*", root_paths.alias("path"), F.lit(False).alias("settled")
        )
        needs_split = F.zeroifnull("loose") > self.bucket_limit
        pivot_links, leaves = [], []
        while True:
            children = store(self._split(members))
            large_buckets = store(self._large_buckets(children))
            leaves.append(
                skew_join(children, large_buckets, ["path"], "left").filter(
                    ~needs_split
                )
            )
            if large_buckets.filter(needs_split).isEmpty():
                break
            with_pivots = store(
                self._settle(children, large_buckets.filter(needs_split))
            )
            pivot_links.append(with_pivots.filter("settled").select("doc_id", "pivot"))
            members = sets.join(broadcast_if_small(with_pivots.drop("pivot")), "doc_id")
        leaf_links = self._brute_force(reduce(DataFrame.union, leaves))
        return store(reduce(DataFrame.union, pivot_links, leaf_links).distinct()), len(
            leaves
        )

    def _split(self, members: DataFrame) -> DataFrame:
        """Split buckets by sampling on the hash of path and token, which becomes the child `path`.

        About 1% of tokens are sampled, and only those are exploded into rows.
        """
        hash_cutoff = round(self._sampling_rate * 2**32)
        paths = F.transform("signature", lambda token, i: F.xxhash64("path", i, token))
        sampled = F.filter(
            paths, lambda path: path.bitwiseAND(0xFFFFFFFF) < hash_cutoff
        )
        return members.select(
            F.explode(sampled).alias("path"), "doc_id", "settled", *SKETCH_COLUMNS
        )

    def _large_buckets(self, members: DataFrame) -> DataFrame:
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"),
            F.count_if(~F.col("settled")).alias("loose"),
            F.min_by("doc_id", F.xxhash64("path", "doc_id")).alias("pivot"),
        )
        return buckets.filter(F.col("size") > self.bucket_limit)

    def _settle(self, members: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return the members of `buckets` with their `pivot`, marked `settled` if similar to it."""
        pivot_ids = broadcast_if_small(
            buckets.select("path", F.col("pivot").alias("doc_id"))
        )
        pivots = members.join(pivot_ids, ["path", "doc_id"], "left_semi").select(
            "path",
            F.col("doc_id").alias("pivot"),
            F.struct(*SKETCH_COLUMNS).alias("pivot_sketch"),
        )
        low_0, low_1, high_0, high_1 = (
            F.col(name).bitwiseXOR(F.col("pivot_sketch")[name])
            for name in SKETCH_COLUMNS
        )
        distance = F.bit_count(low_0.bitwiseOR(high_0)) + F.bit_count(
            low_1.bitwiseOR(high_1)
        )
        is_settled = (distance <= self._most_differences).alias("settled")
        with_pivots = skew_join(members, store(pivots), ["path"])
        return with_pivots.select("path", "doc_id", "pivot", is_settled)

    def _brute_force(self, leaves: DataFrame) -> DataFrame:
        """Compare sketches pairwise. Large leaves replicate loose members to each settled block."""
        n_blocks = F.greatest(
            F.ceil((F.col("size") - F.col("loose")) / self.bucket_limit), F.lit(1)
        )
        hash_block = F.array(F.pmod(F.xxhash64("doc_id"), n_blocks))
        blocks = F.when(F.col("settled"), hash_block).otherwise(
            F.sequence(F.lit(0), n_blocks - 1)
        )
        member = F.struct("doc_id", *SKETCH_COLUMNS)
        return (
            leaves.withColumn("block", F.explode(blocks))
            .groupBy("path", "block")
            .agg(
                F.collect_list(F.when(~F.col("settled"), member)).alias("loose"),
                F.collect_list(F.when(F.col("settled"), member)).alias("settled"),
            )
            .select(
                F.concat("loose", "settled").alias("members"),
                F.size("loose").alias("loose"),
            )
            .filter((F.size("members") > 1) & (F.col("loose") > 0))
            .mapInArrow(
                partial(_link_bucket_members, self._most_differences),
                "doc_id bigint, root bigint",
            )
        )


def _agreement_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching positions, for match probability `p`."""
    n = SIGNATURE_SIZE
    return np.array(
        [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
    )


def _link_bucket_members(
    most_differences: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find connected components of similar sketches and link each non-root member to its root.

    Buckets list `loose` members first. Pairs of settled members are already connected and skipped.
    """
    for chunk in iter_chunks(batches, "members", _MEMBERS_PER_CHUNK):
        sizes = chunk["members"].value_lengths().to_numpy()
        doc_ids, *sketch_words = (
            field.to_numpy() for field in chunk["members"].flatten().flatten()
        )
        ids, nodes = np.unique(doc_ids, return_inverse=True)
        roots = np.arange(len(ids))
        for left, right in iter_pairs_in_ranges(
            offsets_of(sizes)[:-1], sizes, chunk["loose"].to_numpy()
        ):
            low_0, low_1, high_0, high_1 = (
                word[left] ^ word[right] for word in sketch_words
            )
            distances = np.bitwise_count((low_0 | high_0).view(np.uint64))
            distances += np.bitwise_count((low_1 | high_1).view(np.uint64))
            is_similar = distances <= most_differences
            union_components(roots, nodes[left[is_similar]], nodes[right[is_similar]])
        yield pa.record_batch({"doc_id": ids, "root": ids[roots]}).filter(
            ids[roots] < ids
        )
