"""Benchmark contamination detection using only DataFrame operations.

The longer a document, the lower its Jaccard similarity to an item that it contains, and the more
MinHash values it takes to find the item. Documents are therefore partitioned by size, as in Zhu
et al., "LSH Ensemble" (2016). Each partition gets a signature long enough for its upper bound, and
every item is sketched once per partition. Signatures use one-permutation hashing (Li et al., 2012),
whose cost does not grow with signature length.

Items often share boilerplate, such as "which of the following is true". These common shingles are
excluded from item sketches, or every document with the phrase would be a candidate for all of them.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.llm.corpus import document_texts, store, semi_join_texts
from spinlake.llm.shingles import min_count_for_fraction, shingle_hashes, shingles
from spinlake.operators.joins import skew_join

# Partition p holds documents of up to 2**p shingles. This bound covers the maximum array length.
_MAX_SIZE_PARTITION = 31
_ITEMS_PER_CHECK = 500


@dataclass(frozen=True)
class SearchPlan:
    """LSH search parameters. Size partition p has 2**(p + extra_bits) MinHash bins."""

    extra_bits: int
    containment: float
    miss_probability: float

    @classmethod
    def for_items(
        cls, overlap: int, containment: float, miss_probability: float
    ) -> "SearchPlan":
        """Choose the shortest signatures that detect `overlap` shared shingles in any partition."""
        for extra_bits in range(-_MAX_SIZE_PARTITION, 64 - _MAX_SIZE_PARTITION):
            plan = cls(extra_bits, containment, miss_probability)
            if (1 - plan._is_minimum) ** overlap <= miss_probability:
                return plan
        raise ValueError(f"no signature misses as rarely as {miss_probability}")

    def bands(self, overlap_fraction: Column) -> Column:
        """Return how many bins an item probes if a match has this fraction of its sketched set."""
        p_collide = (
            F.least(overlap_fraction, F.lit(self.containment)) * self._is_minimum
        )
        return F.ceil(math.log(self.miss_probability) / F.log1p(-p_collide)).cast("int")

    @property
    def _is_minimum(self) -> float:
        """Probability that a shingle is its bin's minimum, at the max union of 2**p/containment."""
        shingles_per_bin = 2.0**-self.extra_bits / self.containment
        return -math.expm1(-shingles_per_bin) / shingles_per_bin


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-4,
    index_rows_per_scan: int = 4_000_000,
    max_items_per_shingle: int = 16,
) -> DataFrame:
    """Find pairs in which a document has at least `containment` of a benchmark item's shingles.

    `benchmark` has `item_id` and `text`. Returns `doc_id`, `item_id` and the exact `containment`.
    The false negative rate is about `miss_probability` at the threshold and far lower above it.

    An item without words matches nothing. An item with fewer than `shingle_words` words matches
    only a document of exactly those words. Items are deduplicated, and `item_id` may be null.
    Documents are deduplicated by id, and those with a null id are dropped.

    The item index, about a dozen rows per item, is broadcast in blocks of roughly
    `index_rows_per_scan` rows. The corpus is scanned once per block; its shingles are never
    shuffled. Shingles in more than `max_items_per_shingle` items are treated as boilerplate: they
    count during verification, but are not indexed unless a match could be entirely boilerplate.
    """
    texts = document_texts(documents)
    items = store(_shingle_distinct_items(benchmark, shingle_words))
    pruned_items = store(
        _drop_common_shingles(items, containment, max_items_per_shingle)
    )
    min_overlap = pruned_items.agg(F.min("shared")).first()[0] or 1
    plan = SearchPlan.for_items(min_overlap, containment, miss_probability)

    index = store(_build_item_index(pruned_items, plan))
    num_scans = max(math.ceil(index.count() / index_rows_per_scan), 1)
    blocks = (
        index.filter(F.pmod("item", F.lit(num_scans)) == block)
        for block in range(num_scans)
    )
    signatures = _document_signatures(texts, plan, shingle_words)
    candidates = reduce(
        DataFrame.union, (store(_find_candidate_pairs(signatures, b)) for b in blocks)
    )
    scored_pairs = _exact_containment(texts, items, candidates, shingle_words)
    return scored_pairs.filter(F.col("containment") >= containment)


def _shingle_distinct_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    items = benchmark.select("item_id", F.col("text").cast("string")).dropna(
        subset="text"
    )
    shingled = items.distinct().select(
        F.xxhash64("item_id", "text").alias("item"),
        "item_id",
        F.array_distinct(shingles("text", shingle_words)).alias("shingles"),
        F.array_distinct(shingle_hashes("text", shingle_words)).alias("hashes"),
    )
    return shingled.filter(F.size("shingles") > 0)


def _drop_common_shingles(
    items: DataFrame, containment: float, max_items: int
) -> DataFrame:
    """Remove common shingles from each item's `hashes`, most frequent first, and sort the rest.

    A match requires `needed` shingles, at least `shared` of them among the remaining hashes.
    Fewer than `needed` are removed, so `shared` is always at least 1.
    """
    exploded = items.select("item", F.explode("hashes").alias("hash"))
    common = store(exploded.groupBy("hash").count().filter(F.col("count") > max_items))
    by_count = F.sort_array(F.collect_list(F.struct("count", "hash")), asc=False)[
        "hash"
    ]
    item_common = (
        skew_join(exploded, common, ["hash"])
        .groupBy("item")
        .agg(by_count.alias("stock"))
    )
    min_matches = F.greatest(
        min_count_for_fraction(F.size("hashes"), containment), F.lit(1)
    )
    excluded = F.slice(F.coalesce("stock", F.array()), 1, min_matches - 1)
    return items.join(item_common, "item", "left").select(
        "item",
        F.sort_array(F.array_except("hashes", excluded)).alias("hashes"),
        min_matches.alias("needed"),
        (min_matches - F.size(excluded)).alias("shared"),
    )


def _size_partition(size: Column) -> Column:
    return F.ceil(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def _minhash_signature(plan: SearchPlan) -> Column:
    """Return the minimum of the sorted `hashes` in each non-empty bin, binning by leading bits."""
    shift = 64 - F.greatest(F.col("partition") + plan.extra_bits, F.lit(1))

    def is_first_in_bin(value: Column, i: Column) -> Column:
        changed_bits = value.bitwiseXOR(F.get("hashes", i - 1))
        return (i == 0) | (
            F.call_function("shiftrightunsigned", changed_bits, shift) != 0
        )

    return F.filter("hashes", is_first_in_bin)


def _build_item_index(items: DataFrame, plan: SearchPlan) -> DataFrame:
    """Index each item's MinHash values, with a bitmask of the `partitions` that they probe.

    An item skips the partitions whose documents are too short to contain it.
    """
    min_partition = _size_partition(F.col("needed"))
    probes = F.explode(
        F.slice(
            _minhash_signature(plan), 1, plan.bands(F.col("shared") / F.size("hashes"))
        )
    )
    partition_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("partition")
    )
    return (
        items.withColumn(
            "partition",
            F.explode(F.sequence(min_partition, F.lit(_MAX_SIZE_PARTITION))),
        )
        .select("item", "partition", probes.alias("minhash"))
        .groupBy("minhash", "item")
        .agg(F.bit_or(partition_bit).alias("partitions"))
    )


def _document_signatures(
    texts: DataFrame, plan: SearchPlan, shingle_words: int
) -> DataFrame:
    hashes = F.sort_array(shingle_hashes("text", shingle_words))
    return (
        texts.select("doc_id", hashes.alias("hashes"))
        .withColumn("partition", _size_partition(F.size("hashes")))
        .select(
            "doc_id", "partition", F.explode(_minhash_signature(plan)).alias("minhash")
        )
    )


def _find_candidate_pairs(signatures: DataFrame, index: DataFrame) -> DataFrame:
    hits = signatures.join(F.broadcast(index), "minhash")
    return (
        hits.filter(F.bit_get("partitions", "partition") == 1)
        .select("doc_id", "item")
        .distinct()
    )


def _exact_containment(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute containment on the raw shingles, shingling each document once per candidate block."""
    item_rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("item")) - 1
    candidate_blocks = (
        skew_join(candidates, items.drop("hashes"), ["item"])
        .withColumn("block", F.floor(item_rank / _ITEMS_PER_CHECK))
        .groupBy("doc_id", "block")
        .agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
    )
    containment = F.size(F.array_intersect("shingles", "present")) / F.size("shingles")
    matched = F.array_intersect(
        shingles("text", shingle_words), F.flatten("items.shingles")
    )
    return (
        semi_join_texts(texts, candidates.select("doc_id").distinct())
        .join(candidate_blocks, "doc_id")
        .select("doc_id", "items", matched.alias("present"))
        .select("doc_id", "present", F.inline("items"))
        .select("doc_id", "item_id", containment.alias("containment"))
    )
