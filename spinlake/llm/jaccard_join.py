"""Jaccard similarity self-join of a corpus on word shingles.

Documents with identical shingle sets are deduplicated before the join. Chosen Path search groups
the sets into neighbourhoods of candidate matches, which are then verified by exact comparison.
Matching pairs are never emitted as rows: each task returns one count and one link per member.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spinlake.graph.components import connected_components
from spinlake.llm.buffers import iter_chunks, to_list_array
from spinlake.llm.chosen_path import SKETCH_COLUMNS, ChosenPath
from spinlake.llm.corpus import broadcast_if_small, document_texts, store
from spinlake.llm.link_counts import LinkCounter
from spinlake.llm.shingle_sets import minhash_signature, shingle_sets, sketch_signature
from spinlake.operators.frames import to_ddl
from spinlake.operators.joins import skew_join

# Each task compares two blocks. When sizing blocks, this many shingles count as one extra member.
_SHINGLES_PER_MEMBER = 1000
_SIGNATURE_SCHEMA = to_ddl(
    {
        "doc_id": "bigint",
        "set_key": "binary",
        "size": "bigint",
        "signature": "array<int>",
    }
    | dict.fromkeys(SKETCH_COLUMNS, "bigint")
)


def cluster_near_duplicates(
    documents: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_words: int = 5,
    block_members: int = 600,
) -> DataFrame:
    """Link documents with similarity of at least `search.threshold` and cluster them.

    Returns every document's `doc_id`, `class_id` (the smallest id in its connected component),
    `n_links` (the number of linked documents, including exact duplicates) and `kept` (true for one
    document per cluster). There are no false positives, and each link is found with probability at
    least `search.recall`.

    Words are split on whitespace and compared case-insensitively. Texts shorter than
    `shingle_words` words only match texts with the same words; null and empty texts form a single
    cluster. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = document_texts(documents)
    signatures = store(
        texts.mapInArrow(partial(_compute_signatures, shingle_words), _SIGNATURE_SCHEMA)
    )
    copy_counts = store(
        signatures.groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.max("size").alias("size"),
        )
    )
    duplicates = skew_join(
        signatures.select("doc_id", "set_key"),
        copy_counts.filter(F.col("copies") > 1).select(
            "set_key", F.col("doc_id").alias("original")
        ),
        ["set_key"],
    )
    duplicates = store(
        duplicates.filter(F.col("doc_id") != F.col("original")).drop("set_key")
    )
    search_input = signatures.drop("set_key", "size")
    deduplicated = store(
        search_input.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    )

    members = _assign_neighbourhoods(
        search.candidate_links(deduplicated), copy_counts, block_members
    )
    link_counter = LinkCounter(
        Fraction(search.threshold).limit_denominator(10**6), shingle_words
    )
    originals = store(
        _assign_clusters(copy_counts, link_counter.links(texts.join(members, "doc_id")))
    )
    propagated = skew_join(
        duplicates, originals.withColumnRenamed("doc_id", "original"), ["original"]
    )
    clusters = originals.unionByName(propagated.drop("original"))
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def _compute_signatures(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        signatures = [minhash_signature(shingles) for shingles in sets]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "set_key": [xxh3_128_digest(shingles) for shingles in sets],
                "size": [len(shingles) for shingles in sets],
                "signature": to_list_array(signatures),
                **dict(
                    zip(
                        SKETCH_COLUMNS,
                        np.stack([sketch_signature(sig) for sig in signatures], axis=1),
                    )
                ),
            }
        )


def _assign_neighbourhoods(
    candidates: DataFrame, copy_counts: DataFrame, block_members: int
) -> DataFrame:
    """Return each candidate's `neighbourhood`, `copies` and `load` (fraction of block capacity)."""
    components = connected_components(candidates).toDF("doc_id", "neighbourhood")
    roots = components.select(
        F.col("neighbourhood").alias("doc_id"), "neighbourhood"
    ).distinct()
    load = (1 + F.col("size") / _SHINGLES_PER_MEMBER) / block_members
    members = components.union(roots).join(copy_counts, "doc_id")
    return broadcast_if_small(
        store(members.select(*components.columns, "copies", load.alias("load")))
    )


def _assign_clusters(copy_counts: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links.select("doc_id", "root")).toDF("doc_id", "root")
    link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return (
        copy_counts.join(roots, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
