"""Exact deduplication using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.corpus import document_texts, store, semi_join_texts
from spinlake.operators.joins import skew_join


def collapse_whitespace(text_col: str) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces need no replacement."""
    return F.regexp_replace(text_col, r"\s\s+|[\x09-\x0D]", " ")


def find_exact_duplicates(documents: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Returns `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept` and `digest`, the
    SHA-256 of the normalized text. Null and empty texts form one group. Rows are deduplicated by
    id, and those with a null id are dropped.

    Documents are grouped by the first `hash_bytes` of the digest. Only those that share a hash are
    re-read to compare their bytes, so a collision never merges different texts. The comparison uses
    map-side aggregation: each task shuffles one copy of a text, regardless of group size.
    """
    texts = document_texts(documents)
    content_hash = F.substring("digest", 1, hash_bytes)
    hashed = store(_with_text_digest(texts).drop("text")).withColumn(
        "hash", content_hash
    )

    def get_texts_by_hash(hashes: DataFrame) -> DataFrame:
        members = skew_join(hashed, hashes, ["hash"], "left_semi")
        return _with_text_digest(semi_join_texts(texts, members)).withColumn(
            "hash", content_hash
        )

    groups = store(
        _group_identical_texts(get_texts_by_hash(_find_duplicate_hashes(hashed))).drop(
            "text"
        )
    )
    collisions = _find_duplicate_hashes(groups)
    if collisions.isEmpty():
        grouped = skew_join(hashed, groups, ["hash"], "left")
    else:
        colliding = store(get_texts_by_hash(collisions))
        by_text = skew_join(
            colliding, store(_group_identical_texts(colliding)), ["hash", "text"]
        )
        non_colliding = skew_join(hashed, collisions, ["hash"], "left_anti")
        grouped = skew_join(non_colliding, groups, ["hash"], "left").unionByName(
            by_text.drop("text")
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return store(df.groupBy("hash").count().filter(F.col("count") > 1).select("hash"))


def _with_text_digest(texts: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2("text", 256))
    return texts.withColumn("text", collapse_whitespace("text")).withColumn(
        "digest", digest
    )


def _group_identical_texts(members: DataFrame) -> DataFrame:
    return members.groupBy("hash", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
