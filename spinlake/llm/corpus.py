"""Corpus table access and DataFrame helpers shared by all corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.operators.ranking import top_per_group
from spinlake.operators.sizes import fits_broadcast, ensure_parallelism
from spinlake.session import shared_setting
from spinlake.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null key, keeping the row whose JSON representation sorts first.

    Only the key column is shuffled unless duplicates exist.
    """
    non_null = df.filter(F.col(key).isNotNull())
    if non_null.select(key).groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null
    packed = non_null.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    return top_per_group(packed, ["key"], [F.to_json("row")], 1).select("row.*")


def document_texts(documents: DataFrame) -> DataFrame:
    """Return a non-null `doc_id` and `text` for each document, deduplicated by id."""
    texts = deduplicate_by_key(documents).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return ensure_parallelism(texts, "doc_id")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files."""
    with shared_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a materialized lookup if its measured size fits, to avoid shuffling the texts."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def semi_join_texts(texts: DataFrame, selected: DataFrame) -> DataFrame:
    """Semi-join `texts` with `selected`, projected to `doc_id` to make a broadcast more likely."""
    return texts.join(
        broadcast_if_small(store(selected.select("doc_id"))), "doc_id", "left_semi"
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `documents` and anti-join with `excluded` on `doc_id`, keeping all columns."""
    deduplicated = deduplicate_by_key(documents)
    ids = broadcast_if_small(store(excluded.select("doc_id")))
    return deduplicated.join(ids, deduplicated["doc_id"] == ids["doc_id"], "left_anti")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without lambdas inside `func` re-evaluating `value` per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
