"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output, and the input table directory, which also
contains `labels` and `benchmark`. All but the last return documents with their schema unchanged.
Every stage treats null text as empty, drops rows without an id, merges rows that share an id,
and returns an empty result for empty input. The operators are defined in `spinlake.llm`.

Stages that send text to Python workers lower the session's Arrow batch size. The setting must stay
in effect until the caller has written the result, so stages leave it set and `run` restores it.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.llm.corpus import read_table, store, exclude_documents
from spinlake.llm.decontamination import find_contamination
from spinlake.llm.exact_dedup import find_exact_duplicates
from spinlake.llm.importance import resample_by_quality
from spinlake.llm.jaccard_join import cluster_near_duplicates
from spinlake.llm.queries import PIECE_MODEL_FILE, tokenizer_file
from spinlake.llm.sentence_pieces import encode_pieces, with_digests
from spinlake.session import application_session, shared_setting

# Keep batches small: each is copied several times off-heap, and executor threads retain the memory.
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "1m"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Blank documents are always dropped."""
    spark.conf.set(*_ARROW_BATCH_SIZE_CONF)
    sample = resample_by_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, sample.filter(~F.col("kept")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the smallest id."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    spark.conf.set(*_ARROW_BATCH_SIZE_CONF)
    return exclude_documents(docs, cluster_near_duplicates(docs).filter(~F.col("kept")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, source spans and round-trip digests."""
    spark.conf.set(*_ARROW_BATCH_SIZE_CONF)
    return with_digests(
        encode_pieces(docs, tokenizer_file(PIECE_MODEL_FILE), round_trip=True)
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with shared_setting(spark, *_ARROW_BATCH_SIZE_CONF):
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark in Parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    options = parser.parse_args()
    run(application_session(), options.tables).write.parquet(options.output)
