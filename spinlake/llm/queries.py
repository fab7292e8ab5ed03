"""Predefined queries that run corpus operators on a folder of tables, reporting text as digests."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.llm.capture_index import with_capture_numbers, build_capture_index
from spinlake.llm.corpus import read_table
from spinlake.llm.decontamination import find_contamination
from spinlake.llm.exact_dedup import find_exact_duplicates
from spinlake.llm.importance import resample_by_quality
from spinlake.llm.jaccard_join import cluster_near_duplicates
from spinlake.llm.licenses import find_licenses
from spinlake.llm.pii import detect_pii, listed, train_span_model
from spinlake.llm.pii_candidates import STRICT_KINDS
from spinlake.llm.sentence_pieces import encode_pieces, with_digests
from spinlake.llm.suffix_dedup import remove_repeated_substrings
from spinlake.llm.token_files import read_tokens, write_tokens
from spinlake.llm.warc import parse_page_id, read_warc, write_warc
from spinlake.storage.scratch import scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = (files(__package__) / "sql" / "exact_copies.sql").read_text(
    encoding="utf-8"
)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document digests of SentencePiece ids and decoded text, and source bytes covered."""
    documents = read_table(spark, folder, "documents")
    encoded_df = encode_pieces(
        documents, tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir), round_trip=True
    )
    source_bytes = F.zeroifnull(F.array_max("ends") - F.array_min("starts")).cast(
        "bigint"
    )
    return (
        with_digests(encoded_df)
        .withColumn("source_bytes", source_bytes)
        .drop("ids", "starts", "ends")
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log importance weight and whether quality resampling selected it."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return resample_by_quality(documents, labels).select("doc_id", "log_weight", "kept")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return find_licenses(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    return find_contamination(
        *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
    )


def packed_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's position and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER_FILE, tokenizer_dir)
    write_tokens(
        read_table(spark, folder, "documents"),
        output_dir,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    return (
        read_tokens(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and return their capture index."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), warc_dir)
    return with_capture_numbers(
        build_capture_index(read_warc(spark, warc_dir, payloads=False))
    ).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        "url_key",
        "position",
        "capture_number",
    )


def personal_data_report(documents: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Train a PII model, then report each document's strict span counts and all detected spans."""
    detections = detect_pii(documents, train_span_model(labelled_df))
    strict_spans = F.filter("spans", lambda span: span.strict)

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        F.sha2(listed(strict_spans), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
