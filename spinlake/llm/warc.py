"""Write web pages to WARC archives with payload deduplication, and read WARC archives."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spinlake.llm.buffers import iter_chunks
from spinlake.llm.corpus import broadcast_if_small, deduplicate_by_key, store
from spinlake.llm.task_files import (
    new_file,
    iter_open_files,
    list_stored_files,
    require_empty_folder,
)
from spinlake.llm.warc_format import (
    PAGE_URN_PREFIX,
    members,
    build_page_record,
    parse_capture,
)
from spinlake.operators.joins import skew_join

_TEXT_FIELDS = (
    "record_id",
    "record_type",
    "url",
    "date",
    "refers_to",
    "payload_digest",
    "file",
)
_CAPTURE_SCHEMA = pa.schema(
    [(name, pa.string()) for name in _TEXT_FIELDS]
    + [(name, pa.int64()) for name in ("payload_bytes", "offset", "length")]
)
_BYTES_PER_BATCH = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new or empty folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes
    a response record and its duplicates become revisits. Archives roll over at `archive_bytes`.

    Null html is written as an empty payload, and a null or empty URL as `about:blank`. A missing
    `captured_at` timestamp defaults to 1970-01-01. Rows with a null `page_id` are dropped and the
    rest are deduplicated by `page_id`. Empty input produces no archives.
    """
    uri = require_empty_folder(pages.sparkSession, folder)
    epoch_seconds = (
        F.lit(0) if captured_at is None else F.zeroifnull(F.unix_seconds(captured_at))
    )
    captures = deduplicate_by_key(pages, "page_id").select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        epoch_seconds.alias("seconds"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    revisits = broadcast_if_small(store(_find_revisits(captures, min_revisit_bytes)))
    # Sort so that a retried task writes identical archives.
    records = captures.join(revisits, "page_id", "left").sortWithinPartitions("page_id")
    archives = records.mapInArrow(
        partial(_write_archives, uri, archive_bytes), "name string"
    )
    archives.write.parquet(f"{folder}/_archives")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read responses and revisits from a folder of `.warc.gz` files on any Spark-supported storage.

    Returns `record_id`, `record_type`, `url`, `date`, `refers_to`, `payload_digest` (hex SHA-1),
    `payload_bytes`, the record's `file`, `offset` and `length`, and `payload` if `payloads` is set.
    Revisit records have the digest and size of the original payload, but a null `payload`.
    """
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _CAPTURE_SCHEMA
    )
    read_partition = partial(_read_archives, schema)
    return list_stored_files(spark, folder, "*.warc.gz").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by `write_warc`; return null for other ids."""
    return F.regexp_extract(record_id, rf"^{PAGE_URN_PREFIX}(-?\d+)$", 1).try_cast(
        "bigint"
    )


def _find_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map each duplicate page to its `original`. Uses SHA-256, as SHA-1 collisions can be forged."""
    candidates = captures.where(F.length("payload") >= min_revisit_bytes)
    hashed = store(candidates.withColumn("payload", F.unhex(F.sha2("payload", 256))))
    original = F.max(F.struct("page_id", "url", "seconds")).alias("original")
    originals = (
        hashed.groupBy("payload")
        .agg(original, F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    duplicates = skew_join(
        hashed.select("page_id", "payload"), store(originals), ["payload"]
    )
    return duplicates.where(F.col("page_id") < F.col("original.page_id")).select(
        "page_id", "original"
    )


def _write_archives(
    uri: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
    )
    for first_page in pages:
        filename = f"pages-{first_page['page_id']:020d}.warc.gz"
        bytes_written = 0
        with new_file(uri, filename) as archive:
            for page in chain([first_page], pages):
                bytes_written += archive.write(
                    build_page_record(page, page["original"])
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch({"name": [filename]})


def _read_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, file in iter_open_files(batches):
        for offset, length, record in members(file):
            if capture := parse_capture(record):
                rows.append(
                    capture
                    | {"file": archive["name"], "offset": offset, "length": length}
                )
                buffered_bytes += len(record)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
