"""Pages round-trip through WARC files, and the merged index matches a full sort of the captures."""

import gzip
import random
from collections import Counter
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinlake.llm import loser_tree, queries
from spinlake.llm.capture_index import (
    with_capture_numbers,
    build_capture_index,
    url_key,
)
from spinlake.llm.warc import parse_page_id, read_warc, write_warc
from spinlake.llm.warc_format import members, build_page_record, parse_capture
from tests.comparison import as_tuples, assert_rows
from tests.llm.corpora import collect_by_id, create_edge_case_corpus, generate_text

SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def brute_force(pages):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    last_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    for page_id, payload in payloads.items():
        refers_to = (
            last_id_by_payload[payload]
            if len(payload) >= 1000 and last_id_by_payload[payload] != page_id
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        yield page_id, len(payload), sha1(payload).hexdigest(), record_type, refers_to


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    # Synthetic injection cases: a page that mimics a WARC record and a URL that mimics a header.
    fake_record = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    url = F.when(F.col("page_id") > 0, "http://example.com/a b\r\nWARC-Type: revisit")
    documents, texts = create_edge_case_corpus(
        spark, ["é" * 500, "x" * 999, generate_text(1, 400)] * 3 + [fake_record]
    )
    pages = documents.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    ).withColumn("url", url)
    output_dir = tmp_path / "a folder"
    write_warc(pages, str(output_dir), archive_bytes=2000)

    id_columns = {
        "page_id": parse_page_id("record_id"),
        "refers_to": parse_page_id("refers_to"),
    }
    captures = read_warc(spark, str(output_dir)).withColumns(id_columns)
    assert_rows(captures.select(*SUMMARY_COLUMNS), list(brute_force(texts)))
    captures_by_id = collect_by_id(captures, "page_id")
    assert len({row["file"] for row in captures_by_id.values()}) > 3
    assert (
        captures_by_id[0]["url"] == "about:blank"
        and captures_by_id[0]["date"] == "1970-01-01T00:00:00Z"
    )
    assert (
        captures_by_id[1]["url"] == "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"
    )
    for page_id, row in captures_by_id.items():
        assert (
            captures_by_id[row["refers_to"] or page_id]["payload"]
            == texts[page_id].encode()
        )
        member = (output_dir / row["file"]).read_bytes()[row["offset"] :][
            : row["length"]
        ]
        assert f"WARC-Record-ID: <{row['record_id']}>\r\n".encode() in gzip.decompress(
            member
        )


def test_spark_only_filesystem_supports_reads_but_not_writes(spark, tmp_path, mounted):
    rows = [
        (seed, "http://example.com/", generate_text(seed, 30)) for seed in range(10)
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    write_warc(pages, str(tmp_path / "crawl"))
    captures = read_warc(spark, f"{mounted}/crawl")
    assert_rows(captures.select("payload"), [(html.encode(),) for *_, html in rows])
    with pytest.raises(OSError, match="cannot open"):
        write_warc(pages, f"{mounted}/another")


def test_corrupt_archives_raise():
    page = {
        "page_id": 1,
        "url": "http://example.com/",
        "seconds": 0,
        "payload": b"<p>right</p>",
    }
    record = build_page_record(page, None)
    # The record is corrupted on purpose.
    with pytest.raises(ValueError, match="ends inside"):
        list(members(pa.BufferReader(record + record[:-9])))
    with pytest.raises(ValueError, match="digest"):
        parse_capture(gzip.decompress(record).replace(b"right", b"wrong"))
    with pytest.raises(ValueError, match="exactly one"):
        parse_capture(gzip.decompress(record + record))


def test_non_capture_records_are_skipped():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0" + b"\r\n" * 4
    assert parse_capture(record) is None


def test_loser_tree_merges_any_number_of_sorted_runs():
    rng = random.Random(0)
    for count in range(20):
        runs = [
            sorted(rng.choices("abcdefg", k=rng.randrange(9))) for _ in range(count)
        ]
        assert list(loser_tree.merge(list(map(iter, runs)))) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://User@WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.net/a b?": "net,example)/a%20b",
        None: ")/",
    }
    row = (
        spark.range(1)
        .select(*(url_key(F.lit(url).cast("string")) for url in expected_keys))
        .first()
    )
    assert list(row) == list(expected_keys.values())


@pytest.mark.parametrize("page_lines", [1, 7])
def test_index_sorts_and_numbers_captures_across_runs_and_ranges(
    spark, tmp_path, page_lines
):
    row_id = F.col("id")
    subdomain = F.when(row_id % 2 == 0, "hot").otherwise(
        F.concat(F.lit("é"), row_id % 37)
    )
    pages = spark.range(900, numPartitions=5).select(
        row_id.alias("page_id"),
        F.format_string("http://%s.example.com/", subdomain).alias("url"),
        F.lit("<p>").alias("html"),
        F.timestamp_seconds(F.nullif(row_id * 7919 % 200, F.lit(3)) * 86_000).alias(
            "seen"
        ),
    )
    write_warc(pages, str(tmp_path), captured_at=F.col("seen"))
    captures = read_warc(spark, str(tmp_path), payloads=False)
    index = (
        with_capture_numbers(build_capture_index(captures, page_lines))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in index] == list(range(1, 901))
    sort_keys = [(row.url_key, row.timestamp, row.record_id) for row in index]
    assert sort_keys == sorted(set(sort_keys))
    totals = Counter(row.url_key for row in index)
    running_counts = Counter()
    for row in index:
        running_counts[row.url_key] += 1
        assert (row.capture_number, row.n_captures) == (
            running_counts[row.url_key],
            totals[row.url_key],
        )


def test_empty_input_produces_empty_index(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    write_warc(pages, str(tmp_path))
    assert with_capture_numbers(
        build_capture_index(read_warc(spark, str(tmp_path)))
    ).isEmpty()


def test_archived_pages_query_matches_brute_force(spark, medium_tables):
    pages = pq.read_table(f"{medium_tables}/pages.parquet", columns=["page_id", "html"])
    result = queries.archived_pages(spark, medium_tables).select(*SUMMARY_COLUMNS)
    assert_rows(result, list(brute_force(dict(as_tuples(pages)))))
