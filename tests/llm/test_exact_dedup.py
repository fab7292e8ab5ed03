"""Test that exact deduplication matches grouping by text, even with hash collisions."""

import re
from collections import defaultdict
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest

from spinlake.llm import queries
from spinlake.llm.exact_dedup import find_exact_duplicates
from tests.comparison import assert_rows
from tests.llm.corpora import create_edge_case_corpus, generate_text

WHITESPACE_VARIANTS = [
    "a b",
    "a\tb",
    "a \r\n\v\f b",
    "a b ",
    " a b",
    "a b",
    "a\x1cb",
    "A b",
    "\n",
]


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).digest())
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("hash_bytes", [16, 1, 0])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bytes):
    documents, texts = create_edge_case_corpus(
        spark, WHITESPACE_VARIANTS + [generate_text(seed % 60, 9) for seed in range(90)]
    )
    assert_rows(find_exact_duplicates(documents, hash_bytes), brute_force(texts))


def test_handles_skewed_duplicate_group(spark, no_broadcasts):
    documents, texts = create_edge_case_corpus(
        spark, ["copy"] * 45_000 + WHITESPACE_VARIANTS
    )
    assert_rows(find_exact_duplicates(documents), brute_force(texts))


def test_empty_corpus(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()


def test_stored_corpus_matches_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.EXACT_DUPLICATES_SQL))
    result_df = queries.exact_copies(spark, medium_tables)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)
