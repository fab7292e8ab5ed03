"""Substring deduplication by prefix doubling matches a brute-force sliding-window count."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress

import pytest

from spinlake.llm import queries
from spinlake.llm.suffix_dedup import remove_repeated_substrings
from tests.comparison import assert_rows
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    create_edge_case_corpus,
    generate_text,
    read_documents,
    create_text_df,
)


def brute_force(texts, length):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}

    def iter_windows(data):
        return (
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        )

    counts = Counter(
        window for data in encoded.values() for window in iter_windows(data)
    )
    for doc_id, data in encoded.items():
        keep_mask = bytearray(b"\1" * len(data))
        for offset, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                keep_mask[offset : offset + length] = bytes(length)
        removed_spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        deduplicated = bytes(compress(data, keep_mask))
        yield doc_id, len(data), [start for start, _ in removed_spans], [
            end for _, end in removed_spans
        ], deduplicated


def test_passages_near_length_threshold_in_edge_case_corpus(spark, no_broadcasts):
    texts = []
    for size in (99, 150, 198, 199, 200, 201, 224, 225, 226, 400, 1000):
        passage = generate_text(size, 300)[:size]
        for n in range(4):
            texts.append(
                f"{generate_text(size * 9 + n, n * 7)}{n}{passage}{n}{generate_text(size + n + 1, n)}"
            )
    long_text = generate_text(5, 400)
    short_text = generate_text(6, 60)[:120]
    texts += [
        long_text,
        long_text,
        replace_random_words(long_text, 1, 6),
        replace_random_words(long_text, 2, 12),
        "é" * 101,
        "é" * 100 + "x",
    ]
    texts += [
        f"{generate_text(7, 50)}|{generate_text(7, 50)}",
        short_text,
        short_text,
        short_text[::-1],
        short_text[::-1],
        "b" * 200,
    ]
    documents, texts_by_id = create_edge_case_corpus(spark, texts)
    assert_rows(
        remove_repeated_substrings(documents), list(brute_force(texts_by_id, 200))
    )


@pytest.mark.parametrize("length", [2, 17, 50])
def test_spliced_small_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    source = "".join(
        rng.choices("abé" if length > 2 else "abcdefghijklmnopqrstuvwxyz", k=3000)
    )
    slice_starts = [
        [rng.randrange(3000) for _ in range(rng.randrange(5))] for _ in range(120)
    ]
    texts = {
        doc_id: "".join(
            source[start : start + rng.randrange(2 * length)] for start in starts
        )
        for doc_id, starts in enumerate(slice_starts)
    }
    result = remove_repeated_substrings(create_text_df(spark, texts.items()), length)
    assert_rows(result, list(brute_force(texts, length)))


def test_adjacent_duplicate_spans_are_merged(spark):
    rows = collect_by_id(
        remove_repeated_substrings(
            create_text_df(spark, enumerate(["-abcdWXYZ+", "abcd", "WXYZ"])), 4
        )
    )
    assert rows[0] == {
        "doc_id": 0,
        "n_bytes": 10,
        "starts": [1],
        "ends": [9],
        "kept": b"-+",
    }


def test_empty_corpus_returns_no_rows(no_documents):
    assert remove_repeated_substrings(no_documents).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, small_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(starts),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, starts, _, deduplicated in brute_force(
            read_documents(small_tables), 200
        )
    ]
    assert_rows(queries.repeated_passages(spark, small_tables), expected)
