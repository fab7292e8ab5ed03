"""Test the containment search against a brute-force comparison of all item-document pairs."""

import re

import pyarrow.parquet as pq

from spinlake.llm import decontamination, queries
from spinlake.llm.decontamination import SearchPlan, find_contamination
from tests.comparison import as_tuples, assert_rows
from tests.llm.corpora import (
    replace_random_words,
    create_edge_case_corpus,
    generate_text,
    read_documents,
    create_text_df,
    word_shingles,
)


def brute_force(texts, items):
    def get_shingles(text):
        return word_shingles(re.findall(r"[^\W_]+", (text or "").lower())) - {()}

    shingled_items = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    for doc_id, text in texts.items():
        doc_shingles = get_shingles(text)
        for item_id, item_shingles in shingled_items:
            if item_shingles and 5 * len(item_shingles & doc_shingles) >= 4 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


def test_finds_items_across_document_sizes(spark, no_broadcasts):
    items = list(
        enumerate(
            generate_text(seed, size) for seed, size in enumerate((9, 14, 29, 54, 300))
        )
    )
    texts = [
        f"{generate_text(100 + size, size)} {replace_random_words(item, size, num_replacements)}, {generate_text(200 + size, size)}"
        for _, item in items
        for size in (0, 10, 300, 9000)
        for num_replacements in (0, 1, 2)
    ]
    documents = create_text_df(
        spark, enumerate([*texts, " ".join(item for _, item in items)])
    )
    expected = list(brute_force(dict(as_tuples(documents)), items))
    assert any(containment < 1 for _, _, containment in expected)
    benchmark = create_text_df(spark, items, "item_id")
    assert_rows(
        find_contamination(documents, benchmark, index_rows_per_scan=25), expected
    )


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(1, 20)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, generate_text(2, 9)),
        (1, generate_text(3, 9)),
    ]
    long_text_suffix = " ".join(generate_text(9001, 60_000).split()[-9:])
    items += [(3, None), (4, "?!"), (5, "two words"), (6, long_text_suffix)]
    input_texts = [
        item.upper().replace(" ", ",\n"),
        f"{generate_text(2, 9)} and {generate_text(3, 9)}",
        "my two words",
    ]
    documents, texts = create_edge_case_corpus(spark, input_texts)
    expected = list(brute_force(texts, items))
    assert len(expected) == 6
    assert_rows(
        find_contamination(documents, create_text_df(spark, items, "item_id")), expected
    )


def test_long_items_allow_short_signatures_at_the_same_recall(spark):
    assert SearchPlan.for_items(200, 0.8, 0.01).extra_bits < -3
    assert SearchPlan.for_items(5, 0.8, 0.01).extra_bits > 0
    items = [(seed, generate_text(seed, 204)) for seed in range(300)]
    texts = [
        (seed, f"{generate_text(seed, 164)} {generate_text(1000 + seed, 860)}")
        for seed in range(300)
    ]
    result_df = find_contamination(
        create_text_df(spark, texts),
        create_text_df(spark, items, "item_id"),
        miss_probability=0.01,
    )
    assert result_df.count() >= 294


def test_shared_boilerplate_generates_no_candidates(spark, monkeypatch):
    boilerplate = generate_text(7, 20)
    candidate_counts = []
    exact_containment = decontamination._exact_containment
    items = [
        (seed, f"{boilerplate} {generate_text(100 + seed, 14)}") for seed in range(200)
    ]
    texts = [
        (seed, f"{generate_text(500 + seed, 50)} {boilerplate}") for seed in range(200)
    ]
    texts += [(200 + seed, item.rsplit(" ", seed % 8)[0]) for seed, item in items[:80]]

    def record_candidate_count(texts, items, candidates, shingle_words):
        candidate_counts.append(candidates.count())
        return exact_containment(texts, items, candidates, shingle_words)

    monkeypatch.setattr(decontamination, "_exact_containment", record_candidate_count)
    expected = list(brute_force(dict(texts), items))
    assert_rows(
        find_contamination(
            create_text_df(spark, texts), create_text_df(spark, items, "item_id")
        ),
        expected,
    )
    assert len(expected) == 70 and candidate_counts == [80]


def test_finds_all_items_matching_only_on_frequent_shingles(spark, no_broadcasts):
    boilerplate = generate_text(7, 20)
    items = [
        (seed, f"{boilerplate} {generate_text(100 + seed, seed % 6)}")
        for seed in range(1500)
    ]
    texts = {1: f"{generate_text(1, 3000)} {boilerplate}", 2: generate_text(7, 10)}
    expected = list(brute_force(texts, items))
    assert len(expected) == 1250
    assert_rows(
        find_contamination(
            create_text_df(spark, texts.items()),
            create_text_df(spark, items, "item_id"),
        ),
        expected,
    )


def test_empty_tables(spark, no_documents):
    rows = [(1, generate_text(1, 20))]
    assert find_contamination(
        no_documents, create_text_df(spark, rows, "item_id")
    ).isEmpty()
    assert find_contamination(
        create_text_df(spark, rows), create_text_df(spark, [], "item_id")
    ).isEmpty()


def test_stored_corpus_matches_brute_force(spark, medium_tables):
    items = as_tuples(pq.read_table(f"{medium_tables}/benchmark.parquet"))
    expected = list(brute_force(read_documents(medium_tables), items))
    assert len(expected) > 10
    assert_rows(queries.benchmark_leaks(spark, medium_tables), expected)
