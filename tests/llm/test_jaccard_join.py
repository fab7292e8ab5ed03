"""Test the Chosen Path join's links and clusters against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlake.llm import queries
from spinlake.llm.chosen_path import SKETCH_COLUMNS, ChosenPath
from spinlake.llm.jaccard_join import cluster_near_duplicates
from spinlake.llm.link_counts import LinkCounter, block_pairs, with_block_counts
from spinlake.llm.shingle_sets import (
    SIGNATURE_SIZE,
    union_components,
    pairwise_intersection_sizes,
    iter_pairs_in_ranges,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    replace_random_words,
    create_edge_case_corpus,
    generate_text,
    read_documents,
    create_text_df,
    word_shingles,
    generate_words,
)
from tests.plans import collect_operator_metrics


def brute_force(texts):
    shingles = {
        doc_id: word_shingles([word.decode() for word in text.lower().encode().split()])
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = Counter()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts.update((left, right))
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(cluster), link_counts[doc_id], doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def test_clusters_chains_duplicates_and_borderline_pairs_in_edge_case_corpus(spark):
    words = generate_words(1, 400)
    base_text = generate_text(2, 300)
    chain = [" ".join(words[start : start + 200]) for start in range(0, 200, 15)]
    borderline = [
        generate_text(3, 104),
        generate_text(3, 84),
        generate_text(4, 104),
        generate_text(4, 83),
    ]
    duplicates = [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n"),
        replace_random_words(base_text, 1, 2),
    ]
    documents, texts = create_edge_case_corpus(
        spark, [*chain, *borderline, *duplicates, "two WORDS"]
    )
    assert_rows(
        cluster_near_duplicates(documents, ChosenPath(recall=0.9999)),
        brute_force(texts),
    )


def test_handles_clusters_exceeding_bucket_and_block_limits(spark, no_broadcasts):
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 50)
    near_duplicates = [
        replace_random_words(base_text, seed % 170, seed % 170 % 5)
        for seed in range(200)
    ]
    prefixed_texts = [
        f"{boilerplate} {generate_text(100 + seed, 70)}" for seed in range(120)
    ]
    texts = dict(
        enumerate(
            near_duplicates
            + prefixed_texts
            + [replace_random_words(text, 7, 1) for text in prefixed_texts[:40]]
        )
    )
    search = ChosenPath(recall=0.999, bucket_limit=25)
    result_df = cluster_near_duplicates(
        create_text_df(spark, texts.items()), search, block_members=30
    )
    assert_rows(result_df, brute_force(texts))


def test_clusters_templated_documents_with_varying_suffix_lengths(spark):
    template = generate_text(1, 84)
    # A pair whose suffixes total 20 words is exactly at the Jaccard threshold.
    templated_texts = [
        f"{template} {generate_text(100 + seed, seed % 24)}" for seed in range(144)
    ]
    edited_texts = [
        replace_random_words(text, seed, 1)
        for seed, text in enumerate(templated_texts[::7])
    ]
    texts = dict(enumerate(templated_texts + templated_texts[::5] + edited_texts))
    search = ChosenPath(recall=0.9999)
    result_df = cluster_near_duplicates(
        create_text_df(spark, texts.items()), search, block_members=12
    )
    assert_rows(result_df, brute_force(texts))


def test_prunes_block_pairs_for_equivalent_and_dissimilar_members(spark):
    template = generate_text(1, 84)
    equivalent_texts = [
        f"{template} name{seed} {generate_text(100 + seed, 9)}" for seed in range(300)
    ]
    dissimilar_texts = [
        replace_random_words(template, seed, 4) + f" {generate_text(900 + seed, 5)}"
        for seed in range(300)
    ]
    constants = {
        "neighbourhood": F.lit(0).cast("bigint"),
        "copies": F.lit(1).cast("bigint"),
    }
    members = create_text_df(
        spark, enumerate(equivalent_texts + dissimilar_texts)
    ).withColumns(constants | {"load": F.lit(0.1)})
    roles = LinkCounter(Fraction(4, 5), 5).roles(members)
    # An all-pairs comparison would replicate each of the 600 members to 60 block pairs.
    assert block_pairs(with_block_counts(members, roles)).count() < 350


def test_meets_target_recall_for_pairs_at_threshold(spark):
    texts = [generate_text(seed, size) for seed in range(600) for size in (54, 44)]
    result_df = cluster_near_duplicates(
        create_text_df(spark, enumerate(texts)), ChosenPath(recall=0.95)
    )
    assert result_df.filter("NOT kept").count() >= 0.95 * 600


def test_split_explodes_only_sampled_tokens(spark):
    tokens = F.transform(
        F.lit(list(range(SIGNATURE_SIZE))), lambda index: F.hash("doc_id", index)
    )
    columns = dict.fromkeys(["path", *SKETCH_COLUMNS], F.lit(0).cast("bigint"))
    columns |= {"signature": tokens, "settled": F.lit(False)}
    children = ChosenPath()._split(
        spark.range(2000).toDF("doc_id").withColumns(columns)
    )
    assert collect_operator_metrics(children, "Generate", "numOutputRows") == [
        children.count()
    ]
    assert children.count() == pytest.approx(2000 / 0.8, rel=0.1)


def test_deeper_splits_and_higher_recall_require_more_runs():
    search = ChosenPath()
    planned_runs = search.runs_needed([])
    assert (
        search.runs_needed([1] * planned_runs)
        == 0
        < search.runs_needed([12] * planned_runs)
    )
    assert ChosenPath(recall=0.9999).runs_needed([]) > planned_runs
    assert search.recall_after([1]) == pytest.approx(1 - 1 / np.e, abs=0.01)
    with pytest.raises(ValueError):
        ChosenPath(recall=1)


def test_intersection_sizes_with_rare_and_frequent_shingles():
    rng = np.random.default_rng(0)
    shingles = [
        np.unique(rng.zipf(1.2, 4000) % 9000).astype(np.uint64) for _ in range(40)
    ]
    overlaps = pairwise_intersection_sizes(shingles)
    for left, right in combinations(range(40), 2):
        assert overlaps[left, right] == len(
            np.intersect1d(shingles[left], shingles[right])
        )


def test_yields_only_pairs_with_a_leading_index():
    starts, sizes, leading_counts = np.array([[0, 4, 7], [4, 3, 2], [1, 0, 2]])
    pairs = [
        pair
        for batch in iter_pairs_in_ranges(starts, sizes, leading_counts)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [(0, 1), (0, 2), (0, 3), (7, 8)]


def test_shuffled_chain_forms_one_connected_component():
    order = np.random.default_rng(0).permutation(np.arange(1, 500))
    roots = np.arange(501)
    union_components(roots, order[:-1], order[1:])
    assert roots.tolist() == [0, *[1] * 499, 500]


def test_empty_corpus(no_documents):
    assert cluster_near_duplicates(no_documents).isEmpty()


def test_stored_corpus_matches_brute_force(spark, small_tables):
    assert_rows(
        queries.near_copies(spark, small_tables),
        brute_force(read_documents(small_tables)),
    )
