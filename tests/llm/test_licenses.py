"""License detection finds inserted templates at every alignment, with no false positives."""

import time

import pytest
from pyspark.sql import functions as F

from spinlake.llm import licenses, queries
from spinlake.llm.license_templates import TEMPLATES
from spinlake.llm.licenses import find_licenses
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    create_edge_case_corpus,
    generate_text,
    read_documents,
    create_text_df,
    word_shingles,
)


def test_each_template_matches_only_its_own_license(spark):
    cases = [
        (
            name,
            f"{generate_text(offset, offset)}\n{template.upper()}\n{generate_text(99, offset % 3 * 20)}",
        )
        for name, template in TEMPLATES
        for offset in range(9)
    ]
    documents, _ = create_edge_case_corpus(spark, [text for _, text in cases])
    matches = find_licenses(documents, miss_probability=1e-6)
    expected = [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(cases)]
    assert_rows(matches.drop("near_word"), expected)


def test_edited_templates_match_iff_containment_meets_threshold(spark):
    template = generate_text(1, 60)
    template_shingles = word_shingles(template.split(), 3)
    variants = [replace_random_words(template, seed, seed % 8) for seed in range(200)]
    containments = [
        len(template_shingles & word_shingles(variant.split(), 3))
        / len(template_shingles)
        for variant in variants
    ]
    texts = [
        f"{generate_text(500 + n, n)} {variant} {generate_text(2, 30)}"
        for n, variant in enumerate(variants)
    ]
    matches = find_licenses(
        create_text_df(spark, enumerate(texts)), [("made-up", template)]
    )
    expected = [
        (n, containment)
        for n, containment in enumerate(containments)
        if containment >= 0.8
    ]
    assert 50 < len(expected) < 200
    assert_rows(matches.select("doc_id", "containment"), expected)
    assert all(
        -8 <= row["near_word"] - n <= 60 for n, row in collect_by_id(matches).items()
    )


def test_scattered_shingles_do_not_match(spark):
    parts = (
        "released under the",
        generate_text(1, 100),
        "under the mit",
        generate_text(2, 100),
        "the mit license",
    )
    assert find_licenses(create_text_df(spark, [(1, " ".join(parts))])).isEmpty()


def test_long_text_is_scanned_in_linear_time(spark):
    start_time = time.monotonic()
    text = f"{generate_text(1, 1000)} " * 500 + "All rights reserved."
    assert find_licenses(create_text_df(spark, [(1, text)])).first().near_word > 499_000
    assert time.monotonic() - start_time < 60


def test_band_count_is_minimal_for_miss_probability(spark):
    band_count = licenses.bands_needed(F.col("id"), 0.8, 0.001)
    bands = dict(spark.range(1, 6).select("id", band_count).collect())
    for size, min_similarity in {
        1: 1 / 8,
        2: 2 / 8,
        3: 3 / 8,
        4: 4 / 8,
        5: 4 / 9,
    }.items():
        assert (
            (1 - min_similarity) ** bands[size]
            <= 0.001
            < (1 - min_similarity) ** (bands[size] - 1)
        )


def test_empty_inputs_match_nothing_and_oversized_template_raises(spark, no_documents):
    assert find_licenses(no_documents).isEmpty()
    documents = create_text_df(spark, [(1, "All rights reserved."), (2, "")])
    for templates in ([], [("blank", " ")]):
        assert find_licenses(documents, templates).isEmpty()
    with pytest.raises(ValueError):
        find_licenses(
            no_documents, [("huge", "x" * (licenses.MAX_TEMPLATE_CHARACTERS + 1))]
        )


def test_license_notices_query_matches_substring_search(spark, medium_tables):
    matches = queries.license_notices(spark, medium_tables)
    expected = {
        (doc_id, name)
        for doc_id, text in read_documents(medium_tables).items()
        for name, template in TEMPLATES
        if template in text
    }
    assert len(expected) > 10
    assert_rows(matches.select("doc_id", "license"), expected)
    assert "Python" not in get_physical_plan(
        matches
    ) and "SortMergeJoin" not in get_physical_plan(matches)
