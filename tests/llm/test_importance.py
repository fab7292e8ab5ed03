"""Test that importance resampling retains unlabelled high-quality text and samples by weight."""

import math

import pytest
from pyspark.sql import functions as F

from spinlake.llm.corpus import read_table
from spinlake.llm.importance import gumbel_top_k, resample_by_quality
from tests.llm.corpora import collect_by_id, create_edge_case_corpus, generate_text


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels(spark, medium_tables):
    documents, labels = (
        read_table(spark, medium_tables, t) for t in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 2 == 0
    sample = resample_by_quality(documents, labels.filter(is_train))
    held_out = sample.join(labels.filter(~is_train), "doc_id")
    retention_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.97 and retention_rates[0] <= 0.1


def test_samples_documents_in_proportion_to_weight(spark):
    log_weight = (F.col("id") % 2 * math.log(3)).alias("log_weight")
    weights = spark.range(60_000).select(F.col("id").alias("doc_id"), log_weight)
    sample = collect_by_id(gumbel_top_k(weights, size=1500).filter("kept"))
    assert sorted(row["draw"] for row in sample.values()) == list(range(1, 1501))
    assert sum(doc_id % 2 for doc_id in sample) / 1500 == pytest.approx(0.75, abs=0.04)
    assert (
        collect_by_id(gumbel_top_k(weights.repartition(7), size=1500).filter("kept"))
        == sample
    )
    assert (
        collect_by_id(gumbel_top_k(weights, size=1500, seed=1).filter("kept")).keys()
        != sample.keys()
    )


def test_handles_edge_case_rows_and_labels(spark):
    clean_texts = [generate_text(seed % 30, 300) for seed in range(40)]
    spam_texts = ["BUY!! NOW!! " * 900] * 4
    documents, texts = create_edge_case_corpus(spark, clean_texts + spam_texts)
    labels = [(doc_id, 1) for doc_id in range(20)] + [(40, 0), (41, 0)]
    labels += [(0, 1), (42, None), (None, 1), (777, 0)]
    rows = collect_by_id(
        resample_by_quality(documents, create_labels_df(spark, labels))
    )
    assert rows.keys() == texts.keys()
    assert rows[0]["log_weight"] == rows[30]["log_weight"] > 0 > rows[43]["log_weight"]
    assert [rows[doc_id]["kept"] for doc_id in range(44)] == [True] * 40 + [False] * 4
    assert rows[max(texts, key=lambda doc_id: len(texts[doc_id]))]["kept"]
    blank_rows = [rows[doc_id] for doc_id, text in texts.items() if not text.strip()]
    assert [(row["log_weight"], row["kept"]) for row in blank_rows] == [
        (None, False)
    ] * 3


def test_retains_all_non_blank_texts_without_labels(spark):
    documents, texts = create_edge_case_corpus(spark, [])
    retained_rows = collect_by_id(
        resample_by_quality(documents, create_labels_df(spark, [])).filter("kept")
    )
    assert retained_rows.keys() == {
        doc_id for doc_id, text in texts.items() if text.strip()
    }


def test_empty_corpus(spark, no_documents):
    assert resample_by_quality(
        no_documents, create_labels_df(spark, [(1, 1)])
    ).isEmpty()
