"""Test that each pipeline stage drops only the documents it is meant to filter."""

import pyarrow as pa
import pytest

import corpus_pipeline
from spinlake.llm.corpus import store
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    create_edge_case_corpus,
    generate_text,
    read_documents,
    create_text_df,
)

ARROW_MAX_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_auxiliary_tables(spark, data_dir, quality_labels, benchmark_items):
    labels_df = spark.createDataFrame(quality_labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    create_text_df(spark, benchmark_items, "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_drops_expected_document_in_edge_case_corpus(spark, tmp_path):
    clean_texts = [generate_text(seed, 300) for seed in range(20)]
    item = generate_text(50, 20)
    spam_id, duplicate_id, near_duplicate_id, contaminated_id = range(20, 24)
    bad_texts = [
        "BUY!! NOW!! " * 9000,
        clean_texts[0].replace(" ", "\t"),
        replace_random_words(clean_texts[1], 1, 2),
    ]
    docs, texts = create_edge_case_corpus(
        spark, [*clean_texts, *bad_texts, f"{generate_text(51, 300)} {item}"]
    )
    high_quality_ids = {
        doc_id for doc_id, text in texts.items() if len(set(text.split())) > 50
    }
    write_auxiliary_tables(
        spark,
        tmp_path,
        [(spam_id, 0), *((doc_id, 1) for doc_id in high_quality_ids)],
        [(1, item)],
    )

    columns = docs.columns
    remaining_ids = high_quality_ids | {spam_id}
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_id in zip(
        filters,
        (spam_id, duplicate_id, near_duplicate_id, contaminated_id),
        strict=True,
    ):
        docs = store(stage(spark, docs, str(tmp_path)))
        remaining_ids.remove(dropped_id)
        assert (
            docs.columns == columns
            and collect_by_id(docs).keys() & (high_quality_ids | {spam_id})
            == remaining_ids
        )
    retained_rows = collect_by_id(docs)
    assert all(row["text"] == texts[doc_id] for doc_id, row in retained_rows.items())
    assert (
        collect_by_id(encode(spark, docs, str(tmp_path))).keys() == retained_rows.keys()
    )


def test_downstream_stages_handle_edge_case_rows(spark, tmp_path):
    docs, texts = create_edge_case_corpus(spark, [])
    write_auxiliary_tables(spark, tmp_path, [], [])
    empty_id, whitespace_id = 1, 2
    expected_drops = {empty_id}, {empty_id, whitespace_id}, set(), set()
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[1:], expected_drops, strict=True
    ):
        assert (
            collect_by_id(stage(spark, docs, str(tmp_path))).keys()
            == texts.keys() - dropped_ids
        )


def test_empty_tables(spark, no_documents, tmp_path):
    write_auxiliary_tables(spark, tmp_path, [], [])
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_deduplicates_stored_corpus_and_retains_most_documents(spark, small_tables):
    texts = read_documents(small_tables)
    retained_rows = collect_by_id(corpus_pipeline.run(spark, small_tables))
    assert (
        0.6 * len(texts)
        < len({texts[doc_id] for doc_id in retained_rows})
        == len(retained_rows)
        < len(texts)
    )


@pytest.mark.parametrize("name", ["quality", "near_dedup", "sentencepiece"])
def test_stage_limits_arrow_batch_size(spark, settings, tmp_path, name):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    settings(ARROW_MAX_BYTES_PER_BATCH_KEY, "64m")
    write_auxiliary_tables(spark, tmp_path, [], [])
    dict(corpus_pipeline.STAGES)[name](
        spark, create_text_df(spark, [(1, generate_text(1, 30))]), str(tmp_path)
    )
    texts = spark.range(0, 1000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    batch_sizes = [
        size for (size,) in texts.mapInArrow(get_batch_sizes, "bytes bigint").collect()
    ]
    assert sum(batch_sizes) >= 10_000_000 and max(batch_sizes) < 2_000_000


def test_run_encodes_text_exceeding_batch_limit_and_restores_config(
    spark, settings, tmp_path
):
    settings(ARROW_MAX_BYTES_PER_BATCH_KEY, "64m")
    text = generate_text(1, 300) + " ." * 600_000
    create_text_df(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    write_auxiliary_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).first()["ends"][-1] == len(
        text.encode()
    )
    assert spark.conf.get(ARROW_MAX_BYTES_PER_BATCH_KEY) == "64m"
