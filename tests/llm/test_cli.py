"""Test that the corpus CLI commands forward their options and can be chained."""

import itertools

import pytest

from spinlake.llm import queries
from spinlake.llm.cli import main
from spinlake.llm.token_files import read_tokens
from tests.comparison import assert_rows
from tests.llm.corpora import replace_random_words, generate_text, create_text_df


@pytest.fixture
def folders(tmp_path):
    return (str(tmp_path / f"step{step}") for step in itertools.count())


@pytest.fixture
def stored(spark, folders):
    def write_texts(texts, id_col="doc_id"):
        create_text_df(spark, enumerate(texts), id_col).write.parquet(
            path := next(folders)
        )
        return path

    return write_texts


@pytest.fixture
def run(spark, folders):
    def run_command(name, input_path, *options):
        assert (
            main([name, input_path, output_path := next(folders), *options], spark) == 0
        )
        return output_path

    return run_command


def test_filter_commands_can_be_chained(spark, stored, run):
    text = generate_text(1, 200)
    item = generate_text(2, 20)
    input_path = stored(
        [
            text,
            text,
            replace_random_words(text, 0, 1),
            f"{generate_text(3, 50)} {item}",
            "short",
        ]
    )
    deduplicated_path = run("drop-near-copies", run("drop-copies", input_path))
    clean_path = run(
        "drop-leaks", deduplicated_path, "--benchmark", stored([item], "item_id")
    )
    assert_rows(spark.read.parquet(clean_path), [(0, text), (4, "short")])


def test_select_quality_returns_requested_sample_size(spark, run, small_tables):
    options = "--labels", f"{small_tables}/labels.parquet", "--size", "7"
    sample_path = run("select-quality", f"{small_tables}/documents.parquet", *options)
    assert spark.read.parquet(sample_path).count() == 7


def test_removes_repeated_substrings_and_detects_licenses(spark, stored, run):
    input_path = stored(["All rights reserved", "Few rights reserved"])
    deduplicated_df = spark.read.parquet(
        run("cut-repeats", input_path, "--length", "4")
    )
    assert_rows(deduplicated_df.select("doc_id", "kept"), [(0, b"All"), (1, b"Few")])
    assert_rows(
        spark.read.parquet(run("find-licenses", input_path)).select("doc_id"), [(0,)]
    )


def test_redacted_text_round_trips_through_tokenization(spark, stored, run):
    # The email address is synthetic.
    redacted_path = run("redact", stored(["write to kim@example.com"]))
    model_args = "--model", queries.tokenizer_file(queries.PIECE_MODEL_FILE)
    decoded_path = run(
        "decode-pieces", run("encode-pieces", redacted_path, *model_args), *model_args
    )
    assert_rows(spark.read.parquet(decoded_path), [(0, "write to [EMAIL]")])
    tokenizer = queries.tokenizer_file(queries.BYTE_TOKENIZER_FILE)
    packed_path = run(
        "pack-tokens", redacted_path, "--tokenizer", tokenizer, "--end-id", "9"
    )
    assert read_tokens(spark, packed_path).first().ids[-4:] == (9).to_bytes(4, "little")


def test_every_archived_page_is_indexed(spark, run, small_tables):
    pages_path = f"{small_tables}/pages.parquet"
    index_df = spark.read.parquet(run("index-archives", run("archive", pages_path)))
    assert index_df.count() == spark.read.parquet(pages_path).count()


def test_does_not_overwrite_existing_output(spark, stored, capsys):
    input_path = stored(["one"])
    assert main(["find-licenses", input_path, input_path], spark) == 1
    assert "exists" in capsys.readouterr().err
    assert_rows(spark.read.parquet(input_path), [(0, "one")])


def test_train_redaction_requires_labelled_spans(spark, folders, capsys):
    schema = "text string, spans array<struct<start: int, end: int, kind: string>>"
    spark.createDataFrame([("nothing here", [])], schema).write.parquet(
        input_path := next(folders)
    )
    assert main(["train-redaction", input_path, next(folders)], spark) == 1
    assert "too few" in capsys.readouterr().err
