"""The corpus operators as commands. Each reads one input and writes one new folder."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.llm.capture_index import with_capture_numbers, build_capture_index
from spinlake.llm.chosen_path import ChosenPath
from spinlake.llm.corpus import exclude_documents
from spinlake.llm.decontamination import find_contamination
from spinlake.llm.exact_dedup import find_exact_duplicates
from spinlake.llm.importance import resample_by_quality
from spinlake.llm.jaccard_join import cluster_near_duplicates
from spinlake.llm.licenses import find_licenses
from spinlake.llm.pii import SpanModel, detect_pii, redact, train_span_model
from spinlake.llm.sentence_pieces import decode_pieces, encode_pieces
from spinlake.llm.suffix_dedup import remove_repeated_substrings
from spinlake.llm.token_files import write_tokens
from spinlake.llm.warc import read_warc, write_warc
from spinlake.session import application_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if an input is invalid or the output exists."""
    options = _build_parser().parse_args(argv)
    try:
        input_df = options.read(spark or application_session(), options.input)
        if (result := options.run(input_df, options)) is not None:
            result.write.parquet(options.output)
    except (OSError, ValueError, AnalysisException) as error:
        print(f"spinlake.llm: {error}", file=sys.stderr)
        return 1
    return 0


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _read_captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_warc(spark, folder, payloads=False)


def _select_quality(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that read like those labelled as good."""
    labels = _table(documents.sparkSession, options.labels)
    sample = resample_by_quality(documents, labels, options.size, options.seed)
    return exclude_documents(documents, sample.filter("NOT kept"))


def _drop_exact_duplicates(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one of the documents that differ at most in white space."""
    return exclude_documents(
        documents, find_exact_duplicates(documents).filter("NOT kept")
    )


def _drop_near_duplicates(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    clusters = cluster_near_duplicates(
        documents, ChosenPath(options.threshold, options.recall)
    )
    return exclude_documents(documents, clusters.filter("NOT kept"))


def _decontaminate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    benchmark = _table(documents.sparkSession, options.benchmark)
    return exclude_documents(
        documents, find_contamination(documents, benchmark, options.containment)
    )


def _remove_repeated_passages(documents: DataFrame, options: Namespace) -> DataFrame:
    """List each document's repeated passages and the bytes that remain without them."""
    return remove_repeated_substrings(documents, options.length)


def _find_licenses(documents: DataFrame, options: Namespace) -> DataFrame:
    """List the licences that each document states."""
    return find_licenses(documents)


def _train_redaction(labelled: DataFrame, options: Namespace) -> None:
    """Fit a model of personal data to texts with labelled spans."""
    model = train_span_model(labelled)
    if model is None:
        raise ValueError(
            f"{options.input} has too few labelled candidates to fit a model"
        )
    model.save(options.output)


def _redact(documents: DataFrame, options: Namespace) -> DataFrame:
    """Replace personal data by placeholders."""
    model = SpanModel.load(options.model) if options.model else None
    return redact(documents, detect_pii(documents, model))


def _encode_pieces(documents: DataFrame, options: Namespace) -> DataFrame:
    """Encode documents as SentencePiece ids with their source spans."""
    return encode_pieces(documents, options.model)


def _decode_pieces(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Turn SentencePiece ids back into texts."""
    return decode_pieces(encoded, options.model)


def _pack_tokens(documents: DataFrame, options: Namespace) -> None:
    """Write documents as one ordered stream of bit-packed token ids."""
    write_tokens(documents, options.output, options.tokenizer, options.end_id)


def _archive(pages: DataFrame, options: Namespace) -> None:
    """Write web pages as WARC archives."""
    write_warc(pages, options.output, F.col(options.time) if options.time else None)


def _index_archives(captures: DataFrame, options: Namespace) -> DataFrame:
    """Number the captures in a folder of WARC archives by URL and time."""
    return with_capture_numbers(build_capture_index(captures))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, run: Callable, read: Callable = _table) -> Callable:
        cmd = subparsers.add_parser(
            name, help=inspect.getdoc(run), description=inspect.getdoc(run)
        )
        cmd.add_argument(
            "input", help="Parquet table" if read is _table else "folder of archives"
        )
        cmd.add_argument("output", help="new folder")
        cmd.set_defaults(run=run, read=read)
        return cmd.add_argument

    add_option = add_command("select-quality", _select_quality)
    add_option(
        "--labels", required=True, help="Parquet table of doc_id and quality, 0 or 1"
    )
    add_option(
        "--size", type=int, help="documents to keep; by default as many as seem good"
    )
    add_option("--seed", type=int, default=0)
    add_command("drop-copies", _drop_exact_duplicates)
    add_option = add_command("drop-near-copies", _drop_near_duplicates)
    add_option(
        "--threshold",
        type=float,
        default=ChosenPath.threshold,
        help="Jaccard similarity",
    )
    add_option(
        "--recall",
        type=float,
        default=ChosenPath.recall,
        help="for pairs at the threshold",
    )
    add_option = add_command("drop-leaks", _decontaminate)
    add_option("--benchmark", required=True, help="Parquet table of item_id and text")
    add_option(
        "--containment",
        type=float,
        default=0.8,
        help="share of an item that makes a leak",
    )
    add_option = add_command("cut-repeats", _remove_repeated_passages)
    add_option("--length", type=int, default=200, help="bytes in the shortest passage")
    add_command("find-licenses", _find_licenses)
    add_command("train-redaction", _train_redaction)
    add_option = add_command("redact", _redact)
    add_option(
        "--model", help="output of train-redaction; without it only strict rules apply"
    )
    for name, run in (
        ("encode-pieces", _encode_pieces),
        ("decode-pieces", _decode_pieces),
    ):
        add_option = add_command(name, run)
        add_option("--model", required=True, help="SentencePiece model file")
    add_option = add_command("pack-tokens", _pack_tokens)
    add_option("--tokenizer", required=True, help="JSON file of the tokenizers library")
    add_option(
        "--end-id", type=int, required=True, help="id to append to each document"
    )
    add_option = add_command("archive", _archive)
    add_option("--time", help="timestamp column that says when a page was captured")
    add_command("index-archives", _index_archives, _read_captures)
    return parser
