"""SentencePiece encoding and decoding of a corpus, with source byte offsets for each token."""

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.llm.buffers import iter_chunks, to_list_array
from spinlake.llm.corpus import document_texts
from spinlake.llm.piece_model import PieceModel

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"

_load_model = lru_cache(maxsize=1)(PieceModel)


def encode_pieces(
    documents: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode each document as token `ids` with source offsets, without BOS or EOS tokens.

    Token i covers the UTF-8 byte range [`starts[i]`, `ends[i]`) of the text before normalisation.
    With `round_trip`, the ids are also decoded into a `decoded` column in the same pass.

    Null or empty texts have no tokens. Rows with a null id are dropped, and rows are deduplicated
    by id. The model is read on the driver and shipped with the tasks; texts are not shuffled.
    """
    encode = partial(_encode, Path(model_path).read_bytes(), round_trip)
    schema = f"{_ENCODED_SCHEMA}, decoded string" if round_trip else _ENCODED_SCHEMA
    return document_texts(documents).mapInArrow(encode, schema)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text`. Null arrays and null ids decode as empty."""
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    decode = partial(_decode, Path(model_path).read_bytes())
    ids_df = encoded_df.select(F.col("doc_id").cast("bigint"), ids.alias("ids"))
    return ids_df.mapInArrow(decode, "doc_id bigint, text string")


def with_digests(round_trip_df: DataFrame) -> DataFrame:
    """Add `n_tokens` and the SHA-256 of the comma-joined ids; replace `decoded` with its SHA-256."""
    digests = {
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return round_trip_df.withColumns(digests).drop("decoded")


def _encode(
    serialized: bytes, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = _load_model(serialized)
    for chunk in iter_chunks(batches):
        ids, token_offsets = zip(
            *model.encode_all(chunk["text"].cast(pa.large_binary()).to_pylist())
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "ids": to_list_array(ids),
            "starts": to_list_array([offsets[:-1] for offsets in token_offsets]),
            "ends": to_list_array([offsets[1:] for offsets in token_offsets]),
        }
        if round_trip:
            columns["decoded"] = pa.array(map(model.decode, ids), pa.string())
        yield pa.record_batch(columns)


def _decode(
    serialized: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = _load_model(serialized)
    for chunk in iter_chunks(batches, "ids"):
        texts = [model.decode(ids.values.to_numpy()) for ids in chunk["ids"]]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text": pa.array(texts, pa.string())}
        )
