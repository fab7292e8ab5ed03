"""SentencePiece encoding matches the reference library and maps pieces to source byte offsets."""

import random
import struct
import unicodedata
from hashlib import sha256
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from spinlake.llm import queries, word_cache
from spinlake.llm.piece_model import PieceModel
from spinlake.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_edge_case_corpus,
    read_documents,
)

FRAGMENTS = [
    *"ab é日🎵▁\t\n\x00\x01​　¨",
    "  ",
    "é",
    "ﬁ",
    "㍿",
    "ｶﾞ",
    "ﷺ",
    "Ｗ①",
    "the",
]


def encode_length_delimited_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field."""
    size = len(payload)
    prefix = bytes([field_number << 3 | 2])
    while size >= 0x80:
        prefix = prefix + bytes([size & 0x7F | 0x80])
        size = size >> 7
    return prefix + bytes([size]) + payload


def normalizer(
    rule_name: str, add_dummy_prefix: bool, remove_extra_whitespaces: bool
) -> bytes:
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    return encode_length_delimited_field(
        3,
        spec + bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces, 0x28, 1]),
    )


def encode_piece(text: str, piece_type: int) -> bytes:
    """Serialize a piece with the highest score. Type 1 is normal, 4 user-defined and 5 unused."""
    return encode_length_delimited_field(
        1,
        encode_length_delimited_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, 0, 0x18, piece_type),
    )


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_file(queries.PIECE_MODEL_FILE)


# Protobuf fields appended to the serialized model to override normalization or segmentation.
MODEL_VARIANTS = {
    "as it is": lambda: b"",
    "nfkc": lambda: normalizer("nmt_nfkc", True, True),
    "case folding": lambda: normalizer("nmt_nfkc_cf", False, False),
    "space as suffix": lambda: normalizer("nfkc", True, False)
    + encode_length_delimited_field(2, b"\xc0\x01\x01"),
    "user symbol": lambda: normalizer("nmt_nfkc", True, True) + encode_piece("Ｗ①", 4),
    "pieces across words": lambda: encode_piece("a▁", 1) + encode_piece("b▁\n", 4),
    "unused piece": lambda: encode_piece("a▁", 5),
    "unigram": lambda: encode_length_delimited_field(2, b"\x18\x01"),
}


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_ids_match_reference_and_offsets_are_sorted(model_path, variant):
    serialized = Path(model_path).read_bytes() + MODEL_VARIANTS[variant]()
    model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    for text in [*texts, *filter(None, EDGE_CASE_TEXTS)]:
        ids, offsets = model.encode(text.encode())
        assert ids.tolist() == reference.encode(text), repr(text)
        assert model.decode(ids) == reference.decode(ids.tolist())
        assert len(offsets) == len(ids) + 1 and sorted(offsets) == list(offsets)
        assert all(text.encode()[:offset].decode() in text for offset in offsets[:50])


def test_batch_encoding_matches_reference_when_cache_is_full(model_path, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_CACHE_BYTES", 20_000)
    model = PieceModel(Path(model_path).read_bytes())
    reference = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(2)
    vocabulary = range(reference.vocab_size())
    texts = [
        reference.decode(rng.choices(vocabulary, k=1 + i % 40)) for i in range(3000)
    ]
    texts = ["", *texts, "", " ", ""]
    encoded = model.encode_all([text.encode() for text in texts])
    for text, (ids, offsets) in zip(texts, encoded, strict=True):
        assert ids.tolist() == reference.encode(text), repr(text)
        assert (offsets[0], offsets[-1]) == (0, len(text.encode()))


def test_offsets_refer_to_text_before_normalization(model_path):
    serialized = Path(model_path).read_bytes() + MODEL_VARIANTS["nfkc"]()
    text = "  Ｔｈｅ   ﬁrst café 🎵 ".encode()
    ids, offsets = PieceModel(serialized).encode(text)
    pieces = SentencePieceProcessor(model_proto=serialized).id_to_piece(ids.tolist())
    sources = [text[start:end].decode() for start, end in zip(offsets, offsets[1:])]
    assert list(zip(pieces, sources))[:2] == [("▁The", "Ｔｈｅ"), ("▁first", "   ﬁrst")]
    assert "".join(sources) == text.decode().strip()
    for piece, source in zip(pieces, sources):
        if not piece.startswith("<0x"):
            assert unicodedata.normalize("NFKC", source).strip() == piece.strip("▁")


def test_last_byte_fallback_piece_spans_whole_character(model_path):
    _, offsets = PieceModel(Path(model_path).read_bytes()).encode(
        "a\U00020000".encode()
    )
    assert offsets.tolist() == [0, 1, 1, 1, 1, 5]


def test_edge_case_corpus_round_trips(spark, model_path):
    documents, texts = create_edge_case_corpus(spark, ["same text", "same text"])
    encoded = encode_pieces(documents, model_path)
    rows = collect_by_id(encoded)
    decoded = collect_by_id(decode_pieces(encoded, model_path))
    reference = SentencePieceProcessor(model_file=model_path)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, data = rows[doc_id], text.encode()
        assert row["ids"] == reference.encode(text)
        assert (
            b"".join(data[start:end] for start, end in zip(row["starts"], row["ends"]))
            == data
        )
        assert decoded[doc_id]["text"] == text.replace("▁", " ")


def test_handles_empty_corpus_and_null_ids(spark, no_documents, model_path):
    assert encode_pieces(no_documents, model_path).isEmpty()
    null_ids_df = spark.sql("SELECT 1 AS doc_id, CAST(NULL AS array<int>) AS ids")
    assert decode_pieces(null_ids_df, model_path).first().text == ""


def test_piece_round_trip_query_matches_reference_digests(
    spark, small_tables, model_path
):
    reference = SentencePieceProcessor(model_file=model_path)
    rows = collect_by_id(queries.piece_round_trip(spark, small_tables))
    for doc_id, text in read_documents(small_tables).items():
        ids = reference.encode(text)
        assert rows[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(reference.decode(ids).encode()).hexdigest(),
            "source_bytes": len(text.encode()),
        }
