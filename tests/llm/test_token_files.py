"""Token files preserve the tokenizer's ids and their order, and support random access."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spinlake.llm import queries
from spinlake.llm.bit_packing import bits_per_id, pack, unpack
from spinlake.llm.caching_tokenizer import CachingTokenizer
from spinlake.llm.task_files import open_file
from spinlake.llm.token_files import read_tokens, write_tokens
from spinlake.llm.token_format import BLOCK_IDS, TokenFile, write_token_file
from tests.comparison import assert_rows
from tests.llm.corpora import (
    create_edge_case_corpus,
    generate_text,
    read_documents,
    create_text_df,
)

FRAGMENTS = [
    *"ab Z9.,'\n\t\r\x00\x1c\x85  é日🎵",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER_FILE)


def expected_token_stream(texts, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


def test_bit_packing_matches_big_integer_reference():
    rng = np.random.default_rng(0)
    for bits in range(1, 33):
        for count in (0, 1, 63, 64, 200):
            ids = rng.integers(0, 1 << bits, count)
            expected = sum(int(value) << bits * i for i, value in enumerate(ids))
            packed = pack(ids, bits)
            assert packed == expected.to_bytes(-(-count * bits // 8), "little")
            assert unpack(packed, bits, count).tolist() == ids.tolist()
    assert [bits_per_id(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def test_random_access_across_blocks():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << 13, 2 * BLOCK_IDS + 999)
    split_index = BLOCK_IDS + 5
    batches = [
        ([3, 8], [5, BLOCK_IDS], ids[:split_index]),
        ([20], [len(ids) - split_index], ids[split_index:]),
    ]
    stream = pa.BufferOutputStream()
    assert write_token_file(
        stream, 13, (map(np.array, batch) for batch in batches)
    ) == len(ids)
    content = stream.getvalue()
    assert len(content) < len(ids) * 13 / 8 + 300
    token_file = TokenFile(pa.BufferReader(content))
    random_ranges = np.sort(rng.choice(len(ids), (30, 2)))
    for start, stop in [
        (0, 0),
        (split_index, split_index),
        (0, len(ids)),
        *random_ranges,
    ]:
        assert np.array_equal(token_file.ids(start, stop), ids[start:stop])
    assert np.array_equal(token_file.document(8), ids[5:split_index])
    with pytest.raises(KeyError):
        token_file.document(9)
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference(name):
    tokenizer_json = Path(queries.tokenizer_file(name)).read_text(encoding="utf-8")
    tokenizer = CachingTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(2)
    for count in (1, 2000, 2000):
        texts = ["".join(rng.choices(FRAGMENTS, k=i % 14)) for i in range(count)]
        ids, offsets = tokenizer.encode(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:end].tolist()
                == reference.encode(text, add_special_tokens=False).ids
            )


def test_latin_character_encoding_matches_reference(tokenizer_path):
    text = "".join(
        f" a{chr(code_point)}b\n{chr(code_point)}" for code_point in range(0x300)
    )
    ids, _ = CachingTokenizer(Path(tokenizer_path).read_text("utf-8")).encode(
        pa.array([text])
    )
    assert ids.tolist() == Tokenizer.from_file(tokenizer_path).encode(text).ids


def test_edge_case_corpus_round_trips_across_multiple_files(
    spark, tmp_path, tokenizer_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents, texts = create_edge_case_corpus(
        spark, [generate_text(seed % 20, 30) for seed in range(40)]
    )
    output_dir = tmp_path / "a folder"
    write_tokens(documents, str(output_dir), tokenizer_path, end_id=70_000)
    assert_rows(
        read_tokens(spark, str(output_dir)),
        list(expected_token_stream(texts, tokenizer_path, 70_000)),
    )
    first_path, *other_paths = sorted(output_dir.glob("*.bin"))
    with open_file(str(first_path)) as file:
        assert other_paths and TokenFile(file).bits == 17
    with pytest.raises(FileExistsError):
        write_tokens(documents, str(output_dir), tokenizer_path, end_id=2)


def test_files_roll_over_when_full_and_missing_file_raises(
    spark, tmp_path, tokenizer_path, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    texts = {seed - 5: generate_text(seed, 30) for seed in range(40)}
    write_tokens(
        create_text_df(spark, texts.items()),
        str(tmp_path),
        tokenizer_path,
        2,
        file_ids=300,
    )
    assert_rows(
        read_tokens(spark, str(tmp_path)),
        list(expected_token_stream(texts, tokenizer_path, 2)),
    )
    files = sorted(tmp_path.glob("*.bin"))
    assert len(files) >= 8
    files[3].unlink()
    with pytest.raises(FileNotFoundError, match=files[3].name):
        read_tokens(spark, str(tmp_path))


def test_reads_from_spark_only_filesystem(spark, tmp_path, mounted, tokenizer_path):
    texts = {seed: generate_text(seed, 30) for seed in range(10)}
    write_tokens(
        create_text_df(spark, texts.items()), str(tmp_path / "ids"), tokenizer_path, 2
    )
    assert_rows(
        read_tokens(spark, f"{mounted}/ids"),
        list(expected_token_stream(texts, tokenizer_path, 2)),
    )


def test_empty_corpus_returns_no_rows(spark, no_documents, tmp_path, tokenizer_path):
    write_tokens(no_documents, str(tmp_path), tokenizer_path, end_id=2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_packed_tokens_query_matches_reference(spark, small_tables, tokenizer_path):
    stream = expected_token_stream(read_documents(small_tables), tokenizer_path, 2)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in stream]
    assert_rows(queries.packed_tokens(spark, small_tables), expected)
