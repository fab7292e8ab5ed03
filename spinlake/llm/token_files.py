"""Write and read a corpus as a single ordered stream of bit-packed token ids.

A folder contains one `token_format` file per range of document ids, plus a Parquet manifest with
each file's offset in the stream. The manifest is written last and acts as the commit marker.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spinlake.llm.bit_packing import bits_per_id
from spinlake.llm.buffers import iter_chunks, run_starts
from spinlake.llm.caching_tokenizer import CachingTokenizer
from spinlake.llm.corpus import broadcast_if_small, document_texts, store
from spinlake.llm.task_files import (
    new_file,
    iter_open_files,
    list_stored_files,
    require_empty_folder,
)
from spinlake.llm.token_format import TokenFile, write_token_file

MANIFEST_FILE = "manifest.parquet"

# Large enough that most words repeat within a chunk.
_TEXT_BYTES_PER_CHUNK = 4 << 20
_IDS_PER_BATCH = 1 << 20

# (document ids, token count per document, concatenated token ids)
_TokenChunk = tuple[np.ndarray, np.ndarray, np.ndarray]

_load_tokenizer = lru_cache(maxsize=1)(CachingTokenizer)


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids in ascending `doc_id` order.

    Ids are packed at the minimum bit width for the vocabulary. The folder must be new or empty.
    Files roll over soon after reaching `file_ids` tokens, always at a document boundary.

    Null or empty text is stored as just `end_id`. Rows with a null `doc_id` are dropped and the
    rest are deduplicated by `doc_id`. Empty input produces an empty manifest.
    """
    uri = require_empty_folder(documents.sparkSession, folder)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = bits_per_id(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )
    files = store(
        document_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_write_range, uri, definition, end_id, bits, file_ids),
            "name string, first_doc_id bigint, n_tokens bigint",
        )
    )
    # An unpartitioned window is safe here: there is only one row per file.
    file_window = Window.orderBy("first_doc_id")
    start_offset = F.sum("n_tokens").over(file_window) - F.col("n_tokens")
    manifest = files.withColumns(
        {"number": F.row_number().over(file_window) - 1, "start": start_offset}
    )
    manifest.write.parquet(f"{folder}/{MANIFEST_FILE}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values, readable with `numpy.frombuffer`.
    Raises FileNotFoundError if a file listed in the manifest is missing.
    """
    manifest = spark.read.parquet(f"{folder}/{MANIFEST_FILE}")
    files = list_stored_files(spark, folder, "tokens-*.bin")
    if missing_file := manifest.select("name").subtract(files.select("name")).first():
        raise FileNotFoundError(f"{folder}/{missing_file.name}")
    return files.join(broadcast_if_small(manifest), "name").mapInArrow(
        _read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_range(
    uri: str,
    definition: str,
    end_id: int,
    bits: int,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize_chunk(chunk: pa.RecordBatch) -> _TokenChunk:
        token_ids, offsets = _load_tokenizer(definition).encode(chunk["text"])
        return (
            chunk["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
            np.insert(token_ids, offsets[1:], end_id),
        )

    chunks = map(tokenize_chunk, iter_chunks(batches, budget=_TEXT_BYTES_PER_CHUNK))
    for first_chunk in chunks:
        first_doc_id = int(first_chunk[0][0])
        filename = f"tokens-{first_doc_id:020d}.bin"
        with new_file(uri, filename) as stream:
            n_tokens = write_token_file(
                stream, bits, _take_until_full(chain([first_chunk], chunks), file_ids)
            )
        yield pa.record_batch(
            {"name": [filename], "first_doc_id": [first_doc_id], "n_tokens": [n_tokens]}
        )


def _take_until_full(
    chunks: Iterator[_TokenChunk], token_budget: int
) -> Iterator[_TokenChunk]:
    for doc_ids, token_counts, token_ids in chunks:
        yield doc_ids, token_counts, token_ids
        if (token_budget := token_budget - len(token_ids)) <= 0:
            return


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry, file in iter_open_files(batches):
        yield from _read_documents(TokenFile(file), entry["start"])


def _read_documents(
    token_file: TokenFile, start_offset: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = run_starts(token_file.bounds[:-1] // _IDS_PER_BATCH)
    for start, stop in pairwise([*batch_starts, len(token_file.doc_ids)]):
        offsets = token_file.bounds[start : stop + 1]
        token_ids = token_file.ids(int(offsets[0]), int(offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": token_file.doc_ids[start:stop],
                "start": start_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": [
                    token_ids[lo:hi].tobytes()
                    for lo, hi in pairwise((offsets - offsets[0]).tolist())
                ],
            }
        )
