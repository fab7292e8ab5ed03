"""File format for bit-packed token ids, with random access by token offset.

    blocks     packed token ids, in byte-aligned blocks
    offsets    byte offset of each block, followed by the end offset of the last block
    firsts     token offset of each block, followed by the total token count
    bounds     token offset of each document, followed by the total token count
    doc_ids    document ids in ascending order
    trailer    bits per id, block count, document count, "SPINTOK1"

All numbers after the blocks are little-endian 64-bit integers.
"""

import struct
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from spinlake.llm.bit_packing import pack, packed_size, unpack
from spinlake.llm.buffers import offsets_of

BLOCK_IDS = 1 << 16

_MAGIC = b"SPINTOK1"
_TRAILER = struct.Struct("<3q8s")


def write_token_file(
    stream: pa.NativeFile,
    bits: int,
    chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> int:
    """Write (document ids, token counts, token ids) chunks and return the total token count."""
    block_byte_counts, block_token_counts, doc_ids, doc_token_counts = (
        array("q") for _ in range(4)
    )
    for chunk_doc_ids, token_counts, token_ids in chunks:
        doc_ids.extend(chunk_doc_ids.tolist())
        doc_token_counts.extend(token_counts.tolist())
        for offset in range(0, len(token_ids), BLOCK_IDS):
            block = token_ids[offset : offset + BLOCK_IDS]
            block_byte_counts.append(stream.write(pack(block, bits)))
            block_token_counts.append(len(block))
    for table in (
        *map(offsets_of, (block_byte_counts, block_token_counts, doc_token_counts)),
        doc_ids,
    ):
        stream.write(np.asarray(table, "<i8").tobytes())
    stream.write(_TRAILER.pack(bits, len(block_token_counts), len(doc_ids), _MAGIC))
    return sum(block_token_counts)


class TokenFile:
    """Random-access reader for an open token file. Only the index tables are held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER.size, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.bits, n_blocks, n_docs, _ = _TRAILER.unpack(trailer)
        offsets = offsets_of([n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs])
        tables = np.frombuffer(
            file.read_at(8 * offsets[-1], trailer_offset - 8 * offsets[-1]), "<i8"
        )
        self._offsets, self._firsts, self.bounds, self.doc_ids = np.split(
            tables, offsets[1:-1]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets [`start`, `stop`), reading only the bytes needed."""
        if not 0 <= start <= stop <= self._firsts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        chunks = [np.empty(0, "<u4")]
        first_block = np.searchsorted(self._firsts, start, "right") - 1
        for block in range(first_block, np.searchsorted(self._firsts, stop)):
            block_start, block_stop = self._firsts[block : block + 2].tolist()
            lo = max(start, block_start) - block_start
            hi = min(stop, block_stop) - block_start
            byte_offset, bit_offset = divmod(lo * self.bits, 8)
            n_bytes = packed_size(hi, self.bits) - byte_offset
            packed = self._file.read_at(n_bytes, self._offsets[block] + byte_offset)
            chunks.append(unpack(packed, self.bits, hi - lo, bit_offset))
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of a single document."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[index : index + 1]:
            raise KeyError(doc_id)
        return self.ids(*self.bounds[index : index + 2].tolist())
