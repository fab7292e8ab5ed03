"""Batch tokenization with a cache that calls the tokenizer roughly once per distinct word."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinlake.llm.buffers import flatten_strings
from spinlake.llm.hashing import span_hashes

# Fits about 800,000 words and their token ids.
_MAX_CACHE_BYTES = 32 << 20
_SLOTS = 1 << 21


class WordCache:
    """Cache of packed token ids by word, populated on demand and cleared when full.

    `breaks` marks the byte boundaries where a text can be split without changing its token ids.
    If it is None, each text is treated as a single word.

    The cache persists across jobs in a Python worker, so words and token ids are interleaved in
    one buffer. Storing them as Python objects would take four times the memory.
    """

    def __init__(
        self,
        encode: Callable[[str], list[int]],
        breaks: Callable[[np.ndarray], np.ndarray] | None,
    ):
        self._encode, self._breaks = encode, breaks
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_strings(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._breaks:
            is_split[1:-1] = self._breaks(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        token_bytes, byte_offsets = flatten_strings(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return (
            token_bytes.view(np.uint32),
            byte_offsets[np.searchsorted(splits, offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids by hash slot, tokenizing on a cache miss or collision."""
        data, offsets = flatten_strings(words)
        slots = span_hashes(data, offsets[:-1], offsets[1:]) % _SLOTS
        indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._at(indices), words))
        indices[misses] = self._add(
            words.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        self._places[slots[misses]] = indices[misses]
        token_ids = self._at(indices + 1)
        if (
            len(self._data) + self._bounds.itemsize * len(self._bounds)
            > _MAX_CACHE_BYTES
        ):
            self._clear()
        return token_ids

    def _add(self, words: list[bytes]) -> np.ndarray:
        """Append each word followed by its token ids, and return the words' entry indices."""
        data = self._data
        offsets = self._bounds
        start_index = len(self._bounds) - 1
        for word in words:
            token_ids = array("I", self._encode(word.decode()))
            data += word
            offsets.append(len(data))
            data += token_ids
            offsets.append(len(data))
        return np.arange(start_index, len(offsets) - 1, 2)

    def _at(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) - 1, buffers
        ).take(indices)

    def _clear(self) -> None:
        """Reset the cache so that every slot points to the empty word."""
        self._places = np.zeros(_SLOTS, np.int32)
        self._data, self._bounds = bytearray(), array("q", [0])
        self._add([b""])
