"""Helpers for chunking Arrow batches and converting to and from flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays a task derives from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 17


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about `budget` bytes or list elements in a non-null column."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        chunk_ids = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // budget
        for start, end in pairwise([*run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, end - start)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets delimiting each string."""
    binary_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert integer arrays to a single Arrow `array<int>` column."""
    offsets = offsets_of([len(array) for array in arrays])
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(arrays).astype(np.int32, copy=False)
    )


def offsets_of(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` for each start and size."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
