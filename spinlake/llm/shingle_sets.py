"""Build hashed word shingle sets and compare a bounded number of them within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinlake.llm.buffers import offsets_of, concat_ranges, run_starts
from spinlake.llm.hashing import WHITESPACE, mix64, span_hashes, token_hashes

SIGNATURE_SIZE = 128

_IS_WORD_BYTE = np.ones(256, np.uint8)
_IS_WORD_BYTE[WHITESPACE] = 0
_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64))[:, None] | 1
_SHINGLE_BATCH_SIZE = 1024
# For shingles in more sets than this, matrix multiplication is cheaper than enumerating pairs.
_SMALL_SET_COUNT = 8


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, ignoring case.

    Words are split on ASCII whitespace. A text with fewer than `width` words, including an empty
    text, produces one shingle.
    """
    word_hashes, offsets = token_hashes(pc.utf8_lower(texts), _IS_WORD_BYTE)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    hashes = span_hashes(
        word_hashes,
        starts,
        starts + np.repeat(np.minimum(word_counts, width), shingle_counts),
    )
    sorted_hashes = map(np.sort, np.split(hashes, offsets_of(shingle_counts)[1:-1]))
    return [values[run_starts(values)] for values in sorted_hashes]


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature; the per-position match probability is the Jaccard similarity."""
    batches = (
        shingles[i : i + _SHINGLE_BATCH_SIZE]
        for i in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
    )
    return np.min(
        [(_PERMUTATIONS * batch).min(axis=1) for batch in batches], axis=0
    ).astype(np.int32)


def sketch_signature(signature: np.ndarray) -> np.ndarray:
    """Pack a 2-bit MinHash sketch: two 64-bit words for bit 0 of each value, then two for bit 1."""
    return np.packbits(np.concatenate([signature & 1, signature & 2])).view(np.int64)


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of intersection sizes of sets i and j for i < j, with zeros elsewhere."""
    num_sets = len(sets)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(num_sets), [len(values) for values in sets])[order]
    starts = run_starts(shingles[order])
    frequencies = np.diff(starts, append=len(order))
    intersections = np.zeros((num_sets, num_sets), np.int64)

    is_rare = frequencies <= _SMALL_SET_COUNT
    for left, right in iter_pairs_in_ranges(starts[is_rare], frequencies[is_rare]):
        np.add.at(intersections.ravel(), set_ids[left] * num_sets + set_ids[right], 1)
    starts = starts[~is_rare]
    frequencies = frequencies[~is_rare]
    for i in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        sizes = frequencies[i : i + _SHINGLE_BATCH_SIZE]
        columns = np.repeat(np.arange(len(sizes)), sizes)
        incidence = np.zeros((num_sets, len(sizes)), np.float32)
        incidence[
            set_ids[concat_ranges(starts[i : i + _SHINGLE_BATCH_SIZE], sizes)], columns
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return np.triu(intersections, 1)


def iter_pairs_in_ranges(
    starts: np.ndarray, sizes: np.ndarray, prefix_sizes: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs within each range, batched by increasing distance.

    If `prefix_sizes` is given, only yield pairs with at least one index in the range's prefix.
    """
    prefix_sizes = sizes if prefix_sizes is None else prefix_sizes
    left = concat_ranges(starts, prefix_sizes)
    ends = np.repeat(starts + sizes, prefix_sizes)
    distance = 1
    while (in_range := left + distance < ends).any():
        left, ends = left[in_range], ends[in_range]
        yield left, left + distance
        distance += 1


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Apply union-find to edges in place; `roots` maps each node to its component's smallest node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
