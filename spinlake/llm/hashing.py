"""64-bit hashes of many substrings, tokens or shingles at once, for use inside tasks."""

from functools import cache

import numpy as np
import pyarrow as pa

from spinlake.llm.buffers import CHUNK_BYTES, flatten_strings

WHITESPACE = list(b" \t\n\v\f\r")

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWER_CACHE_SIZE = 4 * CHUNK_BYTES


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection after which every bit depends on every other."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def span_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A polynomial hash of each `values[start:end]`, from one pass of prefix sums."""
    size = len(values)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _get_powers(_BASE, size), out=sums[1:])
    return mix64(
        (sums[ends] - sums[starts]) * _get_powers(_BASE_INVERSE, size + 1)[starts]
    )


def token_hashes(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, and the offsets that bound each text's tokens.

    A token is a longest run of bytes of one class. Bytes of class 0 only separate tokens.
    """
    data, offsets = flatten_strings(texts)
    classes = byte_classes.take(data)
    is_cut = np.ones(len(data) + 1, bool)
    is_cut[1:-1] = classes[1:] != classes[:-1]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    tokens = np.flatnonzero(classes[cuts[:-1]])
    starts, ends = cuts[tokens], cuts[tokens + 1]
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else _compute_powers(base, count)
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _POWER_CACHE_SIZE)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
