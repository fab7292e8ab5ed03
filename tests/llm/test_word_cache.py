"""The word cache bounds memory use, avoids re-encoding words and handles hash collisions."""

import tracemalloc

import pyarrow as pa

from spinlake.llm import word_cache
from spinlake.llm.word_cache import WordCache


def before_spaces(data):
    return data[1:] == ord(" ")


def code_points(word):
    return list(map(ord, word))


def measure_retained_bytes(cache, texts):
    """Return the additional bytes retained by Python, NumPy and Arrow after encoding the texts."""
    cache.encode(pa.array(["warm up"]))
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for text in texts:
            cache.encode(pa.array([text]))
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_baseline
        )
    finally:
        tracemalloc.stop()


def test_memory_overhead_per_cached_word_is_small():
    texts = [
        "".join(f" w{text_index:03}{word_index:03}" for word_index in range(1000))
        for text_index in range(50)
    ]
    cache = WordCache(lambda word: code_points(word[-3:]), before_spaces)
    assert measure_retained_bytes(cache, texts) / 50_000 < 50


def test_text_larger_than_cache_is_not_retained(monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_CACHE_BYTES", 100_000)
    cache = WordCache(lambda word: [1] * len(word), None)
    assert measure_retained_bytes(cache, ["x" * 3_000_000]) < 10_000_000


def test_cached_words_are_not_reencoded():
    cache_misses = []
    cache = WordCache(
        lambda word: cache_misses.append(word) or code_points(word), before_spaces
    )
    cache.encode(pa.array(["one two two"]))
    cache_misses.clear()
    cache.encode(pa.array(["one three two three", "one"]))
    assert cache_misses == [" three"]


def test_hash_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOTS", 2)
    cache = WordCache(code_points, before_spaces)
    for texts in (
        ["a b é 日本 b", "", " \x00 a"],
        [""],
        ["b 日本 c a é"],
        ["a b é 日本 b"],
    ):
        ids, offsets = cache.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [code_points(text) for text in texts]
