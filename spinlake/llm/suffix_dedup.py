"""Exact substring deduplication of a corpus using distributed prefix doubling.

A window is the first `length` bytes of a suffix. Ranking the suffix at every byte would shuffle
on the order of a hundred times the corpus size, so three lossless reductions are applied first:

1. A window's anchor (minimizer) is its half-length substring with the smallest hash. Equal windows
   have equal anchors, so only windows that share an anchor need to be ranked.
2. Consecutive windows with the same anchor form a segment. Duplicate segments, identified by 128
   hash bits, are ranked once with a weight of 2.
3. Equal windows also have their anchor at the same offset, so prefix doubling runs on a sparse set
   of suffixes, one per block aligned to the anchor. Only the final step visits every byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spinlake.llm.buffers import iter_chunks, flatten_strings, to_list_array, run_starts
from spinlake.llm.corpus import evaluate_once, document_texts, store
from spinlake.llm.hashing import span_hashes
from spinlake.operators.joins import join_group_aggregates
from spinlake.operators.ranking import with_global_row_number

_SEGMENT_SCHEMA = (
    "anchor bigint, content bigint, doc_id bigint, start int, windows int, phase int"
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, starts array<int>, ends array<int>, kept binary"
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class _WindowLengths:
    """Window length in bytes and the derived anchor, block and core lengths."""

    window: int

    @property
    def anchor(self) -> int:
        return self.window // 2

    @property
    def block(self) -> int:
        return max(self.window // 8, 1)

    @property
    def core(self) -> int:
        """Total length of the full blocks that fit in a window at any alignment."""
        return (self.window - self.block + 1) // self.block * self.block


def remove_repeated_substrings(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Substrings never
    span documents. Returns `doc_id`, `n_bytes`, the `starts` and `ends` of the removed UTF-8 byte
    ranges, and the `kept` bytes. A range boundary may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Rows with a null
    id are dropped. Rows are deduplicated by id, so rows sharing an id do not count as repeats.
    """
    if length < 2:
        raise ValueError("a repeat must be at least two bytes long")
    lengths = _WindowLengths(length)
    texts = document_texts(documents)
    segments = store(_distinct_segments(texts, lengths))
    candidates = store(
        _with_segment_bytes(texts, _filter_shared_anchors(segments), lengths)
    )
    ranked_segments = candidates.join(
        _rank_by_prefix_doubling(candidates, lengths), "stretch"
    )

    # Summing `change` over the ranges containing a window gives 1 if it is unique, 0 if repeated.
    unique_segments = segments.filter(F.col("weight") == 1).select(
        "doc_id", "start", "windows"
    )
    changes = store(_find_repeated_windows(ranked_segments, lengths)).union(
        unique_segments.select("*", F.lit(1))
    )
    changes_by_doc = changes.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "change")).alias("changes")
    )
    return texts.join(changes_by_doc, "doc_id", "left").mapInArrow(
        partial(_cut, length), _RESULT_SCHEMA
    )


def _distinct_segments(texts: DataFrame, lengths: _WindowLengths) -> DataFrame:
    """Deduplicate segments, keeping an arbitrary occurrence with `weight` 2 if it has duplicates."""
    location_aggs = (
        F.first(name).alias(name) for name in ("doc_id", "start", "windows", "phase")
    )
    return (
        texts.mapInArrow(partial(_find_segments, lengths), _SEGMENT_SCHEMA)
        .groupBy("anchor", "content")
        .agg(
            F.least(F.count("*"), F.lit(2)).cast("int").alias("weight"), *location_aggs
        )
        .drop("content")
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments that share an anchor, unless all segments of that anchor are known duplicates."""
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.count("*").alias("size"), F.min("weight").alias("lightest"))
        .filter((F.col("size") > 1) & (F.col("lightest") == 1))
    )
    return join_group_aggregates(
        segments, store(shared_anchors), ["anchor"], "size", "left_semi"
    )


def _with_segment_bytes(
    texts: DataFrame, segments: DataFrame, lengths: _WindowLengths
) -> DataFrame:
    """Add each segment's `bytes` and a unique segment id in the `stretch` column."""
    locations = F.collect_list(F.struct("start", "windows", "phase", "weight")).alias(
        "places"
    )
    segments_by_doc = segments.groupBy("doc_id").agg(locations)

    def add_bytes_field(text: Column, segment: Column) -> Column:
        num_bytes = segment["windows"] + lengths.window - 1
        return segment.withField(
            "bytes", F.substring(text, segment["start"] + 1, num_bytes)
        )

    segment_structs = evaluate_once(
        F.col("text").cast("binary"),
        lambda text: F.transform(
            "places", lambda segment: add_bytes_field(text, segment)
        ),
    )
    extracted_df = texts.join(segments_by_doc, "doc_id").select(
        "doc_id", F.inline(segment_structs)
    )
    return extracted_df.withColumn("stretch", F.monotonically_increasing_id())


def _rank_by_prefix_doubling(segments: DataFrame, lengths: _WindowLengths) -> DataFrame:
    """Return each segment's `ranks`, an offset-to-rank map of sampled suffixes with repeated cores.

    Suffixes are initially ranked by their first block. Each iteration pairs a suffix's rank with
    the rank at a later offset to double the prefix length, until no ties remain or the prefix
    covers the core.
    """
    max_offset = F.length("bytes") - lengths.block
    suffixes = segments.withColumn(
        "at", F.explode(F.sequence("phase", max_offset, F.lit(lengths.block)))
    )
    ranked_df = _rerank(
        suffixes, {"block": F.substring("bytes", F.col("at") + 1, lengths.block)}
    )
    prefix_length = lengths.block
    while prefix_length < lengths.core and not ranked_df.isEmpty():
        offset = min(prefix_length, lengths.core - prefix_length)
        next_rank = F.try_element_at("ranks", F.col("at") + offset)
        suffixes = ranked_df.select("*", F.explode("ranks").alias("at", "rank"))
        ranked_df = _rerank(suffixes, {"front": F.col("rank"), "back": next_rank})
        prefix_length += offset
    return ranked_df.select("stretch", "ranks")


def _rerank(suffixes: DataFrame, sort_key: dict[str, Column]) -> DataFrame:
    """Dense-rank suffixes by `sort_key`, dropping unique ones since they cannot be repeats.

    Keys are aggregated before sorting, so even a very frequent prefix is sorted as a single row.
    """
    keyed_df = (
        suffixes.withColumns(sort_key)
        .select("stretch", "weight", "at", *sort_key)
        .dropna()
    )
    duplicate_keys = (
        keyed_df.groupBy(*sort_key)
        .agg(F.sum("weight").alias("ties"))
        .filter(F.col("ties") > 1)
    )
    ranks = with_global_row_number(store(duplicate_keys), list(sort_key), "rank")
    return store(
        join_group_aggregates(keyed_df, ranks, list(sort_key), "ties")
        .groupBy("stretch", "weight")
        .agg(F.map_from_entries(F.collect_list(F.struct("at", "rank"))).alias("ranks"))
    )


def _find_repeated_windows(
    ranked_segments: DataFrame, lengths: _WindowLengths
) -> DataFrame:
    """Find repeated windows in unique segments: those with a repeated core, minus the unique ones.

    This final step keys each window by its core's rank and the few bytes before and after the core.
    Returning the result as deltas avoids joining the duplicate keys back to their windows.
    """
    core_start = F.col("at")
    window_start = F.col("window")
    min_start = F.greatest(core_start - lengths.block + 1, F.lit(0))
    max_start = F.least(core_start, F.col("windows") - 1)
    repeated_cores = ranked_segments.select(
        "*", F.explode("ranks").alias("at", "rank")
    ).filter(min_start <= max_start)
    core_offset = core_start - window_start
    edge_bytes = F.concat(
        F.substring("bytes", window_start + 1, core_offset),
        F.substring(
            "bytes",
            core_start + lengths.core + 1,
            lengths.window - lengths.core - core_offset,
        ),
    )
    unique_windows = (
        repeated_cores.withColumn("window", F.explode(F.sequence(min_start, max_start)))
        .groupBy("rank", core_offset.alias("lead"), edge_bytes.alias("rim"))
        .agg(
            F.sum("weight").alias("ties"),
            F.min("doc_id").alias("doc_id"),
            F.min(F.col("start") + window_start).alias("start"),
        )
        .filter(F.col("ties") == 1)
        .select("doc_id", "start", F.lit(1).alias("windows"), F.lit(1).alias("change"))
    )
    candidate_cores = repeated_cores.filter(F.col("weight") == 1)
    return unique_windows.union(
        candidate_cores.select(
            "doc_id", F.col("start") + min_start, max_start - min_start + 1, F.lit(-1)
        )
    )


def _find_segments(
    lengths: _WindowLengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, offsets = flatten_strings(chunk["text"])
        if len(data) < lengths.window:
            continue
        hashes = span_hashes(
            data, slice(None, -lengths.anchor), slice(lengths.anchor, None)
        )
        anchors = _sliding_argmin(hashes, lengths.window - lengths.anchor + 1)
        starts = np.union1d(run_starts(anchors), offsets[offsets < len(anchors)])
        doc_indexes = np.searchsorted(offsets, starts, "right") - 1
        max_ends = offsets[doc_indexes + 1] - lengths.window + 1
        ends = np.minimum(np.append(starts[1:], len(anchors)), max_ends)
        starts, ends, doc_indexes = (
            values[starts < ends] for values in (starts, ends, doc_indexes)
        )

        text, bounds = data.tobytes(), zip(
            starts.tolist(), (ends + lengths.window - 1).tolist()
        )
        content_hashes = np.array(
            [xxh3_64_intdigest(text[a:b]) for a, b in bounds], np.uint64
        )
        yield pa.record_batch(
            {
                "anchor": hashes[anchors[starts]].view(np.int64),
                "content": content_hashes.view(np.int64),
                "doc_id": chunk["doc_id"].take(doc_indexes),
                "start": (starts - offsets[doc_indexes]).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "phase": ((anchors[starts] - starts) % lengths.block).astype(np.int32),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _LOW_32_MASK).view(np.int64)


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        removed_ranges = [
            _find_removed_ranges(len(t), c.values, length)
            for t, c in zip(texts, chunk["changes"])
        ]
        deduplicated_texts = [
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            for text, (starts, ends) in zip(texts, removed_ranges)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "starts": to_list_array([starts for starts, _ in removed_ranges]),
                "ends": to_list_array([ends for _, ends in removed_ranges]),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )


def _find_removed_ranges(
    num_bytes: int, changes: pa.StructArray | None, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal byte ranges covered by repeated windows."""
    deltas = np.zeros(max(num_bytes - length + 1, 0) + 1, np.int32)
    if changes is not None:
        start, num_windows, change = (field.to_numpy() for field in changes.flatten())
        np.add.at(deltas, start, change)
        np.add.at(deltas, start + num_windows, -change)
    repeat_offsets = np.flatnonzero(np.cumsum(deltas[:-1], dtype=np.int32) == 0)
    gaps = np.flatnonzero(np.diff(repeat_offsets) > length)
    range_starts = np.concatenate([repeat_offsets[:1], repeat_offsets[gaps + 1]])
    return (
        range_starts,
        np.concatenate([repeat_offsets[gaps], repeat_offsets[-1:]]) + length,
    )
