"""Quality-based document selection using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
hashed bag-of-n-grams models are fitted, one on high-quality text and one on the full corpus, and
each document is weighted by its likelihood ratio. The paper scores fixed-length examples. This
implementation scores whole documents and normalises the log ratio to a fixed example length to
avoid length bias.
"""

import math
from collections.abc import Iterator
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.buffers import iter_chunks
from spinlake.llm.corpus import document_texts, store
from spinlake.llm.hashing import WHITESPACE, mix64, token_hashes
from spinlake.operators.ranking import with_global_row_number

# Tokens are words and runs of punctuation.
_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[WHITESPACE] = 0
_BYTE_CLASSES[list(punctuation.encode())] = 2

_START_OF_TEXT, _DITTO = 1, 2
_EXAMPLE_TOKENS = 256
# One fold of positive labels is held out from the target model to estimate the sample size.
_FOLDS = 4


def resample_by_quality(
    documents: DataFrame, labels: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample documents that resemble those with `quality` 1 in `labels`.

    Returns `doc_id`, `log_weight`, `draw` and `kept` for every document. `size` defaults to the
    estimated number of high-quality documents: those above the weight threshold that best separates
    held-out positive labels from negative ones (`quality` 0). If either class has no labels, no
    threshold is applied.

    Blank texts get a null weight and are never kept. Null labels and labels for unknown documents
    are ignored. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    is_target = (F.col("quality") == 1) & (F.pmod(F.hash("doc_id"), F.lit(_FOLDS)) > 0)
    weights = compute_importance_weights(documents, valid_labels.filter(is_target))
    if size is None:
        threshold = _find_weight_threshold(
            weights.join(valid_labels.filter(~is_target).distinct(), "doc_id")
        )
        size = weights.filter(F.col("log_weight") >= threshold).count()
    return gumbel_top_k(weights, size, seed)


def compute_importance_weights(
    documents: DataFrame,
    targets: DataFrame,
    buckets: int = 10_000,
    max_targets: int = 200_000,
) -> DataFrame:
    """Compute each document's `log_weight`, the log-likelihood ratio of the target and raw models.

    The raw model is fitted on the full corpus. The target model is fitted on the documents whose
    `doc_id` is in `targets`, deterministically sampled down to at most `max_targets` to limit the
    broadcast size.
    """
    texts = document_texts(documents)
    sample = (
        targets.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_targets)
    )
    flagged = texts.join(
        F.broadcast(sample.withColumn("is_target", F.lit(True))), "doc_id", "left"
    )
    counts = (
        flagged.select("text", F.col("is_target").isNotNull().alias("is_target"))
        .mapInArrow(
            partial(_count_features, buckets),
            "bucket bigint, raw bigint, target bigint",
        )
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("target"))
    )
    raw_counts, target_counts = np.zeros((2, buckets))
    for bucket, raw_count, target_count in counts.collect():
        raw_counts[bucket], target_counts[bucket] = raw_count, target_count
    score_batches = partial(_score_documents, _log_ratios(raw_counts, target_counts))
    return store(texts.mapInArrow(score_batches, "doc_id bigint, log_weight double"))


def gumbel_top_k(weights: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample `size` documents without replacement, in proportion to their weights.

    Adds `draw` (the sampling rank) and `kept`. The noise is derived from a hash of the id, so task
    retries are deterministic. Ranking uses a parallel, range-partitioned sort.
    """
    perturbed = F.col("log_weight") + _gumbel_noise(F.xxhash64("doc_id", F.lit(seed)))
    ranked = with_global_row_number(
        weights, [perturbed.desc_nulls_last(), "doc_id"], "draw"
    )
    return ranked.withColumn(
        "kept", (F.col("draw") <= size) & F.col("log_weight").isNotNull()
    )


def _find_weight_threshold(labelled: DataFrame) -> float:
    """Return the lowest midpoint between adjacent weights that minimises misclassified labels.

    Scaled log weights round to a few thousand distinct integers, so the histogram is small enough
    to collect to the driver.
    """
    gain = F.sum(F.when(F.col("quality") == 0, 1).otherwise(-_FOLDS))
    histogram = sorted(
        labelled.dropna().groupBy(F.round("log_weight")).agg(gain).collect()
    )
    cumulative_gains = np.cumsum([0, *(bin_gain for _, bin_gain in histogram[:-1])])
    split = int(cumulative_gains.argmax())
    has_positives = any(bin_gain < 0 for _, bin_gain in histogram)
    return (
        (histogram[split - 1][0] + histogram[split][0]) / 2
        if split and has_positives
        else -math.inf
    )


def _gumbel_noise(bits: Column) -> Column:
    uniform = (F.shiftrightunsigned(bits, 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def _log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each bucket.

    The target model is smoothed towards the raw model to limit the influence of rare features.
    """
    prior = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + prior)
    return np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram bucket ids as two rows, and the text index of each token.

    Consecutive repeats of a token are replaced with the `_DITTO` sentinel. Otherwise repeated words
    would each hash to a different bucket, and in a large corpus the repetition signal would be lost
    to hash collisions.
    """
    tokens, offsets = token_hashes(texts, _BYTE_CLASSES)
    token_counts = np.diff(offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[offsets[:-1][token_counts > 0]] = _START_OF_TEXT
        return shifted

    tokens[tokens == lag(tokens)] = _DITTO
    ngram_hashes = mix64(np.stack([tokens, tokens + mix64(lag(tokens))]))
    bucket_ids = ((ngram_hashes >> 32) * buckets >> 32).astype(np.int64)
    return bucket_ids, np.repeat(np.arange(len(token_counts)), token_counts)


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for chunk in iter_chunks(batches):
        features, doc_indices = _hash_ngram_features(chunk["text"], buckets)
        is_target = chunk["is_target"].to_numpy(zero_copy_only=False)[doc_indices]
        raw_counts += np.bincount(features.ravel(), minlength=buckets)
        target_counts += np.bincount(
            features.compress(is_target, axis=1).ravel(), minlength=buckets
        )
    yield pa.record_batch(
        {"bucket": np.arange(buckets), "raw": raw_counts, "target": target_counts}
    )


def _score_documents(
    log_ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        features, doc_indices = _hash_ngram_features(chunk["text"], len(log_ratios))
        sums = np.bincount(doc_indices, log_ratios[features].sum(axis=0), len(chunk))
        token_counts = np.bincount(doc_indices, minlength=len(chunk))
        weights = pa.array(
            sums * _EXAMPLE_TOKENS / np.maximum(token_counts, 1), mask=token_counts == 0
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "log_weight": weights})
