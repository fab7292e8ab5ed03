"""PII detection and redaction, using gradient-boosted trees to classify candidate spans."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from types import MappingProxyType

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spinlake.llm.buffers import iter_chunks
from spinlake.llm.corpus import broadcast_if_small, document_texts, store
from spinlake.llm.pii_candidates import (
    KINDS,
    Span,
    features,
    iter_candidate_lines,
    find_candidate_spans,
    find_strict_spans,
)

# Minimum calibrated probability for redaction; lower for kinds where false negatives cost more.
THRESHOLDS = MappingProxyType(
    dict.fromkeys(KINDS, 0.5) | dict.fromkeys(("card", "national_id", "account"), 0.3)
)

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_FEATURES_FIELD = ("features", pa.list_(pa.float64()))
_EXAMPLE_SCHEMA = pa.schema(
    [_FEATURES_FIELD, ("label", pa.float64()), ("held_out", pa.bool_())]
)
_CANDIDATE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *_SPAN_FIELDS, ("strict", pa.bool_()), _FEATURES_FIELD]
)
_SELECTED_SPANS_TYPE = pa.list_(
    pa.struct([*_SPAN_FIELDS, ("strict", pa.bool_()), ("probability", pa.float64())])
)
_RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("spans", _SELECTED_SPANS_TYPE)])
_TEXT_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SpanModel:
    """A gradient-boosted tree classifier with isotonic probability calibration."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add the calibrated `probability` that each candidate is PII, given its `features`."""
        return self.calibration.transform(
            _score_candidates(self.trees, candidates)
        ).drop("score")

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.trees.save(f"{folder}/trees")
        self.calibration.save(f"{folder}/calibration")

    @classmethod
    def load(cls, folder: str) -> "SpanModel":
        """Load a model written by `save`."""
        trees = GBTClassificationModel.load(f"{folder}/trees")
        return cls(trees, IsotonicRegressionModel.load(f"{folder}/calibration"))


def train_span_model(
    labelled_df: DataFrame,
    max_texts: int = 100_000,
    trees: int = 20,
    max_depth: int = 5,
) -> SpanModel | None:
    """Train a model on `text` and ground-truth `spans` (structs of `start`, `end` and `kind`).

    Uses a deterministic sample of up to `max_texts` rows, holding out a quarter for calibration.
    Null texts and spans are treated as empty. Returns None unless the training and calibration
    splits both contain positive and negative examples.
    """
    non_null_df = labelled_df.select("text", "spans").dropna(subset="text")
    sample_df = non_null_df.orderBy(F.xxhash64("text")).limit(max_texts)
    split_df = sample_df.withColumn("held_out", F.pmod(F.hash("text"), F.lit(4)) == 0)
    examples = store(
        split_df.mapInArrow(_label_candidates, from_arrow_schema(_EXAMPLE_SCHEMA))
    )
    if examples.select("held_out", "label").distinct().count() < 4:
        return None
    classifier = GBTClassifier(
        featuresCol="vector", maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).setProbabilityCol("votes")
    gbt_model = classifier.fit(_with_vector(examples.where(~F.col("held_out"))))
    calibrator = IsotonicRegression(featuresCol="score", predictionCol="probability")
    return SpanModel(
        gbt_model,
        calibrator.fit(_score_candidates(gbt_model, examples.where("held_out"))),
    )


def detect_pii(
    documents: DataFrame,
    model: SpanModel | None,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Return each `doc_id` with its `spans` to redact, sorted by start and then in KINDS order.

    Each span has `start` and `end` (code point offsets), `kind`, `strict` and `probability`.
    Strict rule matches are always included. A candidate is included if its probability meets the
    threshold for its kind, strict spans do not fully cover it, and it does not overlap a selected
    candidate of higher probability. Without a model, candidates get a probability of zero.

    Null or empty texts have no spans. Rows with a null id are dropped, and rows are deduplicated
    by id. Only spans are shuffled, never texts.
    """
    texts = document_texts(documents)
    candidates = texts.mapInArrow(
        _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    scored_df = (
        model.judge(candidates)
        if model
        else candidates.withColumn("probability", F.lit(0.0))
    )
    threshold_map = F.create_map(
        *(F.lit(item) for pair in thresholds.items() for item in pair)
    )
    probability = (
        F.when(F.col("strict"), 1.0)
        .otherwise(F.col("probability"))
        .alias("probability")
    )
    selected_df = (
        scored_df.where(
            F.col("strict") | (F.col("probability") >= threshold_map[F.col("kind")])
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.struct("start", "end", "kind", "strict", probability)
            ).alias("spans")
        )
        .mapInArrow(_select_spans, from_arrow_schema(_RESULT_SCHEMA))
    )
    detections = texts.select("doc_id").join(selected_df, "doc_id", "left")
    return detections.withColumn("spans", F.coalesce("spans", F.array()))


def redact(documents: DataFrame, detections: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, with detected spans replaced by placeholders such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder.
    """
    spans_df = broadcast_if_small(
        store(detections.where(F.size("spans") > 0).select("doc_id", "spans"))
    )
    joined_df = document_texts(documents).join(spans_df, "doc_id", "left")
    return joined_df.mapInArrow(_replace_spans, "doc_id bigint, text string")


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector("features"))


def _score_candidates(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    score = vector_to_array("votes")[1].alias("score")
    return trees.transform(_with_vector(df)).select(*df.columns, score)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_examples(
        text: str, spans: list[dict] | None, held_out: bool
    ) -> Iterator[dict]:
        true_spans = {
            (span["start"], span["end"], span["kind"])
            for span in filter(None, spans or ())
        }
        for offset, line in iter_candidate_lines(text):
            for span in find_candidate_spans(line):
                label = float(
                    (offset + span.start, offset + span.end, span.kind) in true_spans
                )
                yield {
                    "features": features(line, span),
                    "label": label,
                    "held_out": held_out,
                }

    for chunk in iter_chunks(batches, budget=_TEXT_BYTES_PER_BATCH):
        rows = [
            example for row in chunk.to_pylist() for example in iter_examples(**row)
        ]
        yield pa.RecordBatch.from_pylist(rows, _EXAMPLE_SCHEMA)


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_candidates(doc_id: int, text: str) -> Iterator[dict]:
        for offset, line in iter_candidate_lines(text):
            strict_spans, covered_mask = set(find_strict_spans(line)), bytearray(
                len(line)
            )
            for span in strict_spans:
                _mark_span(covered_mask, span.start, span.end)
            uncovered_spans = (
                span
                for span in find_candidate_spans(line)
                if 0 in covered_mask[span.start : span.end]
            )
            for span in (*strict_spans, *uncovered_spans):
                span_fields = Span(
                    offset + span.start, offset + span.end, span.kind
                )._asdict()
                scoring_fields = {
                    "strict": span in strict_spans,
                    "features": features(line, span),
                }
                yield {"doc_id": doc_id, **span_fields, **scoring_fields}

    for chunk in iter_chunks(batches, budget=_TEXT_BYTES_PER_BATCH):
        rows = [
            candidate
            for row in chunk.to_pylist()
            for candidate in iter_candidates(**row)
        ]
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _select_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def resolve_overlaps(spans: list[dict]) -> list[dict]:
        selected = [span for span in spans if span["strict"]]
        covered_mask = bytearray(max(span["end"] for span in spans))
        spans.sort(key=lambda s: (-s["probability"], s["start"], -s["end"], s["kind"]))
        for span in spans:
            if (
                not span["strict"]
                and 1 not in covered_mask[span["start"] : span["end"]]
            ):
                _mark_span(covered_mask, span["start"], span["end"])
                selected.append(span)
        return sorted(
            selected, key=lambda s: (s["start"], KINDS.index(s["kind"]), s["end"])
        )

    for chunk in iter_chunks(batches, "spans"):
        spans = [
            resolve_overlaps(doc_spans) for doc_spans in chunk["spans"].to_pylist()
        ]
        yield pa.record_batch([chunk["doc_id"], spans], schema=_RESULT_SCHEMA)


def _replace_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def redact_text(text: str, spans: list[dict] | None) -> str:
        parts, cursor = [], 0
        for span in spans or ():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    for chunk in iter_chunks(batches, budget=_TEXT_BYTES_PER_BATCH):
        texts = map(redact_text, chunk["text"].to_pylist(), chunk["spans"].to_pylist())
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text": pa.array(texts, pa.string())}
        )


def _mark_span(mask: bytearray, start: int, end: int) -> None:
    mask[start:end] = b"\1" * (end - start)
