"""Strict spans match the reference regexes, and the tree model detects context-dependent PII.

All addresses, numbers and secrets in this module are synthetic.
"""

import random
import re
import time
from hashlib import sha256

import pytest

from spinlake.llm.pii import SpanModel, detect_pii, redact, train_span_model
from spinlake.llm.pii_candidates import (
    iter_candidate_lines,
    find_candidate_spans,
    find_strict_spans,
)
from spinlake.llm.queries import personal_data_report
from tests.comparison import assert_rows
from tests.llm.corpora import (
    collect_by_id,
    create_edge_case_corpus,
    generate_text,
    create_text_df,
)

LABELLED_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.._-+ (\né🎵٣a0",
    "a@b.c",
    "255",
    "256",
    "0001",
    "1.2",
    "4111",
    "1111 1111",
    "+1",
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_digits = [
        (2 * d - 9 * (d > 4)) if i % 2 else d for i, d in enumerate(reversed(digits))
    ]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    spans = [
        (*match.span(), kind)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def generate_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def example(seed):
    rng = random.Random(seed)
    number = f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
    hex_token = f"a{rng.getrandbits(96):024x}"
    context, value, kind = rng.choice(
        [
            ("call ", number, "phone"),
            ("order ", number, None),
            ("password=", hex_token, "secret"),
            ("checksum=", hex_token, None),
            ("", f"{generate_text(seed, 1)} [at] example [dot] org", "email"),
            ("", f"20{rng.randrange(10, 30)}-01-{rng.randrange(10, 29)}", None),
        ]
    )
    prefix = f"{generate_text(seed, 9)}\n{generate_text(seed + 1, 3)} {context}"
    spans = [(len(prefix), len(prefix + value), kind)] if kind else []
    return f"{prefix}{value} {generate_text(seed + 2, 4)}", spans


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(example, range(900)), (None, None), ("1234567", None), ("", [None])]
    return train_span_model(spark.createDataFrame(rows, LABELLED_SCHEMA), trees=6)


def test_strict_spans_match_reference_regexes():
    kinds = set()
    for text in generate_random_texts(20_000):
        actual = [
            (offset + start, offset + end, kind)
            for offset, line in iter_candidate_lines(text)
            for start, end, kind in find_strict_spans(line)
        ]
        assert sorted(actual) == sorted(brute_force(text)), repr(text)
        kinds.update(kind for _, _, kind in actual)
    assert kinds == PATTERNS.keys()


def test_long_repetitive_lines_are_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1.",
        "1 ",
        "a@",
        "+1",
        "a.",
        "=",
        ":",
        "a at ",
        "a-",
        "(1)",
        "AB12 ",
    ):
        line = fragment * (200_000 // len(fragment)) + "@"
        assert isinstance([*find_strict_spans(line), *find_candidate_spans(line)], list)
    assert time.process_time() - start_time < 30


def test_detects_held_out_spans_and_ignores_hard_negatives(spark, model):
    examples = dict(enumerate(map(example, range(1000, 1400))))
    documents = create_text_df(
        spark, ((doc_id, text) for doc_id, (text, _) in examples.items())
    )
    detections = collect_by_id(detect_pii(documents, model))
    is_correct = [
        [(s["start"], s["end"], s["kind"]) for s in detections[doc_id]["spans"]]
        == spans
        for doc_id, (_, spans) in examples.items()
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    phone_detections = detect_pii(documents, model, {"phone": 0.5})
    assert {
        s["kind"]
        for row in collect_by_id(phone_detections).values()
        for s in row["spans"]
    } == {"phone"}


def test_reloaded_model_redacts_edge_case_corpus(spark, model, tmp_path):
    model.save(str(tmp_path))
    text = "🎵 ann@10.0.0.1.example.org\ncall 212-555-0100 or +44 20 7946 0000\norder 212-555-0100"
    documents, texts = create_edge_case_corpus(spark, [text, text])
    texts[0] = texts[1] = "🎵 [EMAIL]\ncall [PHONE] or [PHONE]\norder 212-555-0100"
    detections = detect_pii(documents, SpanModel.load(str(tmp_path)))
    assert_rows(redact(documents, detections), texts.items())


def test_report_lists_strict_spans_when_labels_are_empty(spark):
    documents, texts = create_edge_case_corpus(spark, generate_random_texts(1500))

    def build_expected_row(doc_id, spans):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (
            sum(kind == target_kind for _, _, kind in spans) for target_kind in PATTERNS
        )
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    report = personal_data_report(documents, spark.createDataFrame([], LABELLED_SCHEMA))
    assert_rows(
        report,
        [
            build_expected_row(doc_id, brute_force(text))
            for doc_id, text in texts.items()
        ],
    )


def test_empty_corpus_returns_no_rows(no_documents, model):
    assert redact(no_documents, detect_pii(no_documents, model)).isEmpty()
