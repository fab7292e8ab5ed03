"""Candidate span generation and feature extraction for PII detection.

Strict rules match spans that are always redacted. High-recall patterns generate many more
candidates, which may overlap and are often false positives. All patterns run in linear time, and
spans never cross a newline.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "account", "secret")
STRICT_KINDS = KINDS[:4]


class Span(NamedTuple):
    """A half-open range of code points, [`start`, `end`), and its PII kind."""

    start: int
    end: int
    kind: str


_TRIGGER_PATTERN = re.compile(r"[0-9@=:(\[]")
_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGIT_SEQUENCE_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_CANDIDATE_PATTERNS = {
    "email": re.compile(
        rf"(?<![\w.%+-])([\w.%+-]{{1,64}}{_AT_PATTERN}(?:[\w-]{{1,63}}{_DOT_PATTERN}){{1,5}}\w+)"
    ),
    "ip": re.compile(
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"
    ),
    "account": re.compile(
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
    ),
    "secret": re.compile(r"(?<![\w+/-])(?=[\w+/-]*[0-9])([A-Za-z0-9_+/-]{12,})"),
}
_ASSIGNED_VALUE_PATTERN = re.compile(r"[=:] ?[\"']?([^\s\"',;]{5,}[^\s\"',;.])")
_NUMBER_GROUP_PATTERN = re.compile(r"\+?\(?[0-9]+\)?")
_NUMBER_PATTERN = re.compile(
    rf"{_NUMBER_GROUP_PATTERN.pattern}(?:[ ./-]?{_NUMBER_GROUP_PATTERN.pattern})*"
)
_DIGITS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(12, 20),
    "national_id": range(9, 12),
}

# Context keywords that often precede, in order: a phone number, a card or account, a national id,
# a secret, a network address, and a non-PII identifier.
_KEYWORD_PATTERNS = [
    re.compile(pattern, re.IGNORECASE)
    for pattern in (
        r"\b(?:t[eé]l|phone|call|mobil|móvil|fax|contact|mail|write)",
        r"\b(?:card|carte|karte|tarjeta|visa|pay|iban|account|konto)",
        r"\b(?:ssn|social|tax|passport|identity)",
        r"passw|pwd|secret|token|key|auth|bearer",
        r"\b(?:ip|host|client|address)\b",
        r"\b(?:order|invoice|isbn|version|build|commit|checksum|sha|item|ref|date|total|serial)",
    )
]
_CONTEXT_CHARS = 28
_COUNTED_PUNCTUATION = " -.:/(@+_["


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield `(offset, line)` for each line that passes a cheap prefilter for possible PII."""
    offset = 0
    for line in text.split("\n"):
        if _TRIGGER_PATTERN.search(line) or " dot " in line:
            yield offset, line
        offset += len(line) + 1


def find_strict_spans(line: str) -> Iterator[Span]:
    """Find email and IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is not
    retried.
    """
    cursor = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(line):
        start = cursor + len(
            line[cursor : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        cursor = match.end() if start < match.start() else match.start() + 1
        if start < match.start():
            yield Span(start, match.end(), "email")
    for match in _IPV4_PATTERN.finditer(line):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span(*match.span(), "ip")
    for match in _DIGIT_SEQUENCE_PATTERN.finditer(line):
        if 12 <= _count_digits(match[0]) <= 19 and passes_luhn(match[0]):
            yield Span(*match.span(), "card")
    for match in _INTERNATIONAL_PHONE_PATTERN.finditer(line):
        if 9 <= _count_digits(match[0]) <= 15:
            yield Span(*match.span(), "phone")


def find_candidate_spans(line: str) -> list[Span]:
    """Find spans resembling obfuscated emails, IPv6 addresses, long numbers, accounts or secrets.

    Each number also produces candidates without its first or last digit group, since that group
    may belong to the surrounding text.
    """
    spans = {
        Span(*match.span(1), "secret")
        for match in _ASSIGNED_VALUE_PATTERN.finditer(line)
    }
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        spans.update(Span(*match.span(1), kind) for match in pattern.finditer(line))
    for number_match in _NUMBER_PATTERN.finditer(line):
        groups = [
            group.span()
            for group in _NUMBER_GROUP_PATTERN.finditer(line, *number_match.span())
        ]
        for candidate_groups in filter(None, (groups, groups[1:], groups[:-1])):
            start, end = candidate_groups[0][0], candidate_groups[-1][1]
            num_digits = _count_digits(line[start:end])
            kinds = (
                kind
                for kind, valid_lengths in _DIGITS_BY_KIND.items()
                if num_digits in valid_lengths
            )
            spans.update(Span(start, end, kind) for kind in kinds)
    return sorted(spans)


def features(line: str, span: Span) -> list[float]:
    """Build a feature vector from the span's format and its surrounding context."""
    value = line[span.start : span.end]
    before = line[max(span.start - _CONTEXT_CHARS, 0) : span.start].rjust(
        _CONTEXT_CHARS
    )
    after = line[span.end : span.end + 2]
    run_lengths = [len(digit_run) for digit_run in re.findall("[0-9]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    format_features = [
        *(span.kind == kind for kind in KINDS),
        len(value),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        *(value.count(char) for char in _COUNTED_PUNCTUATION),
        *(
            sum(run_lengths),
            len(run_lengths),
            max(run_lengths),
            run_lengths[0],
            run_lengths[-1],
        ),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        passes_luhn(value),
        _passes_iban_check(value),
        "dot" in value,
        " at " in value,
    ]
    context_features = [
        *(
            max((match.end() for match in pattern.finditer(before)), default=0)
            for pattern in _KEYWORD_PATTERNS
        ),
        *(char in before[-3:] for char in '=:"'),
        any(map(str.isdigit, before[-3:])),
        any(map(str.isdigit, after)),
        before[-1:].isalnum() or after[:1].isalnum(),
        before[-1] == " ",
        after.rstrip(".,")[:1] in ("", " ") or after[1:] == " ",
    ]
    return [float(feature) for feature in format_features + context_features]


def passes_luhn(number: str) -> bool:
    """Return whether the digits in `number` pass the Luhn checksum used by payment cards."""
    values = [int(char) for char in reversed(number) if char in digits]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _passes_iban_check(value: str) -> bool:
    iban = value.replace(" ", "")
    if not (iban.isascii() and iban.isalnum() and len(iban) <= 34):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _count_digits(text: str) -> int:
    return sum(map(text.count, digits))
