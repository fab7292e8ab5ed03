"""SentencePiece tokenisation that maps each piece to its byte offsets in the source text.

Normalisation is implemented here to track the source offset of every byte. The sentencepiece
library then segments the normalised text with its own normaliser disabled. Where the model allows
it, results are cached so that each distinct word is segmented only once.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from spinlake.llm.buffers import offsets_of
from spinlake.llm.character_map import CharacterMap, Rewrite
from spinlake.llm.word_cache import WordCache

_SPACE_MARK = "▁"
_SPACE = ord(" ")

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_TYPE = 3
_USER_DEFINED = 4
_UNUSED = 5
_MODEL_TYPE = 3
_BPE = 2
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_DUMMY_SPACE = 3
_SQUEEZE_SPACES = 4
# A normaliser message that clears the three fields above when appended to a serialised model.
_IDENTITY_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


class PieceModel:
    """A SentencePiece model loaded from the contents of a `.model` file."""

    def __init__(self, serialized: bytes):
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        symbols = [
            p[_PIECE_TEXT] for p in pieces if p.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        longest_first = map(re.escape, sorted(symbols, key=len, reverse=True))
        self._symbols = (
            re.compile(b"(?=(%s))" % b"|".join(longest_first)) if symbols else None
        )
        self._map = CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""))
        self._adds_space = normalizer_spec.get(_ADD_DUMMY_SPACE, True)
        self._squeezes = normalizer_spec.get(_SQUEEZE_SPACES, True)
        self._space_is_suffix = trainer_spec.get(_SPACE_AS_SUFFIX, False)

        self._decoder = SentencePieceProcessor(model_proto=serialized)
        self._segmenter = SentencePieceProcessor(
            model_proto=serialized + _IDENTITY_NORMALIZER
        )
        self._widths = np.array(
            [_width(piece[_PIECE_TEXT].decode()) for piece in pieces]
        )
        self._widths[
            [self._decoder.is_byte(piece_id) for piece_id in range(len(pieces))]
        ] = 1
        can_split_words = (
            trainer_spec.get(_MODEL_TYPE) == _BPE
            and trainer_spec.get(_BYTE_FALLBACK)
            and all(piece.get(_PIECE_TYPE) != _UNUSED for piece in pieces)
        )
        find_breaks = (
            _build_break_finder(piece[_PIECE_TEXT] for piece in pieces)
            if can_split_words
            else None
        )
        self._cache = WordCache(self._segmenter.encode, find_breaks)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 text as piece ids and byte offsets.

        Piece i spans `text[offsets[i]:offsets[i + 1]]`. If one character produces several pieces,
        the last gets the character's span and the others get empty spans.
        """
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `encode` result for each of one or more texts. Shared words speed this up."""
        normalized, offset_maps = zip(*map(self.normalize, texts))
        flat_ids, bounds = self._cache.encode(pa.array(normalized, pa.large_string()))
        for text, offsets, (start, end) in zip(
            normalized, offset_maps, pairwise(bounds.tolist())
        ):
            ids = flat_ids[start:end].view(np.int32)
            widths = self._widths[ids]
            if self._segmenter.unk_id() in ids:
                widths = [
                    _width(piece) for piece in self._segmenter.encode_as_pieces(text)
                ]
            yield ids, offsets[offsets_of(widths)]

    def decode(self, ids: np.ndarray) -> str:
        """Decode piece ids to text."""
        return self._decoder.decode(ids.tolist()) if len(ids) else ""

    def normalize(self, text: bytes) -> tuple[str, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset."""
        data, offsets = _apply_rewrites(
            text, _character_starts(text), self._rules_for(text)
        )
        if self._squeezes:
            data, offsets = _collapse_spaces(data, offsets)
        space_rules = [
            (*match.span(), b" ") for match in re.finditer(_SPACE_MARK.encode(), data)
        ]
        data, offsets = _apply_rewrites(data, offsets, space_rules)
        if self._squeezes:
            data = data.rstrip(b" ")
            offsets = offsets[: len(data) + 1]
        if not self._adds_space or not (data if self._squeezes else text):
            return data.decode(), offsets
        if self._space_is_suffix:
            return data.decode() + " ", np.concatenate([offsets, offsets[-1:]])
        return " " + data.decode(), np.concatenate([offsets[:1], offsets])

    def _rules_for(self, text: bytes) -> list[Rewrite]:
        """Return the matching rewrite rule at each offset.

        User-defined symbols take precedence and are left unchanged.
        """
        rules = {rule[0]: rule for rule in self._map.longest_matches(text)}
        for match in self._symbols.finditer(text) if self._symbols else ():
            rules[match.start()] = (*match.span(1), match[1])
        return sorted(rules.values())


def _build_break_finder(pieces: Iterable[bytes]) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that finds the character boundaries no BPE merge can cross.

    Every merge produces a vocabulary piece, so it is safe to split between two characters whose
    boundary bytes are not adjacent in any piece.
    """
    is_break = np.ones((256, 256), bool)
    is_break[:, 0x80:0xC0] = False
    for piece in pieces:
        for pair in pairwise(piece.replace(_SPACE_MARK.encode(), b" ")):
            is_break[pair] = False
    return lambda data: is_break[data[:-1], data[1:]]


def _character_starts(text: bytes) -> np.ndarray:
    """Return the start offset of each byte's UTF-8 character, followed by the text length."""
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    continuation_indices = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    for _ in range(3):
        offsets[continuation_indices] = offsets[continuation_indices - 1]
    return offsets


def _apply_rewrites(
    data: bytes, offsets: np.ndarray, rules: list[Rewrite]
) -> tuple[bytes, np.ndarray]:
    """Apply rewrite rules from left to right, skipping any that overlap an already applied rule."""
    parts, offset_parts, pos = [], [], 0
    for start, end, replacement in rules:
        if start >= pos:
            parts += [data[pos:start], replacement]
            offset_parts += [
                offsets[pos:start],
                np.full(len(replacement), offsets[start]),
            ]
            pos = end
    return b"".join([*parts, data[pos:]]), np.concatenate(
        [*offset_parts, offsets[pos:]]
    )


def _collapse_spaces(data: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse other runs to the spaces from their first source offset."""
    values = np.frombuffer(data, np.uint8)
    is_space = values == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    keep_mask = ~is_space | ((run_start > 0) & (offsets[:-1] == offsets[run_start]))
    return values[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]


def _width(piece: str) -> int:
    return len(piece.replace(_SPACE_MARK, " ").encode())


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
