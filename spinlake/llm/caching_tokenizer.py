"""Encoding with the tokenizers library, asking it only once for each distinct word."""

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spinlake.llm.word_cache import WordCache

# Latin letters, perhaps after a space: what the byte-level split pattern leaves in one piece.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies spell a byte as its Latin-1 character, and the invisible ones from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + number for number, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_ALPHABET = "".join(chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256))


class CachingTokenizer:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer never merges across its own word breaks, so texts can be cut at some of
    those and each part looked up. Any other kind of tokenizer is given whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_at_word_breaks(json.loads(definition))
        self._model = self._tokenizer.model
        self._cache = WordCache(
            self._encode_word, _find_word_breaks if self._cuts_words else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets that bound each text's ids."""
        return self._cache.encode(texts)

    def _encode_word(self, word: str) -> list[int]:
        """A plain word goes straight to the tokenizer's model, as splitting it would do nothing."""
        if self._cuts_words and _PLAIN_WORD.fullmatch(word):
            spelled = word.encode().decode("latin-1").translate(_ALPHABET)
            return [token.id for token in self._model.tokenize(spelled)]
        return self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
            0
        ].ids


def _find_word_breaks(data: np.ndarray) -> np.ndarray:
    """Between each two bytes, whether the byte-level split pattern surely breaks there.

    It does between visible ASCII and a space or line feed, before a space that leads visible ASCII,
    after a lone line feed within visible ASCII, and between a small letter and a stop or comma.
    """
    visible = (data > 0x20) & (data < 0x7F)
    space = data == ord(" ")
    letter = (data >= ord("a")) & (data <= ord("z"))
    line_feed = data == ord("\n")
    breaks = visible[:-1] & (space | line_feed)[1:]
    breaks |= letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    breaks[:-1] |= space[1:-1] & visible[2:]
    breaks[1:] |= visible[:-2] & line_feed[1:-1] & visible[2:]
    return breaks


def _splits_at_word_breaks(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}

    def is_self_contained(token: dict) -> bool:
        text = token["content"]
        may_be_cut = (
            re.search(r"\s", text)
            or _find_word_breaks(np.array(list(text.encode()))).any()
        )
        looks_around = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (looks_around or may_be_cut or _PLAIN_WORD.fullmatch(text))

    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(map(is_self_contained, definition["added_tokens"]))
    )
