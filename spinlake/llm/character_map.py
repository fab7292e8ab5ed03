"""SentencePiece's precompiled character map: normalization rules in a double-array trie."""

from collections.abc import Iterator

import numpy as np

Rewrite = tuple[int, int, bytes]


class CharacterMap:
    """Normalization rules parsed from a model's `precompiled_charsmap`. An empty map has no rules.

    The blob holds the trie's size in bytes, its 32-bit units in the Darts-clone layout, and the
    null-terminated replacement strings that its leaves point to.
    """

    def __init__(self, blob: bytes):
        trie_size = int.from_bytes(blob[:4], "little")
        units = np.frombuffer(blob[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._replacements = blob[4 + trie_size :]
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF

    def longest_matches(self, text: bytes) -> Iterator[Rewrite]:
        """Yield `(start, end, replacement)` for the longest match at each offset that has one.

        The trie traversal is vectorized over all offsets and advances one byte per step.
        """
        if not len(self._label):
            return
        # 0xFF never occurs in UTF-8, so it acts as a sentinel that ends every traversal.
        data = np.frombuffer(text.replace(b"\0", b"\xff") + b"\xff", np.uint8)
        lengths, leaves = np.zeros((2, len(text)), np.int64)
        starts = np.arange(len(text))
        children = self._children[0]
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            nodes = children ^ byte
            has_edge = self._label[nodes] == byte
            starts = starts[has_edge]
            nodes = nodes[has_edge]
            depth = depth + 1
            children = self._children[nodes]
            is_match = self._ends_rule[nodes]
            lengths[starts[is_match]], leaves[starts[is_match]] = (
                depth,
                children[is_match],
            )
        for start in np.flatnonzero(lengths).tolist():
            offset = self._value[leaves[start]]
            replacement = self._replacements[
                offset : self._replacements.index(0, offset)
            ]
            yield start, start + lengths[start], replacement
