"""Contiguous bit packing of fixed-width unsigned integers, least significant bit first."""

import numpy as np

_WORD_BITS = 64


def bits_per_id(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in a vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids of up to 32 bits, vectorized over word-aligned blocks of 64 ids."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bit_width:
        raise ValueError(f"an id does not fit in {bit_width} bits")
    blocks = np.zeros((-(-len(ids) // _WORD_BITS), _WORD_BITS), np.uint64)
    blocks.ravel()[: len(ids)] = ids
    words = np.zeros((len(blocks), bit_width), "<u8")
    for lane in range(_WORD_BITS):
        word_index, shift = divmod(lane * bit_width, _WORD_BITS)
        words[:, word_index] |= blocks[:, lane] << shift
        if shift + bit_width > _WORD_BITS:
            words[:, word_index + 1] |= blocks[:, lane] >> (_WORD_BITS - shift)
    return words.tobytes()[: packed_size(len(ids), bit_width)]


def unpack(packed: bytes, bit_width: int, count: int, start_bit: int = 0) -> np.ndarray:
    """Unpack `count` ids, starting at bit offset `start_bit`."""
    unaligned_words = np.ndarray(
        len(packed) + 1, "<u8", packed + bytes(8), strides=(1,)
    )
    bit_offsets = np.arange(start_bit, start_bit + count * bit_width, bit_width)
    shifted = unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return (shifted & ((1 << bit_width) - 1)).astype("<u4")


def packed_size(count: int, bit_width: int) -> int:
    """Return the size in bytes of `count` packed ids."""
    return -(-count * bit_width // 8)
