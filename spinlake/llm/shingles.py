"""Column expressions for word shingles, ignoring case, whitespace and punctuation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlake.functions.values import ColumnOrName
from spinlake.llm.corpus import evaluate_once

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def shingles(text: ColumnOrName, width: int) -> Column:
    """Return `width`-word shingles in order. A shorter text gives one, or none if it has no words."""
    return _transform_shingles(text, width, lambda *words: F.concat_ws(" ", *words))


def shingle_hashes(text: ColumnOrName, width: int) -> Column:
    """Return a 64-bit hash of each shingle without materializing the shingle strings."""
    return _transform_shingles(text, width, F.xxhash64)


def min_count_for_fraction(size: Column, fraction: float) -> Column:
    """Return the ceiling of `size * fraction`, with a tolerance for floating-point error."""
    return F.ceil(size * fraction - 1e-9).cast("int")


def _transform_shingles(
    text: ColumnOrName, width: int, combine: Callable[..., Column]
) -> Column:
    def build_shingles(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(
            first_words,
            lambda word, i: combine(
                word, *(F.get(words, i + k) for k in range(1, width))
            ),
        )

    return evaluate_once(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), build_shingles
    )
