"""Exact edit distance join that avoids an all-pairs comparison.

If a string is split into d + 1 segments, at most d edits leave at least one segment intact, shifted
by no more than the number of edits before it. Only strings that share a segment at a compatible
position therefore need to be compared (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.operators.joins import skew_join


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_text: str,
    right_text: str,
    max_distance: int,
) -> DataFrame:
    """Join rows with equal `on` keys and full texts within `max_distance` edits, adding `distance`.

    A pair appears once per shared segment, so callers must aggregate or deduplicate the result.
    """
    n_segments = max_distance + 1
    deltas = range(-max_distance, max_distance + 1)
    # The first intact segment has no more edits than segments before it, and likewise after it.
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in deltas
        for segment in range(n_segments)
        for shift in deltas
        if abs(shift) <= segment and abs(length_diff + shift) <= max_distance - segment
    ]
    index_specs = [(0, segment, 0) for segment in range(n_segments)]
    candidates = skew_join(
        _with_segment_hashes(left, left_text, n_segments, probe_specs),
        _with_segment_hashes(right, right_text, n_segments, index_specs),
        [*on, "_piece"],
    )
    distance = F.levenshtein(left_text, right_text, max_distance)
    return (
        candidates.drop("_piece")
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
    )


def _with_segment_hashes(
    df: DataFrame, text_col: str, n_segments: int, specs: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Hash the substring for each (length difference, segment index, shift) spec into a join key."""
    specs_sql = ", ".join(
        f"struct({a} AS longer_by, {b} AS piece, {c} AS shift)" for a, b, c in specs
    )
    target_length = F.col("_length") + F.col("_cut.longer_by")
    segment = F.col("_cut.piece")
    start = F.floor(segment * target_length / n_segments).cast("int")
    end = F.floor((segment + 1) * target_length / n_segments).cast("int")
    position = start + F.col("_cut.shift")
    segment_text = F.substring(text_col, position + 1, end - start)
    return (
        df.withColumn("_length", F.length(text_col))
        .withColumn("_cut", F.explode(F.expr(f"array({specs_sql})")))
        .filter((target_length >= 0) & (position >= 0))
        .select(
            *df.columns,
            F.xxhash64(target_length, segment, segment_text).alias("_piece"),
        )
    )
