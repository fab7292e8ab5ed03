"""Exact top-k artist similarity based on shared sessions.

Ordinary sessions contain few artists, so their co-occurrences are counted directly. A long session
(a "marathon"), such as a shop's or a bot's, may contain most artists. Its pairs are generated only
if they could still reach the top k: an initial pass gives each artist a similarity threshold, which
bounds how many long sessions a better candidate must share and how many sessions it may have.
Otherwise, long sessions are used only to verify candidate pairs.

The worst case is still quadratic in comparisons, though not in rows: many artists with similar
session counts, each in few ordinary sessions and a large, different set of long sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.operators.frames import symmetrize_pairs
from spinlake.operators.joins import skew_join
from spinlake.operators.numbering import Numbering
from spinlake.operators.ranking import top_per_group, with_global_row_number
from spinlake.sources.events import SESSION_KEY, filter_session_events, plays
from spinlake.storage.scratch import materialize

MIN_SHARED_SESSIONS = 2
LONG_SESSION_ARTISTS = 200

_PAIR_KEY = ("artist", "other_artist")
_EPSILON = 1e-9
_FOLDED_BITSET_WORDS = 4


def artist_co_listening(
    events: DataFrame, size: int = 10, marathon_artists: int = LONG_SESSION_ARTISTS
) -> DataFrame:
    """Return each artist's top `size` neighbours by Jaccard similarity of their sessions."""
    session_artists = materialize(
        filter_session_events(plays(events))
        .select(*SESSION_KEY, "artist")
        .dropna()
        .distinct()
    )
    artist_ids = Numbering(session_artists, "artist")
    memberships = materialize(
        artist_ids.encode(
            _index_long_sessions(session_artists, marathon_artists), "artist"
        )
    )
    in_marathons = memberships.filter(F.col("marathon").isNotNull()).select(
        "artist", "marathon"
    )
    bitsets = materialize(_build_session_bitsets(in_marathons))
    artist_stats = materialize(
        memberships.groupBy("artist").agg(
            F.count("*").alias("sessions"), F.count("marathon").alias("marathons")
        )
    )

    pairs = _count_pairs(
        memberships.filter(F.col("marathon").isNull()).drop("marathon")
    )
    regulars = _with_bitset_signatures(
        artist_stats.filter(F.col("marathons") >= MIN_SHARED_SESSIONS), bitsets
    )
    if regulars.isEmpty():
        top_k = _top_k_per_artist(_score_pairs(pairs, artist_stats, bitsets), size)
    else:
        pairs = pairs.unionByName(_sorted_neighbour_pairs(regulars, size))
        initial_top_k = _top_k_per_artist(
            _score_pairs(pairs, artist_stats, bitsets), size
        )
        thresholds = initial_top_k.filter(F.col("rank") == size).select(
            "artist", "similarity"
        )
        candidates = marathon_candidates(regulars, in_marathons, thresholds, size)
        candidates = candidates.select(
            F.least(*_PAIR_KEY), F.greatest(*_PAIR_KEY), F.lit(0)
        ).distinct()
        scored_pairs = _score_pairs(
            candidates.toDF(*pairs.columns), artist_stats, bitsets
        )
        top_k = _top_k_per_artist(
            initial_top_k.drop("rank").unionByName(scored_pairs), size
        )
    return artist_ids.decode(top_k, *_PAIR_KEY)


def marathon_candidates(
    regulars: DataFrame, in_marathons: DataFrame, floors: DataFrame, size: int
) -> DataFrame:
    """Return pairs that could reach the `similarity` in `floors` through long sessions alone.

    `regulars` holds the artists in enough long sessions to qualify. Pairs may be duplicated.

    Prefix and size filters: if an artist has `left` long sessions from a pair's shortest shared one
    onward, the overlap is at most `left`. This prunes the longest sessions and candidates with too
    many sessions. Among artists with identical long sessions, those with the fewest sessions rank
    highest. Bitmap filter: each bit that differs between two `fold` signatures implies a long
    session containing only one of the two artists.
    """
    threshold = F.zeroifnull("similarity")
    sessions = F.col("sessions")
    remaining = F.col("left")
    min_overlap = F.greatest(
        F.ceil(threshold * sessions - _EPSILON), F.lit(MIN_SHARED_SESSIONS)
    )
    max_sessions = regulars.agg(F.max("sessions")).first()[0]
    max_other_sessions = F.least(
        F.try_divide(remaining, threshold) + remaining - sessions + _EPSILON,
        F.lit(max_sessions),
    )
    probe_artists = regulars.join(floors, "artist", "left").filter(
        F.col("marathons") >= min_overlap
    )
    artist_cols = "artist", "sessions", "marathons", "fold"
    longest_first = Window.partitionBy("artist").orderBy(F.desc("marathon"))
    probes = (
        skew_join(in_marathons, probe_artists, ["artist"])
        .withColumn("left", F.row_number().over(longest_first))
        .filter((remaining >= min_overlap) & (max_other_sessions >= min_overlap))
        .withColumn(
            "size",
            F.explode(
                F.sequence(_size_bucket(min_overlap), _size_bucket(max_other_sessions))
            ),
        )
        .select("marathon", "size", "similarity", *artist_cols)
    )
    top_per_profile = top_per_group(
        regulars, ["profile"], ["sessions", "artist"], size + 1
    )
    inverted_index = skew_join(in_marathons, top_per_profile, ["artist"]).select(
        "marathon",
        _size_bucket(sessions).alias("size"),
        *(F.col(name).alias(f"other_{name}") for name in artist_cols),
    )
    hamming_distance = sum(
        F.bit_count(F.col("fold")[i].bitwiseXOR(F.col("other_fold")[i]))
        for i in range(_FOLDED_BITSET_WORDS)
    )
    max_overlap = (F.col("marathons") + F.col("other_marathons") - hamming_distance) / 2
    max_similarity = max_overlap / (sessions + F.col("other_sessions") - max_overlap)
    return (
        skew_join(
            materialize(probes), materialize(inverted_index), ["marathon", "size"]
        )
        .filter((max_overlap >= MIN_SHARED_SESSIONS) & (max_similarity >= threshold))
        .filter(F.col("artist") != F.col("other_artist"))
        .select(*_PAIR_KEY)
    )


def _size_bucket(sessions: Column) -> Column:
    return F.floor(2 * F.log2(sessions))


def _index_long_sessions(
    session_artists: DataFrame, marathon_artists: int
) -> DataFrame:
    """Add `marathon`, the index of each long session by ascending size; null for other sessions."""
    long_sessions = (
        session_artists.groupBy(*SESSION_KEY)
        .count()
        .filter(F.col("count") > marathon_artists)
    )
    indexed = with_global_row_number(
        long_sessions, ["count", *SESSION_KEY], "marathon"
    ).drop("count")
    return skew_join(session_artists, indexed, SESSION_KEY, "left")


def _build_session_bitsets(in_marathons: DataFrame) -> DataFrame:
    """Encode each artist's long sessions as a bitset, with 64 `bits` per `word` index."""
    word_index = F.shiftright("marathon", 6).alias("word")
    bit_mask = F.expr("shiftleft(1L, CAST(marathon % 64 AS int))")
    return in_marathons.groupBy("artist", word_index).agg(
        F.bit_or(bit_mask).alias("bits")
    )


def _with_bitset_signatures(artist_stats: DataFrame, bitsets: DataFrame) -> DataFrame:
    """Add a `profile` signature that is equal for equal bitsets and sorts similar ones together.

    Also add `fold`, the same bitset XOR-folded into a fixed number of words.
    """
    slot_conditions = (
        F.col("word") % _FOLDED_BITSET_WORDS == i for i in range(_FOLDED_BITSET_WORDS)
    )
    folded_bitset = F.array(
        *(
            F.bit_xor(F.when(in_slot, F.col("bits")).otherwise(0))
            for in_slot in slot_conditions
        )
    )
    profile = F.struct(
        F.min(F.struct("word", "bits")), F.bit_xor(F.xxhash64("word", "bits"))
    )
    signatures = bitsets.groupBy("artist").agg(
        profile.alias("profile"), folded_bitset.alias("fold")
    )
    return materialize(artist_stats.join(signatures, "artist"))


def _count_pairs(memberships: DataFrame) -> DataFrame:
    """Count the ordinary sessions shared by each artist pair, with the smaller id first."""
    return (
        memberships.join(
            memberships.withColumnRenamed("artist", "other_artist"), list(SESSION_KEY)
        )
        .filter(F.col("artist") < F.col("other_artist"))
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("counted"))
    )


def _sorted_neighbour_pairs(regulars: DataFrame, size: int) -> DataFrame:
    """Pair each artist with the next `size` by profile, to seed thresholds for unpaired artists."""
    ranked = with_global_row_number(
        regulars, ["profile", "sessions", "artist"], "place"
    )
    next_positions = F.explode(
        F.sequence(F.col("place") + 1, F.col("place") + size)
    ).alias("place")
    return (
        ranked.select("artist", next_positions)
        .join(ranked.select(F.col("artist").alias("other_artist"), "place"), "place")
        .select(F.least(*_PAIR_KEY), F.greatest(*_PAIR_KEY), F.lit(0))
        .toDF(*_PAIR_KEY, "counted")
    )


def _score_pairs(
    pairs: DataFrame, artist_stats: DataFrame, bitsets: DataFrame
) -> DataFrame:
    """Score pairs that share enough sessions, long ones included, and return both directions."""
    overlap = F.col("shared_sessions")
    if bitsets.isEmpty():
        pairs = pairs.withColumnRenamed("counted", "shared_sessions")
    else:
        pairs = materialize(
            pairs.groupBy(*_PAIR_KEY).agg(F.max("counted").alias("counted"))
        )
        pairs_with_bits = skew_join(pairs, bitsets, ["artist"], "left")
        other_bitsets = bitsets.toDF("other_artist", "word", "other_bits")
        long_session_overlap = F.sum(
            F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
        )
        pairs = (
            skew_join(pairs_with_bits, other_bitsets, ["other_artist", "word"], "left")
            .groupBy(*_PAIR_KEY)
            .agg(
                (F.max("counted") + F.zeroifnull(long_session_overlap)).alias(
                    "shared_sessions"
                )
            )
        )
    session_counts = artist_stats.select("artist", "sessions")
    with_counts = skew_join(
        materialize(pairs.filter(overlap >= MIN_SHARED_SESSIONS)),
        session_counts,
        ["artist"],
    )
    with_counts = skew_join(
        with_counts,
        session_counts.toDF("other_artist", "other_sessions"),
        ["other_artist"],
    )
    similarity = overlap / (F.col("sessions") + F.col("other_sessions") - overlap)
    return symmetrize_pairs(
        with_counts.select(*_PAIR_KEY, overlap, similarity.alias("similarity")),
        *_PAIR_KEY,
    )


def _top_k_per_artist(scored_pairs: DataFrame, size: int) -> DataFrame:
    """Return the top `size` distinct pairs for each artist.

    A pair scored both with and without its ordinary sessions keeps the full count.
    """
    order_by = [F.desc("similarity"), "other_artist"]
    max_metrics = (
        F.max(name).alias(name) for name in ("shared_sessions", "similarity")
    )
    deduplicated = (
        top_per_group(scored_pairs, ["artist"], order_by, 2 * size)
        .groupBy(*_PAIR_KEY)
        .agg(*max_metrics)
    )
    return materialize(
        top_per_group(deduplicated, ["artist"], order_by, size).select(
            "artist", "rank", "other_artist", "shared_sessions", "similarity"
        )
    )
