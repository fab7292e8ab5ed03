"""Find artist pairs with overlapping audiences using MinHash LSH and exact verification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.operators.joins import allow_copartitioned_joins, skew_join
from spinlake.operators.numbering import Numbering
from spinlake.operators.sizes import partitions_for_rows
from spinlake.sources.events import filter_logged_in, plays
from spinlake.storage.scratch import materialize

MIN_AUDIENCE = 5
MIN_SIMILARITY = 0.3

# A pair at the similarity threshold collides in a two-hash band with a probability of 6% to 9%,
# so it collides in at least two of these bands with a probability of 98% to 99.9%.
_BANDS = 96

LARGE_BUCKET_THRESHOLD = 100

_LISTENERS_PER_SHARD = 50_000
_LISTENER_TAG_MASK = 0xFFFF


def similar_audiences(events: DataFrame) -> DataFrame:
    """Find artist pairs whose audiences have a Jaccard similarity of at least MIN_SIMILARITY.

    A few qualifying pairs may be missed, but there are no false positives and metrics are exact.
    """
    artist_encoder = Numbering(plays(events), "artist")
    encoded_plays = artist_encoder.encode(
        filter_logged_in(plays(events)).select("artist", "user_id"), "artist"
    )
    artist_listeners = materialize(encoded_plays.distinct())
    audience_sizes = materialize(
        artist_listeners.groupBy("artist").agg(F.count("*").alias("audience"))
    )
    eligible = skew_join(
        artist_listeners,
        audience_sizes.filter(F.col("audience") >= MIN_AUDIENCE),
        ["artist"],
    )
    candidates = _candidate_pairs(
        split_crowds(_lsh_buckets(eligible), artist_listeners)
    )
    with allow_copartitioned_joins(events.sparkSession):
        pairs = materialize(_verify(candidates, artist_listeners))
    return artist_encoder.decode(pairs, "artist", "other_artist")


def _lsh_buckets(artist_listeners: DataFrame) -> DataFrame:
    """Assign each artist an LSH bucket per band, keyed by the band's two MinHash values.

    The low bits of each hash tag its listener. Bands where both minima come from the same listener
    are skipped; otherwise an account that plays everything would put all small artists in one
    bucket.
    """
    minhash_sql = ", ".join(
        f"min((xxhash64({seed}, fan) & ~{_LISTENER_TAG_MASK}) | (fan & {_LISTENER_TAG_MASK}))"
        for seed in range(2 * _BANDS)
    )
    shard = F.pmod("fan", F.ceil(F.col("audience") / _LISTENERS_PER_SHARD))

    def get_bucket_key(band: Column) -> Column:
        first = F.get("minima", band)
        second = F.get("minima", band + _BANDS)
        return F.when(
            first.bitwiseXOR(second).bitwiseAND(_LISTENER_TAG_MASK) != 0,
            F.array(first, second),
        )

    buckets = F.array_compact(
        F.transform(F.sequence(F.lit(0), F.lit(_BANDS - 1)), get_bucket_key)
    )
    signatures = materialize(
        artist_listeners.withColumn("fan", F.xxhash64("user_id"))
        .repartition("artist", shard)
        .groupBy("artist", "audience")
        .agg(F.expr(f"array({minhash_sql})").alias("minima"))
        .select("artist", "audience", buckets.alias("buckets"))
    )
    artist_bands = signatures.select(
        "artist", "audience", F.explode("buckets").alias("minima")
    )
    return artist_bands.withColumn("bucket", F.xxhash64("minima"))


def split_crowds(buckets: DataFrame, artist_listeners: DataFrame) -> DataFrame:
    """Split each large bucket into one `part` per listener, excluding the two in the bucket key.

    Otherwise two accounts that play everything would make all pairs of small artists candidates.
    A qualifying pair shares at least three listeners, so it still collides in at least one part.
    """
    large_buckets = materialize(
        buckets.groupBy("bucket")
        .count()
        .filter(F.col("count") > LARGE_BUCKET_THRESHOLD)
    )
    flagged_rows = skew_join(buckets, large_buckets, ["bucket"], "left")
    columns = "artist", "audience", "bucket"
    small_bucket_rows = flagged_rows.filter(F.col("count").isNull()).select(
        *columns, F.lit(0).alias("part")
    )
    if large_buckets.isEmpty():
        return small_bucket_rows
    listener_hash = F.xxhash64("user_id")
    is_other_listener = F.forall(
        "minima",
        lambda minhash: minhash.bitwiseXOR(listener_hash).bitwiseAND(_LISTENER_TAG_MASK)
        != 0,
    )
    large_bucket_rows = materialize(flagged_rows.filter(F.col("count").isNotNull()))
    return small_bucket_rows.union(
        skew_join(artist_listeners, large_bucket_rows, ["artist"])
        .filter(is_other_listener)
        .select(*columns, listener_hash)
    )


def _candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Return pairs of comparable size that share at least two buckets, smaller audience first."""
    other_buckets = buckets.toDF("other_artist", "other_audience", "bucket", "part")
    size = F.col("audience")
    other_size = F.col("other_audience")
    is_canonical_order = (size < other_size) | (
        (size == other_size) & (F.col("artist") < F.col("other_artist"))
    )
    return materialize(
        skew_join(buckets, other_buckets, ["bucket", "part"])
        .filter(is_canonical_order & (size / other_size >= MIN_SIMILARITY))
        .groupBy("artist", "other_artist", size, other_size)
        .agg((F.min("bucket") < F.max("bucket")).alias("agree_twice"))
        .filter("agree_twice")
        .select("artist", "other_artist", (size + other_size).alias("both_audiences"))
    )


def _verify(candidates: DataFrame, artist_listeners: DataFrame) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity is at least MIN_SIMILARITY.

    Each listener of the smaller audience is looked up in the larger one, so a popular artist's
    listeners are looked up once for each of its many candidates. Repartitioning by listener first
    keeps those lookups local to each partition.
    """
    intersection_size = F.col("shared_listeners")
    partitioned_listeners = artist_listeners.repartition(
        partitions_for_rows(artist_listeners), "user_id"
    )
    other_listeners = partitioned_listeners.toDF("other_artist", "user_id").hint(
        "shuffle_hash"
    )
    return (
        skew_join(partitioned_listeners, candidates, ["artist"])
        .join(other_listeners, ["user_id", "other_artist"], "left_semi")
        .groupBy("artist", "other_artist", "both_audiences")
        .agg(F.count("*").alias("shared_listeners"))
        .select(
            F.least("artist", "other_artist").alias("artist"),
            F.greatest("artist", "other_artist").alias("other_artist"),
            intersection_size,
            (intersection_size / (F.col("both_audiences") - intersection_size)).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )
