"""Joins for skewed keys."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.operators.sizes import MAX_HOT_KEYS, sample_files, fits_broadcast
from spinlake.session import shared_setting

PAIRS_PER_SALT = 20_000
MAX_SALTS = 8192
MAX_SHARDS = 256


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    pairs_per_salt: int = PAIRS_PER_SALT,
    uses: int = 1,
) -> DataFrame:
    """Compute `df.join(lookup, on, how)` without sending all rows of a hot key to one task.

    The lookup is broadcast if it is small enough. Otherwise the keys that produce the most row
    pairs are salted: their rows in `df` are spread across salts and, for an inner join, their
    lookup rows across shards. Both sides are replicated to cover every salt and shard combination.
    Either strategy returns the same result as a regular join. A lookup used by several jobs is
    broadcast once per job, so the broadcast threshold is divided by `uses`.

    Measuring an input recomputes it, so `materialize` expensive inputs. Select only the required
    columns first, because salting hashes every column.
    """
    join_keys = _validate_join_keys(df, lookup, on, how)
    if fits_broadcast(lookup, uses):
        return df.join(F.broadcast(lookup), join_keys, how)
    return _salted_join(
        df,
        lookup,
        join_keys,
        how,
        _estimate_key_counts(df, lookup, join_keys),
        pairs_per_salt,
    )


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    on: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join materialized group aggregates back to `df`, salting hot keys as `skew_join` does.

    `count_col` in `aggregates` supplies the row count per key, which avoids a recount. That column
    is dropped from the result.
    """
    join_keys = _validate_join_keys(df, aggregates, on, how)
    key_counts = aggregates.select(F.xxhash64(*join_keys), count_col, F.lit(1.0))
    key_counts = key_counts.toDF("_key", "row_count", "partners")
    return _salted_join(
        df, aggregates.drop(count_col), join_keys, how, key_counts, PAIRS_PER_SALT
    )


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins skip shuffling inputs co-partitioned on a subset of the join keys."""
    return shared_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def _validate_join_keys(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> list[str]:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep unmatched lookup rows: {how!r}")
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in on):
        raise ValueError(f"{on} must have the same types on both sides, to hash alike")
    return list(on)


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    key_counts: DataFrame,
    pairs_per_salt: int,
) -> DataFrame:
    hot_keys = F.broadcast(_find_hot_keys(key_counts, pairs_per_salt))
    is_hot_key = F.xxhash64(*join_keys) == F.col("_key")
    num_salts = F.coalesce("_salts", F.lit(1))
    num_shards = F.coalesce("_shards", F.lit(1)) if how == "inner" else F.lit(1)
    salted = df.join(hot_keys, is_hot_key, "left").select(
        *df.columns,
        _assign_salt(num_salts, df).alias("_salt"),
        _explode_salts(num_shards).alias("_shard"),
    )
    sharded = lookup.join(hot_keys, is_hot_key, "left").select(
        *lookup.columns,
        _explode_salts(num_salts).alias("_salt"),
        _assign_salt(num_shards, lookup).alias("_shard"),
    )
    return salted.join(sharded, [*join_keys, "_salt", "_shard"], how).drop(
        "_salt", "_shard"
    )


def _assign_salt(num_buckets: Column, df: DataFrame) -> Column:
    """Return an expression that assigns each row to a salt bucket.

    Including the partition ID in the hash also spreads duplicate rows. Unlike a random salt, it
    assigns a row to the same bucket when a failed task is retried.
    """
    return F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def _estimate_key_counts(
    df: DataFrame, lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the estimated `row_count` and lookup match count (`partners`) per `_key` hash."""
    key_hash = F.xxhash64(*join_keys).alias("_key")
    sample, weight = sample_files(df)
    tagged_keys = sample.select(key_hash, F.lit(True).alias("is_row")).union(
        lookup.select(key_hash, F.lit(False))
    )
    return tagged_keys.groupBy("_key").agg(
        (F.count_if("is_row") * weight).alias("row_count"),
        F.greatest(F.count_if(~F.col("is_row")), F.lit(1))
        .cast("double")
        .alias("partners"),
    )


def _find_hot_keys(key_counts: DataFrame, pairs_per_salt: int) -> DataFrame:
    """Return the hot key hashes with the number of salts and shards each needs.

    The result has at most MAX_HOT_KEYS rows and three numeric columns, so it is safe to broadcast.
    A key cut by the limit accounts for less than 1/MAX_HOT_KEYS of the work and is joined unsalted.
    """
    num_pairs = F.col("row_count") * F.col("partners")
    num_salts = F.least(
        F.ceil(num_pairs / pairs_per_salt), "row_count", F.lit(MAX_SALTS)
    )
    num_shards = F.least(F.ceil(F.col("partners") / pairs_per_salt), F.lit(MAX_SHARDS))
    return (
        key_counts.filter(num_pairs > pairs_per_salt)
        .orderBy(num_pairs.desc(), "_key")
        .limit(MAX_HOT_KEYS)
        .select(
            "_key",
            num_salts.cast("int").alias("_salts"),
            num_shards.cast("int").alias("_shards"),
        )
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return incoming rows whose key is not in `existing`. Keys must be unique; nulls match.

    The existing keys are first filtered to those in the incoming batch. This lets Spark broadcast
    a small batch, whereas a direct anti join would shuffle the whole table.
    """
    same_key = F.col(key).eqNullSafe(F.col("_stored"))
    existing_keys = existing.select(F.col(key).alias("_stored"))
    matched_keys = existing_keys.join(incoming.select(key), same_key, "left_semi")
    return incoming.join(matched_keys, same_key, "left_anti")
