"""Check that skew-aware operators match their standard equivalents and split hot keys."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from spinlake.operators import sizes
from spinlake.operators.edit_distance import edit_distance_join
from spinlake.operators.joins import join_group_aggregates, find_new_rows, skew_join
from spinlake.operators.ranking import top_per_group, with_global_row_number
from spinlake.operators.sizes import bytes_in_memory, fits_broadcast
from tests.builders import make_df
from tests.comparison import as_tuples, assert_rows, edit_distance, get_physical_plan


def largest_partition_fraction(df):
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, no_broadcasts, how):
    keys = ["hot"] * 200 + [None] * 100 + ["lost"] * 50 + ["a", "b"]
    df = make_df(
        spark, [(key, n % 40) for n, key in enumerate(keys)], key="string", n="int"
    )
    entries = [
        *(("hot", n % 20) for n in range(25)),
        ("a", 3),
        (None, 4),
        ("unused", 5),
    ]
    lookup = make_df(spark, entries, key="string", value="int")
    joined = skew_join(df, lookup, ["key"], how, pairs_per_salt=10)
    assert_rows(joined, df.join(lookup, ["key"], how))


def test_salted_join_distributes_hot_key_on_either_side(spark, no_broadcasts, settings):
    settings("spark.sql.adaptive.enabled", "false")
    skewed = spark.range(4000).withColumn("key", F.least("id", F.lit(10)))
    uniform = spark.range(11).toDF("key")
    assert largest_partition_fraction(skewed.join(uniform, "key")) > 0.9
    assert (
        largest_partition_fraction(
            skew_join(skewed, uniform, ["key"], pairs_per_salt=20)
        )
        < 0.4
    )
    assert (
        largest_partition_fraction(
            skew_join(uniform, skewed, ["key"], pairs_per_salt=20)
        )
        < 0.4
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(ValueError, match="same types"):
        skew_join(spark.range(1), make_df(spark, [(0,)], id="int"), ["id"])


def test_broadcast_check_uses_actual_size(spark, settings):
    df = spark.range(100_000).withColumn(
        "text", F.repeat(F.col("id").cast("string"), 100)
    )
    small_df = df.filter("id % 100000 < 10")
    assert bytes_in_memory(small_df) == 10 * (24 + 100)
    settings("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert fits_broadcast(small_df) and not fits_broadcast(df)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not fits_broadcast(small_df)


def test_find_new_rows_is_null_safe(spark):
    incoming_df = make_df(spark, [("a",), ("b",), (None,)], key="string")
    stored_df = make_df(spark, [("a",), ("c",), (None,)], key="string")
    assert_rows(find_new_rows(incoming_df, stored_df, "key"), [("b",)])


def test_global_row_numbers_are_contiguous_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    numbered = with_global_row_number(spark.range(500), [F.desc("id")], "place")
    assert_rows(numbered, [(value, 500 - value) for value in range(500)])


def test_top_per_group_limits_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_df = top_per_group(df, ["group"], [F.desc("id")], 2)
    assert "2, Partial" in get_physical_plan(top_df)
    assert_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    texts = sorted(
        {"".join(rng.choices("ab🎵", k=rng.randrange(10))) for _ in range(250)}
    )
    left = make_df(spark, [(1, text) for text in texts], block="int", left="string")
    joined = edit_distance_join(
        left, left.toDF("block", "right"), ["block"], "left", "right", limit
    )
    pairs = (
        (1, a, b, edit_distance(a, b)) for a, b in itertools.product(texts, repeat=2)
    )
    assert set(as_tuples(joined)) == {pair for pair in pairs if pair[3] <= limit}


def test_hot_keys_are_detected_from_file_sample(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(sizes, "SAMPLED_FILES", 16)
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    spark.range(9600, numPartitions=96).select("id", key).write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows").filter("id >= 0").toDF("number", "key")
    sample, weight = sizes.sample_files(df)
    assert weight == 6 and 0 < sample.count() < 4800 and sample.columns == df.columns
    assert sizes.sample_files(df.groupBy("key").count())[1] == 1

    lookup = make_df(spark, [(-1,), (1,)], key="bigint")
    assert skew_join(df, lookup, ["key"], pairs_per_salt=500).count() == 4801
    assert (
        df.filter(sizes.large_group_condition(df, ["key"], above=500)).count() == 4800
    )


def test_join_group_aggregates_splits_hot_key_across_partitions(
    spark, no_broadcasts, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(300_000).withColumn(
        "key", F.greatest(F.col("id") - 299_990, F.lit(0))
    )
    aggregates = df.groupBy("key").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    joined = join_group_aggregates(df, aggregates, ["key"], "size")
    assert (
        joined.filter("first = 0").count() == 299_991
        and largest_partition_fraction(joined) < 0.6
    )
