"""Referential integrity and join fan-out checks between songplays and its dimensions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.values import sum_or_zero
from spinlake.operators.frames import create_literal_df
from spinlake.operators.joins import skew_join
from spinlake.star import dimensions
from spinlake.star.facts import titled_plays
from spinlake.star.tables import ARTISTS, SONGPLAYS, SONGS, USERS
from spinlake.star.totals import songs_per_title, with_songplay_counts
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import materialize

_DIMENSION_KEYS = {SONGS: "song_id", ARTISTS: "artist_id", USERS: "user_id"}
_KEY_COUNTS_SCHEMA = {
    "dimension": "string",
    "key": "string",
    "listed": "bigint",
    "facts": "bigint",
}


def check_input_keys(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check the keys of the star schema that these inputs would produce, without building it."""
    songs = materialize(with_songplay_counts(dimensions.songs(catalog), events))
    user_plays = titled_plays(events).select("title", "user_id")
    matched_plays = skew_join(user_plays, songs_per_title(catalog), ["title"])
    return _build_report(
        _extract_key_counts(dimensions.artists(catalog), ARTISTS, listed=1),
        _extract_key_counts(dimensions.users(events), USERS, listed=1),
        _extract_key_counts(songs, SONGS, listed=1),
        _extract_key_counts(songs, SONGS, ARTISTS, facts=F.col("songplays")),
        _extract_key_counts(matched_plays, USERS, facts=F.col("song_rows")),
    )


def check_lake_keys(lake: Lake) -> DataFrame:
    """Check the keys of the stored tables, which separate loads may have left inconsistent."""
    dimension_counts = (
        _extract_key_counts(lake.read(table), table, listed=1)
        for table in _DIMENSION_KEYS
    )
    return _build_report(
        *dimension_counts,
        _extract_key_counts(lake.read(SONGPLAYS), *_DIMENSION_KEYS, facts=1)
    )


def _extract_key_counts(
    df: DataFrame, *tables: Table, listed: int = 0, facts: Column | int = 0
) -> DataFrame:
    """Emit each row's key for each table, with its dimension (`listed`) and fact row counts."""
    keys = F.create_map(
        *(
            expr
            for table in tables
            for expr in (F.lit(table.name), _DIMENSION_KEYS[table])
        )
    )
    return df.select(F.explode(keys), F.lit(listed), F.lit(facts)).toDF(
        *_KEY_COUNTS_SCHEMA
    )


def _build_report(*key_counts: DataFrame) -> DataFrame:
    # Zero-count rows ensure that empty dimensions still appear in the report.
    zero_counts = create_literal_df(
        key_counts[0].sparkSession,
        [(t.name, None, 0, 0) for t in _DIMENSION_KEYS],
        _KEY_COUNTS_SCHEMA,
    )
    dim_count = F.col("listed")
    fact_count = F.col("facts")
    has_key = F.col("key").isNotNull()
    return (
        reduce(DataFrame.union, key_counts, zero_counts)
        .groupBy("dimension", "key")
        .agg(F.sum(dim_count).alias("listed"), F.sum(fact_count).alias("facts"))
        .groupBy("dimension")
        .agg(
            F.sum(dim_count).alias("dimension_rows"),
            sum_or_zero(F.when(~has_key, dim_count)).alias("null_keys"),
            F.count_if(has_key & (dim_count > 1)).alias("repeated_keys"),
            F.count_if(has_key & (fact_count == 0)).alias("unused_keys"),
            sum_or_zero(F.when(~has_key, fact_count)).alias("null_facts"),
            sum_or_zero(F.when(has_key & (dim_count == 0), fact_count)).alias(
                "orphan_facts"
            ),
            sum_or_zero(F.when(has_key, dim_count * fact_count)).alias("joined_rows"),
        )
    )
