"""Data diff between two lakes, such as the live lake and the refresh that will replace it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.values import fingerprint
from spinlake.operators.frames import create_literal_df
from spinlake.star.tables import STAR_TABLES
from spinlake.storage.lake import Lake, Table

_COUNTS_SCHEMA = {
    "table_name": "string",
    "key": "string",
    "old": "bigint",
    "new": "bigint",
}


def compare_lakes(
    old_lake: Lake, new_lake: Lake, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Count the `kept`, `removed` and `added` rows in each table, including duplicates.

    A changed row counts as one removal and one addition. Songplay IDs vary between runs and are
    ignored. Only a fingerprint of each row is shuffled.
    """
    # Zero-count rows keep a table in the report even if it is empty in both lakes.
    zero_counts = create_literal_df(
        old_lake.spark, [(table.name, None, 0, 0) for table in tables], _COUNTS_SCHEMA
    )
    tagged_dfs = [
        _tag_rows(old_lake, table, 1, 0).union(_tag_rows(new_lake, table, 0, 1))
        for table in tables
    ]
    unchanged_count = F.sum(F.least("old", "new"))
    return (
        reduce(DataFrame.union, tagged_dfs, zero_counts)
        .groupBy("table_name", "key")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy("table_name")
        .agg(
            unchanged_count.alias("kept"),
            (F.sum("old") - unchanged_count).alias("removed"),
            (F.sum("new") - unchanged_count).alias("added"),
        )
    )


def _tag_rows(lake: Lake, table: Table, old_flag: int, new_flag: int) -> DataFrame:
    df = lake.read(table).drop("songplay_id")
    row_hash = fingerprint(*df.columns)
    return df.select(
        F.lit(table.name), row_hash, F.lit(old_flag), F.lit(new_flag)
    ).toDF(*_COUNTS_SCHEMA)
