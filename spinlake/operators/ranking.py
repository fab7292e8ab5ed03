"""Ranking operators that avoid sorting an entire group or table in a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.values import ColumnOrName
from spinlake.storage.scratch import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `rank` column.

    For `n` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles at
    most `n` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def top_overall(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top `n` rows of the DataFrame with a 1-based `rank` column."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a contiguous, 1-based row number in the given sort order.

    Range partitions are numbered in parallel, then offset by the row counts of earlier partitions.
    The numbers are materialized first so that a task retry cannot reassign them.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered, _ = to_contiguous_ids(
        materialize(with_partition_row_numbers(ordered)), output_col
    )
    return numbered


def with_partition_row_numbers(df: DataFrame) -> DataFrame:
    """Number rows per partition. Materialize the result, then pass it to `to_contiguous_ids`."""
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    return df.withColumns(id_columns)


def to_contiguous_ids(numbered: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Convert materialized per-partition row numbers to contiguous IDs starting at 1.

    Also returns the total row count, a by-product of computing the offsets.
    """
    # Collects only one row per partition.
    partition_stats = (
        numbered.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    )
    offsets, total_rows = {}, 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = total_rows + 1 - first_id
        total_rows += row_count
    offset_array = np.array(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    row_number = F.col("_id") + F.get(F.lit(offset_array), F.col("_range"))
    return numbered.withColumn(output_col, row_number).drop("_range", "_id"), total_rows
