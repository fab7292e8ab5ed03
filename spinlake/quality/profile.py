"""Exact profiling statistics for every column of a table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.values import sum_or_zero
from spinlake.operators.frames import create_literal_df

_VALUE_COUNTS_SCHEMA = {
    "position": "int",
    "is_null": "boolean",
    "length": "int",
    "count": "bigint",
}


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's null count, distinct count and top value frequency.

    String columns also get an empty string count and a maximum length. Each column is read once.
    Columns of the same type are unpivoted into (column, value) pairs and partially aggregated
    before the shuffle, so a heavily skewed value shuffles only one row per task.
    """
    dtypes = [dtype for _, dtype in df.dtypes]
    # Zero-count rows ensure that the columns of an empty table still appear in the profile.
    zero_counts = [(position, True, None, 0) for position in range(len(dtypes))]
    counts = reduce(
        DataFrame.union,
        (_value_counts(df, dtype) for dtype in dict.fromkeys(dtypes)),
        create_literal_df(df.sparkSession, zero_counts, _VALUE_COUNTS_SCHEMA),
    )
    position, is_null, length, count = map(F.col, _VALUE_COUNTS_SCHEMA)
    is_string = F.get(F.lit(dtypes), position) == "string"
    return (
        counts.groupBy(position)
        .agg(
            F.lit(table_name).alias("table_name"),
            F.get(F.lit(df.columns), position).alias("column_name"),
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count)).alias("nulls"),
            F.count_if(~is_null).alias("distinct_values"),
            F.max(F.when(is_null, 0).otherwise(count)).alias("top_count"),
            F.when(is_string, sum_or_zero(F.when(length == 0, count))).alias("empties"),
            F.max(length).alias("max_length"),
        )
        .drop("position")
    )


def _value_counts(df: DataFrame, dtype: str) -> DataFrame:
    """Count the occurrences of each distinct value in each column of type `dtype`."""
    columns = {
        position: name
        for position, (name, col_type) in enumerate(df.dtypes)
        if col_type == dtype
    }
    stack_args = (
        expr
        for position, name in columns.items()
        for expr in (F.lit(position), F.col(name))
    )
    length = F.length("value") if dtype == "string" else F.lit(None)
    return (
        df.select(F.stack(F.lit(len(columns)), *stack_args).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .select("position", F.isnull("value"), length, "count")
    )
