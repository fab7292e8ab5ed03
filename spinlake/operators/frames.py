"""DataFrame utilities."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def to_struct_type(columns: Mapping[str, str]) -> str:
    """Format column names and types as a `struct<...>` type string."""
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in columns.items())
    return f"struct<{fields}>"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small or empty DataFrame from literals, so reading it needs no Python worker."""
    values = F.array(
        *(F.struct(*map(F.lit, row)).cast(to_struct_type(columns)) for row in rows)
    )
    base_df = spark.range(1 if rows else 0, numPartitions=1)
    return base_df.select(F.inline(values.cast(f"array<{to_struct_type(columns)}>")))


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row both unchanged and with the two columns swapped, in a single pass."""
    stacked = F.stack(F.lit(2), left_col, right_col, right_col, left_col).alias(
        left_col, right_col
    )
    return pairs.select(
        stacked, *(name for name in pairs.columns if name not in (left_col, right_col))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
