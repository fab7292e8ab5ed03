"""Column expressions for handling missing or invalid values and fingerprinting rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter condition that matches non-null, non-empty strings."""
    return as_column(text) != ""


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return F.when(is_non_empty(text), as_column(text))


def is_finite(number: ColumnOrName) -> Column:
    """Return a filter condition that excludes null, NaN and infinite values."""
    return F.abs(number) < float("inf")


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number as a double if it is finite and positive, otherwise null."""
    value = as_column(number)
    return F.when((value > 0) & is_finite(value), value.cast("double"))


def sum_or_zero(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small mapping, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        as_column(key)
    ]


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the given columns as 32 hex digits.

    The probability of any collision among 1e12 distinct rows is about 1e-15.
    Different numeric types hash differently, so cast them to a common type first.
    """
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for column in map(as_column, columns) for expr in (column.isNull(), column)
    ]
    hashes = (F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2))
    return F.concat(*(F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes))
