"""Helpers for comparing Spark results with DuckDB results and Python values."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spinlake.plain_sql import with_shared_relations


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(query))


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query that may reference shared relations such as `plays`."""
    return as_tuples(run_sql(data_dir, with_shared_relations(query)))


def as_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = _normalize_types(data.toArrow() if isinstance(data, DataFrame) else data)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | Iterable
) -> None:
    """Assert row equality, ignoring order and comparing floats with 1e-9 relative tolerance."""
    actual_rows, expected_rows = (
        sorted(
            as_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table,
    data_dir: str,
    query: str,
    ignore_columns: Iterable[str] = (),
) -> None:
    """Assert that the schema and rows match the query's, after dropping `ignore_columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    actual = _normalize_types(table.drop_columns(list(ignore_columns)))
    expected = _normalize_types(run_sql(data_dir, query))
    assert actual.schema == expected.schema, f"\n{actual.schema}\n!=\n{expected.schema}"
    assert_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance over code points using dynamic programming."""
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
