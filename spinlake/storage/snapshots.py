"""Snapshot tables, stored as plain Parquet, where each version is derived from the previous one."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spinlake.storage.lake import Lake, Table
from spinlake.storage.staging import Staging, rewrite_table


def read_snapshot(lake: Lake, table: Table) -> DataFrame:
    """Return the table's current snapshot, or an empty DataFrame if it has none yet."""
    if Staging(lake, table).is_sealed():
        raise FileNotFoundError(
            f"a new version of {table.name} is not yet in place; merge again"
        )
    return lake.read(table) if lake.is_finished(table) else lake.empty(table)


def merge_snapshot(
    lake: Lake,
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the table with `merge_fn` applied to the union of its rows and `changes_df`.

    `changes_df` must have the table's columns. The previous snapshot remains current until the new
    one is fully written.
    """
    Staging(lake, table).recover()
    rewrite_table(
        lake, table, merge_fn(read_snapshot(lake, table).unionByName(changes_df))
    )
