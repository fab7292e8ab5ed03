"""Row count audit for the stored tables."""

from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from spinlake.operators.frames import create_literal_df
from spinlake.session import run_concurrently
from spinlake.star.tables import STAR_TABLES
from spinlake.storage.lake import Lake, Table

_REPORT_SCHEMA = {
    "table_name": "string",
    "readable": "boolean",
    "row_count": "bigint",
    "error": "string",
}


def audit(lake: Lake, tables: Sequence[Table] = STAR_TABLES) -> DataFrame:
    """Report each stored table's row count, or the error if it cannot be read."""
    results = run_concurrently(
        lake.spark, *(partial(_try_count_rows, lake, table) for table in tables)
    )
    report = [
        (table.name, error is None, row_count, error)
        for table, (row_count, error) in zip(tables, results)
    ]
    return create_literal_df(lake.spark, report, _REPORT_SCHEMA)


def _try_count_rows(lake: Lake, table: Table) -> tuple[int | None, str | None]:
    path = lake.path(table)
    try:
        if not lake.has(table):
            return None, f"{path} does not exist"
        row_count = lake.read(table).count()
    except (PySparkException, Py4JJavaError) as error:
        return None, str(error).split("\n\tat ")[0].strip()
    if row_count == 0 and not lake.is_finished(table):
        return None, f"{path} holds only an unfinished write"
    return row_count, None
