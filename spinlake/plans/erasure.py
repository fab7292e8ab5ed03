"""Erasure of stored user data for closed accounts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.operators.frames import create_literal_df
from spinlake.operators.joins import skew_join
from spinlake.session import run_concurrently
from spinlake.sources.events import CLOSE_ACCOUNT_PAGE, filter_logged_in
from spinlake.star.tables import SONGPLAYS, USERS
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import materialize
from spinlake.storage.staging import Staging, rewrite_table

_REPORT_SCHEMA = {
    "table_name": "string",
    "rows_before": "bigint",
    "rows_removed": "bigint",
    "rows_after": "bigint",
}


def closed_accounts(events: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values of users who closed their account."""
    closure_events = filter_logged_in(events).filter(
        F.col("page") == CLOSE_ACCOUNT_PAGE
    )
    return closure_events.select("user_id").distinct()


def erase_users(
    lake: Lake, user_ids: DataFrame, tables: Sequence[Table] = (USERS, SONGPLAYS)
) -> DataFrame:
    """Delete all rows for the given users and report the row counts per table.

    Affected tables are fully rewritten so that no file or directory name retains the users' data;
    the remaining rows keep their values and IDs. A table with an abandoned load is also rewritten,
    which overwrites that load in the staging directory. Other tables are not modified.
    """
    erased = materialize(user_ids.select("user_id").distinct()).withColumn(
        "erased", F.lit(True)
    )
    report = run_concurrently(
        lake.spark,
        *(partial(_erase_from_table, lake, table, erased) for table in tables)
    )
    return create_literal_df(lake.spark, report, _REPORT_SCHEMA)


def _erase_from_table(
    lake: Lake, table: Table, erased: DataFrame
) -> tuple[str, int, int, int]:
    staging = Staging(lake, table)
    staging.recover()
    flagged = skew_join(lake.read(table).select("user_id"), erased, ["user_id"], "left")
    rows_before, rows_affected = flagged.agg(F.count("*"), F.count("erased")).first()
    if not rows_affected and not staging.holds_rows():
        return table.name, rows_before, 0, rows_before
    table = lake.as_stored(table)
    rewrite_table(
        lake, table, skew_join(lake.read(table), erased, ["user_id"], "left_anti")
    )
    rows_after = lake.read(table).count()
    return table.name, rows_before, rows_before - rows_after, rows_after
