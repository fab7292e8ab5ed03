"""Materialized views that handle late events by recomputing only the keys a micro-batch affects."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinlake.functions.times import SECONDS_PER_DAY, time_bucket
from spinlake.operators.joins import allow_copartitioned_joins
from spinlake.operators.sizes import MANY_USES, fits_broadcast, partitions_for_rows
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import staged
from spinlake.storage.staging import Staging, append_once, rewrite_table
from spinlake.streaming.runner import start_foreach_batch

EPOCH_DAY = "epoch_day"


def daily_table(name: str, columns: dict[str, str]) -> Table:
    """Define a table partitioned by epoch day."""
    return Table(name, columns | {EPOCH_DAY: "int"}, folders=(EPOCH_DAY,))


def with_epoch_day(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the epoch day partition column, derived from `timestamp_col`."""
    return rows.withColumn(
        EPOCH_DAY, time_bucket(timestamp_col, SECONDS_PER_DAY).cast("int")
    )


@dataclass(frozen=True)
class DailyView:
    """A materialized view over a stream. Micro-batches only append to its two tables.

    `summarise` pre-aggregates a batch of events into `summaries` rows, and `spread` explodes each
    summary into one row per `key` it affects. A key's summaries are at most `reach` days apart.
    `derive` computes a new version of `results` for a set of keys from all their exploded
    summaries. The `version` column must increase whenever a key's results change, as readers use
    it to select the current rows. If results are versioned at a finer grain than the key, `unit`
    lists the columns of that grain.

    `subject` optionally lists key columns that exist before `spread` and have few summaries per
    value per day. If set, summaries are repartitioned by these columns before being exploded.
    """

    summaries: Table
    summarise: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    results: Table
    derive: Callable[[DataFrame], DataFrame]
    version: str
    spread: Callable[[DataFrame], DataFrame] = lambda summaries: summaries
    reach: int = 0
    unit: tuple[str, ...] = ()
    subject: tuple[str, ...] = ()

    def start(
        self, events: DataFrame, lake: Lake, interval: str | None
    ) -> list[StreamingQuery]:
        """Start the streaming query that maintains this view."""
        return start_foreach_batch(
            events, lake, self.results.name, self.load_batch, interval
        )

    def load_batch(self, lake: Lake, load: str, events: DataFrame) -> None:
        """Idempotently append a batch's summaries and a new result version for each affected key.

        Only partitions within `reach` days are scanned, and no other keys are computed or written.
        """
        with staged(self.summarise(events)) as summary_df:
            batch_days = [
                day for (day,) in summary_df.select(EPOCH_DAY).distinct().collect()
            ]
            if not batch_days:
                return
            append_once(lake, self.summaries, load, summary_df)
            scan_days = {
                day + offset
                for day in batch_days
                for offset in range(-self.reach, self.reach + 1)
            }
            stored_df = lake.read_days(self.summaries, scan_days)
            updated_df = self.derive(self._of_named_keys(stored_df, summary_df))
            with allow_copartitioned_joins(updated_df.sparkSession):
                append_once(lake, self.results, load, updated_df)

    def _of_named_keys(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Explode the stored summaries and keep only the keys affected by the incoming ones."""
        if fits_broadcast(incoming_df, MANY_USES):
            exploded_df = self.spread(stored_df)
            keys_df = F.broadcast(self.spread(incoming_df).select(*self.key))
        else:
            num_partitions = partitions_for_rows(stored_df)
            exploded_df = self._dealt(stored_df, num_partitions)
            keys_df = (
                self._dealt(incoming_df, num_partitions)
                .select(*self.key)
                .hint("shuffle_hash")
            )
        return exploded_df.join(keys_df, list(self.key), "left_semi")

    def _dealt(self, summaries: DataFrame, num_partitions: int) -> DataFrame:
        """Explode and repartition the summaries so that rows with the same key are co-located."""
        if self.subject:
            return self.spread(summaries.repartition(num_partitions, *self.subject))
        return self.spread(summaries).repartition(num_partitions, *self.key)

    def read(self, lake: Lake) -> DataFrame:
        """Return the latest version of each result."""
        if Staging(lake, self.results).is_rewriting():
            raise FileNotFoundError(
                f"{self.results.name} is half compacted; compact it again"
            )
        version_window = Window.partitionBy(*(self.unit or self.key)).orderBy(
            F.desc(self.version)
        )
        ranked_df = lake.read_or_empty(self.results).withColumn(
            "_age", F.rank().over(version_window)
        )
        return ranked_df.filter(F.col("_age") == 1).drop("_age").distinct()

    def compact(self, lake: Lake) -> None:
        """Drop superseded results and compact small files. Run only while the stream is stopped.

        Query results are unchanged, and replayed batches are still recognized as committed.
        """
        for table in (self.summaries, self.results):
            Staging(lake, table).recover()
        rewrite_table(lake, self.summaries, lake.read_or_empty(self.summaries))
        rewrite_table(lake, self.results, self.read(lake))
