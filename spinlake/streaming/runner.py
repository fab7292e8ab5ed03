"""Helpers for starting streaming jobs and replaying a stored log through them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spinlake.session import run_concurrently
from spinlake.sources.events import to_events
from spinlake.storage.files import FileSystem
from spinlake.storage.lake import Lake
from spinlake.storage.scratch import SCRATCH_OPTIONS, scratch_folder

StreamJob = Callable[[DataFrame, Lake], Sequence[StreamingQuery]]


def start(
    writer: DataStreamWriter, lake: Lake, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the lake, alongside its output tables."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{lake.root}/_checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    events: DataFrame,
    lake: Lake,
    name: str,
    load_batch: Callable[[Lake, str, DataFrame], None],
    interval: str | None,
) -> list[StreamingQuery]:
    """Call `load_batch` on each micro-batch with a load ID that is stable across retries.

    Batch IDs restart at 0 with a new checkpoint, so the load ID also includes the query ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_batch(lake, f"{name}-{query_id}-{batch_id}", batch_df)

    return [start(events.writeStream.foreachBatch(process_batch), lake, name, interval)]


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def replay(log_df: DataFrame, lake: Lake, job: StreamJob) -> None:
    """Replay a parsed log's earlier dates through a job, then restart it for the later dates."""
    spark = log_df.sparkSession
    file_date = F.col("file_date")
    split_date = log_df.agg(
        F.date_from_unix_date(F.avg(F.unix_date(file_date)).cast("int"))
    ).first()[0]

    def write_split(df: DataFrame) -> str:
        path = scratch_folder(spark, "delivery")
        df.write.options(**SCRATCH_OPTIONS).parquet(path, mode="append")
        return path

    splits = (
        log_df.filter(file_date <= split_date),
        log_df.filter(file_date > split_date),
    )
    source_dir, pending_dir = run_concurrently(
        spark, *(partial(write_split, split_df) for split_df in splits)
    )
    events = to_events(spark.readStream.schema(log_df.schema).parquet(source_dir))
    await_queries(job(events, lake))
    FileSystem(spark, source_dir).move_into(pending_dir, source_dir)
    await_queries(job(events, lake))
