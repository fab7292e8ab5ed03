"""Compaction of the many small files caused by partitioning `songs` by year and artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.operators.joins import skew_join
from spinlake.session import shuffle_partitions
from spinlake.star.tables import SONGS
from spinlake.storage.lake import SUCCESS_MARKER_OPTION, Lake, Table
from spinlake.storage.scratch import materialize, staged

SONGS_BY_YEAR = Table("songs_by_year", SONGS.columns, folders=("year",))

# About 150 MB of Parquet.
ROWS_PER_FILE = 4_000_000


def compact_songs(lake: Lake, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite `songs` as `songs_by_year` and report row and file counts per year.

    The success marker is written only after the new table's row counts are validated against the
    source table. The source table is not modified.
    """
    with staged(lake.read_with_file_ids(SONGS).hint("rebalance")) as songs:
        stats_before = songs.groupBy("year").agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.coalesce("artist_id", F.lit(""))).alias(
                "artist_folders"
            ),
            F.count_distinct("file_id").alias("files_before"),
        )
        _write_by_year(lake, songs.drop("file_id"), rows_per_file)
        stats_after = (
            lake.read_with_file_ids(SONGS_BY_YEAR)
            .groupBy(F.col("year").alias("new_year"))
            .agg(
                F.count("*").alias("new_rows"),
                F.count_distinct("file_id").alias("files_after"),
            )
        )
        same_year = F.col("year").eqNullSafe(F.col("new_year"))
        report = materialize(stats_before.join(stats_after, same_year, "full"))
    if not report.filter(~F.col("row_count").eqNullSafe(F.col("new_rows"))).isEmpty():
        raise RuntimeError(
            f"{lake.path(SONGS_BY_YEAR)} does not hold the rows of songs"
        )
    lake.mark_finished(SONGS_BY_YEAR)
    return report.drop("new_year", "new_rows")


def _write_by_year(lake: Lake, songs: DataFrame, rows_per_file: int) -> None:
    """Write songs partitioned by year, scaling file and task counts to each year's row count."""
    keyed = songs.withColumn("year_key", F.xxhash64("year"))
    file_count = F.greatest(F.floor(F.count("*") / rows_per_file), F.lit(1)).alias(
        "files"
    )
    (
        skew_join(keyed, keyed.groupBy("year_key").agg(file_count), ["year_key"])
        .repartition(
            shuffle_partitions(lake.spark),
            "year",
            F.pmod(F.xxhash64(*SONGS.columns), "files"),
        )
        .select(*SONGS.columns)
        .sortWithinPartitions("year", "artist_id")
        .write.partitionBy("year")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
        .option(SUCCESS_MARKER_OPTION, False)
        .parquet(lake.path(SONGS_BY_YEAR), mode="overwrite")
    )
