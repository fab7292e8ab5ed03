"""Song history across catalog deliveries, as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.star.tables import SONG_VALUES


def song_history(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per song `version` (1-based), with `valid_from` and an exclusive `valid_to`.

    `valid_from` is null for the initial catalog and `valid_to` is null for the current version.
    Unchanged records do not create a version. As in a merge, duplicates within a delivery resolve
    to the maximum record, so the window sees one row per song and delivery.
    """
    song_window = Window.partitionBy("song_id").orderBy("valid_from")
    return (
        updates.unionByName(catalog, allowMissingColumns=True)
        .filter(F.col("song_id").isNotNull())
        .groupBy("song_id", F.col("delivered_at").alias("valid_from"))
        .agg(F.max(F.struct(*SONG_VALUES)).alias("record"))
        .withColumn(
            "is_copy", F.lag("record").over(song_window).eqNullSafe(F.col("record"))
        )
        .filter(~F.col("is_copy"))
        .select(
            "song_id",
            F.row_number().over(song_window).alias("version"),
            "record.*",
            "valid_from",
            F.lead("valid_from").over(song_window).alias("valid_to"),
        )
    )
