"""Data mart of monthly plays and listener demographics, built from the stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.values import null_if_empty, is_non_empty
from spinlake.operators.joins import skew_join
from spinlake.star.dimensions import with_calendar
from spinlake.star.tables import ARTISTS, SONGPLAYS, SONGS, STAR_TABLES, USERS
from spinlake.storage.lake import Lake, Table
from spinlake.storage.scratch import materialize

_KEY_COLUMNS = {
    "year": "int",
    "month": "int",
    "song_id": "string",
    "artist_id": "string",
}
_COUNT_COLUMNS = (
    "songplays",
    "paid_songplays",
    "listeners",
    "female_listeners",
    "male_listeners",
)

LISTENING_MART = Table(
    "listening_mart",
    _KEY_COLUMNS
    | {"title": "string", "artist_name": "string"}
    | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
)


def publish_listening_mart(lake: Lake, output_path: str) -> DataFrame:
    """Overwrite the Parquet table at `output_path` with the listening mart and read it back."""
    target = Lake(lake.spark, output_path)
    output_uri = target.files.uri(output_path).rstrip("/") + "/"
    for table in STAR_TABLES:
        table_uri = lake.files.uri(lake.path(table)) + "/"
        if table_uri.startswith(output_uri) or output_uri.startswith(table_uri):
            raise ValueError(
                f"writing to {output_path} would change the table {table.name}"
            )
    target.write_to(LISTENING_MART, output_path, monthly_listening(lake))
    return target.read_from(LISTENING_MART, output_path)


def monthly_listening(lake: Lake) -> DataFrame:
    """Count plays and listeners by month and song. Dimensions are first deduplicated by ID."""
    plays_by_listener = materialize(
        with_calendar(lake.read(SONGPLAYS))
        .withColumn("artist_id", null_if_empty("artist_id"))
        .groupBy(*_KEY_COLUMNS, "user_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("level") == "paid").alias("paid"),
        )
    )
    gender = F.col("gender")
    user_genders = materialize(
        lake.read(USERS)
        .filter(is_non_empty("user_id"))
        .groupBy("user_id")
        .agg(
            F.bool_or(gender == "F").alias("female"),
            F.bool_or(gender == "M").alias("male"),
        )
    )
    counts = (
        skew_join(plays_by_listener, user_genders, ["user_id"], "left")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.sum("plays"),
            F.sum("paid"),
            F.count(null_if_empty("user_id")),
            F.count_if("female"),
            F.count_if("male"),
        )
    )
    totals = materialize(counts.toDF(*_KEY_COLUMNS, *_COUNT_COLUMNS))
    song_titles = lake.read(SONGS).groupBy("song_id").agg(F.min("title").alias("title"))
    artist_names = (
        lake.read(ARTISTS).groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    )
    with_titles = skew_join(totals, materialize(song_titles), ["song_id"], "left")
    return skew_join(with_titles, artist_names, ["artist_id"], "left").select(
        *LISTENING_MART.columns
    )
