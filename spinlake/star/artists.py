"""Artists deduplicated to one row per ID, to avoid fan-out when joining to facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.values import null_if_empty, is_non_empty
from spinlake.star.dimensions import artist_attributes
from spinlake.star.tables import ARTISTS


def valid_coordinates() -> Column:
    """Return a struct of `latitude` and `longitude`, or null unless both are in range."""
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return F.when(in_range, F.struct("latitude", "longitude"))


def artist_names(catalog: DataFrame) -> DataFrame:
    """Return the lexicographically smallest `artist_name` for each `artist_id`."""
    return catalog.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))


def canonical_artists(catalog: DataFrame) -> DataFrame:
    """Return each artist's most frequent name, location and coordinates, and a variant count.

    Frequencies are counted over distinct catalog records. Ties resolve to the smallest value.
    """
    records = artist_attributes(catalog.filter(is_non_empty("artist_id")).distinct())
    variants = records.groupBy(*ARTISTS.columns).agg(F.count("*").alias("records"))
    cleaned_variants = variants.withColumns(
        {
            "name": null_if_empty("name"),
            "location": null_if_empty("location"),
            "point": valid_coordinates(),
        }
    )
    attributes = ("name", "location", "point")
    grouping_sets = [
        ["artist_id"],
        *(["artist_id", attribute] for attribute in attributes),
    ]
    value_counts = cleaned_variants.groupingSets(
        grouping_sets, "artist_id", *attributes
    ).agg(F.sum("records").alias("votes"), F.count("*").alias("variants"))

    def get_most_frequent(attribute: str) -> Column:
        sort_key = F.when(
            F.col(attribute).isNotNull(), F.struct(-F.col("votes"), attribute)
        )
        return F.min(sort_key)[attribute].alias(attribute)

    return (
        value_counts.groupBy("artist_id")
        .agg(*map(get_most_frequent, attributes), F.max("variants").alias("variants"))
        .select("artist_id", "name", "location", "point.*", "variants")
    )
