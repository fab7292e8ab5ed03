"""Detect schema drift between the incoming JSON and the declared schemas.

The readers ignore unknown fields and turn missing or mistyped ones into nulls, so a producer can
rename a field or change its type without any job failing. This report surfaces those changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.functions.values import map_lookup
from spinlake.sources.datasets import DATASETS, Dataset
from spinlake.sources.json_files import JSON_OPTIONS, read_lines

# Maps Spark variant types to JSON type labels. All other types are numbers.
_JSON_TYPE_NAMES = {
    "VOID": "null",
    "STRING": "text",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def schema_drift(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """Report the field types found in exactly the lines that a load from `root` would read."""
    song_counts, log_counts = (
        count_field_types(read_lines(spark, root, dataset, recursive), dataset)
        for dataset in DATASETS
    )
    return song_counts.unionByName(log_counts)


def count_field_types(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Count `records` by top-level `field` and JSON type (`kind`).

    `kind` is 'missing' when a declared field is absent from a record. `declared_type` is null for
    fields not in the schema. Lines that are not JSON objects are skipped, as the quarantine
    handles them.
    """
    parsed = F.from_json("raw_line", "map<string, variant>", JSON_OPTIONS)
    field_names = F.array_union(F.map_keys("record"), F.lit(list(dataset.fields)))
    field = F.col("field")
    value_type = F.coalesce(F.schema_of_variant(F.col("record")[field]), F.lit("VOID"))
    type_name = F.substring_index(value_type, "<", 1)
    json_type = F.nvl2(
        "type",
        F.coalesce(map_lookup("type", _JSON_TYPE_NAMES), F.lit("number")),
        F.lit("missing"),
    )
    return (
        lines.select(parsed.alias("record"))
        .select("record", F.explode(field_names).alias("field"))
        .groupBy(
            field, F.when(F.map_contains_key("record", field), type_name).alias("type")
        )
        .count()
        .groupBy(
            F.lit(dataset.name).alias("dataset"),
            field,
            map_lookup(field, dataset.fields).alias("declared_type"),
            json_type.alias("kind"),
        )
        .agg(F.sum("count").alias("records"))
    )
