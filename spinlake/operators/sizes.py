"""Size estimates for choosing broadcast, partitioning and skew-handling strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.session import shuffle_partitions

MAX_HOT_KEYS = 10_000
ROWS_PER_TASK = 200_000
SAMPLED_FILES = 200

# Assumed number of broadcasts in a loop with an unknown iteration count.
MANY_USES = 100

# Spark compares its broadcast threshold with compressed file sizes. The data expands by roughly
# this factor in memory, so the default of 10 MB allows a measured in-memory size of 120 MB.
_MEMORY_EXPANSION_FACTOR = 12

_MIN_REPARTITION_BYTES = 1 << 20


def fits_broadcast(rows: DataFrame, num_broadcasts: int = 1) -> bool:
    """Whether the rows are small enough for `spark.sql.autoBroadcastJoinThreshold`.

    Spark's estimate is far too high after a filter, an aggregation or a join. Where it exceeds
    the threshold, the rows are therefore computed and measured.

    Every broadcast passes through the driver, so rows that are sent several `times` share the
    allowance of one.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold <= 0:
        return False
    max_bytes = threshold / num_broadcasts
    return (
        _estimated_bytes(rows) <= max_bytes
        or bytes_in_memory(rows) <= max_bytes * _MEMORY_EXPANSION_FACTOR
    )


def partitions_for_rows(rows: DataFrame) -> int:
    """Return the shuffle partition count, increased if partitions would exceed ROWS_PER_TASK."""
    return max(shuffle_partitions(rows.sparkSession), 1 + rows.count() // ROWS_PER_TASK)


def advisory_rows_per_partition(spark: SparkSession, row_bytes: int) -> int:
    """Return how many shuffled rows of `row_bytes` each fill the AQE advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return (
        1
        + spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(advisory_size)
        // row_bytes
    )


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if too few input files would leave most cores idle in a costly stage."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not 0 < 2 * len(rows._jdf.inputFiles()) <= num_cores:
        return rows
    max_split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    should_repartition = (
        _MIN_REPARTITION_BYTES
        < _estimated_bytes(rows)
        < num_cores * max_split_bytes // 2
    )
    return rows.repartition(num_cores, key) if should_repartition else rows


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def bytes_in_memory(rows: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per row and per field, plus variable-length data."""
    row_bytes = F.lit(8 * (len(rows.columns) + 1)).cast("bigint")
    for name, dtype in rows.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += F.zeroifnull(F.octet_length(F.col(name).cast("string")))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def sample_files(rows: DataFrame) -> tuple[DataFrame, int]:
    """Sample about SAMPLED_FILES input files and return their rows with the sampling weight.

    Hot keys affect only the plan, never the result, so finding them does not justify a full scan.
    Inputs with few files, or that are not simple filtered scans, are returned whole with weight 1.
    """
    plan = rows._jdf.queryExecution().analyzed()
    if plan.collectLeaves().size() != 1 or plan.metadataOutput().size() != 1:
        return rows, 1
    weight = len(rows._jdf.inputFiles()) // SAMPLED_FILES
    if weight < 2:
        return rows, 1
    is_sampled = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(weight)) == 0
    return rows.filter(is_sampled).select(*rows.columns), weight


def large_group_condition(
    rows: DataFrame, group_by: Sequence[str], above: int
) -> Column | None:
    """Return a predicate matching groups with more than `above` rows, or None if there are none.

    It matches up to MAX_HOT_KEYS of the largest groups by key hash. A group cut by the limit holds
    less than 1/MAX_HOT_KEYS of the rows. For tables with many files, sizes come from a sample.
    """
    key = F.xxhash64(*group_by)
    sample, weight = sample_files(rows)
    large_groups = sample.groupBy(key).count().filter(F.col("count") * weight > above)
    hashes = [
        key_hash
        for key_hash, _ in large_groups.orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    ]
    return key.isin(hashes) if hashes else None
