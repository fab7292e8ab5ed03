"""Sample the log by listener to build a small lake that keeps sessions complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.values import is_non_empty
from spinlake.sources.inputs import PARSED_LOG
from spinlake.storage.lake import Table

SAMPLED_LOG = Table("sampled_log", PARSED_LOG.columns)


def sample_listeners(
    log: DataFrame, rate: float, user_column: str = "userid"
) -> DataFrame:
    """Return all rows, unchanged, for a deterministic sample of listeners.

    Selection depends only on a hash of the user id, so it is stable across runs and as the log
    grows. A sample at a higher rate is a superset of one at a lower rate.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, not {rate}")
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("sample"), user_column), 11
    ) / float(1 << 53)
    return log.filter(is_non_empty(user_column) & (normalized_hash < rate))
