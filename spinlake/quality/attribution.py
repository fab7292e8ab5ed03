"""Attribute events without a user id to a user, based on their session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.times import event_time
from spinlake.functions.values import null_if_empty
from spinlake.operators.joins import skew_join
from spinlake.storage.scratch import materialize

MAX_GAP = 1800


def attribute_events(log: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return every row of a parsed log with `userid` backfilled and a `candidates` count added.

    An anonymous row's candidates are the users with a row under the same session id within
    `max_gap` seconds. The id is filled in only if there is exactly one candidate. `candidates` is
    null for rows that already had an id.
    """
    is_anonymous = null_if_empty("userid").isNull()
    events = log.withColumn("second", F.unix_seconds(event_time("ts")))
    valid_events = events.dropna(subset=["sessionid", "second"])
    lookup_keys = materialize(
        valid_events.filter(is_anonymous).select("sessionid", "second").distinct()
    )
    candidates = materialize(
        _find_candidate_users(lookup_keys, valid_events.filter(~is_anonymous), max_gap)
    )
    anonymous = skew_join(
        events.filter(is_anonymous), candidates, ["sessionid", "second"], "left"
    )
    attributed = anonymous.withColumns(
        {
            "userid": F.coalesce("owner", "userid"),
            "candidates": F.zeroifnull("candidates"),
        }
    )
    identified = log.filter(~is_anonymous)
    return attributed.select(*log.columns, "candidates").unionByName(
        identified, allowMissingColumns=True
    )


def _find_candidate_users(
    lookup_keys: DataFrame, identified: DataFrame, max_gap: int
) -> DataFrame:
    """Count the `candidates` per session and second, and set `owner` if there is exactly one.

    Uses a sweep line to avoid a range join. Time is bucketed into slots short enough that a user
    with a row in a slot is a candidate throughout it. Each user therefore covers a whole slot, or
    a prefix and/or suffix of it, and a running sum within the slot gives the count.
    """
    slot_width, second = max_gap + 1, F.col("second")
    slot = F.floor(second / slot_width)
    lookup_keys = lookup_keys.withColumn("slot", slot)
    source_slot = F.col("own")
    slot_start = F.col("slot") * slot_width
    user_intervals = (
        identified.groupBy("sessionid", "userid", slot.alias("own"))
        .agg(
            (F.min(second) - max_gap).alias("since"),
            (F.max(second) + max_gap).alias("until"),
        )
        .withColumn(
            "slot", F.explode(F.array(source_slot - 1, source_slot, source_slot + 1))
        )
    )
    lookup_slots = lookup_keys.select("sessionid", "slot").distinct()
    slot_coverage = (
        skew_join(user_intervals, lookup_slots, ["sessionid", "slot"], "left_semi")
        .groupBy("sessionid", "slot", "userid")
        .agg(
            F.max(F.when(source_slot <= F.col("slot"), F.col("until"))).alias("until"),
            F.min(F.when(source_slot > F.col("slot"), F.col("since"))).alias("since"),
        )
    )
    # A sole candidate is the user whose interval ends last among those started so far.
    prefix_end = F.least(F.col("until") + 1, "since")
    suffix_end = slot_start + 3 * slot_width
    has_prefix = F.col("until").isNotNull()
    boundaries = F.stack(
        F.lit(3),
        *(F.when(has_prefix, slot_start), F.lit(1), prefix_end),
        *(F.when(has_prefix, prefix_end), F.lit(-1), prefix_end),
        *(F.col("since"), F.lit(1), suffix_end),
    ).alias("second", "step", "leaves")
    running_window = Window.partitionBy("sessionid", "slot").orderBy("second")
    candidate_count = F.sum("step").over(running_window)
    return (
        slot_coverage.select("sessionid", "slot", "userid", boundaries)
        .dropna(subset="second")
        .unionByName(lookup_keys.withColumn("step", F.lit(0)), allowMissingColumns=True)
        .groupBy("sessionid", "slot", "second")
        .agg(
            F.sum("step").alias("step"),
            F.max(F.struct("leaves", "userid")).alias("last"),
            F.bool_or(F.col("step") == 0).alias("is_asked"),
        )
        .withColumn("candidates", candidate_count)
        .withColumn(
            "owner",
            F.when(candidate_count == 1, F.max("last").over(running_window)["userid"]),
        )
        .filter("is_asked")
        .select("sessionid", "second", "candidates", "owner")
    )
