"""Listener reports: profiles, active listener counts, cohort retention and the upgrade funnel.

Plays are first aggregated to one row per listener and date or week. This bounds each listener's
window partition by the number of dates or weeks, regardless of play volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.times import utc_midnight, utc_date, week_start
from spinlake.functions.values import positive_or_null, sum_or_zero
from spinlake.operators.joins import skew_join
from spinlake.sources.events import (
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    listener_plays,
    filter_logged_in,
    filter_timestamped,
)
from spinlake.storage.scratch import materialize

# Earlier timestamps come from devices with incorrect clocks.
MIN_VALID_DATE = date(2000, 1, 1)

FUNNEL_STAGES = ("free_play", "viewed", "submitted", "paid_play")

_ACTIVE_WINDOW_DAYS = {"weekly": 7, "monthly": 28}


def listener_profile(events: DataFrame) -> DataFrame:
    """Return each listener's play volume, variety, top artist and longest daily streak."""
    play_events = listener_plays(events)
    artist_sort_key = F.when(
        F.col("artist").isNotNull(), F.struct(-F.col("count"), "artist")
    )
    variety_stats = (
        play_events.groupingSets(
            [["user_id", "song"], ["user_id", "artist"]], "user_id", "song", "artist"
        )
        .count()
        .groupBy("user_id")
        .agg(
            F.count("song").alias("songs"),
            F.count("artist").alias("artists"),
            F.min(artist_sort_key)["artist"].alias("top_artist"),
        )
    )

    agg_exprs = [
        F.sum("plays").alias("plays"),
        F.sum("seconds").alias("seconds"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
    ]
    # Gaps and islands: date minus row number is constant across consecutive dates.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("play_date"))
    volume_stats = (
        play_events.groupBy("user_id", utc_date("start_time").alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            sum_or_zero(positive_or_null("length")).alias("seconds"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
        .withColumn("streak", F.unix_date("play_date") - row_number)
        .groupBy("user_id", "streak")
        .agg(*agg_exprs, F.count("*").alias("days"))
        .groupBy("user_id")
        .agg(
            *agg_exprs,
            F.sum("days").cast("int").alias("active_days"),
            F.max("days").cast("int").alias("longest_streak"),
        )
    )
    return volume_stats.join(variety_stats, "user_id").select(
        "user_id",
        "plays",
        "songs",
        "artists",
        "seconds",
        "top_artist",
        "first_play",
        "last_play",
        "active_days",
        "longest_streak",
    )


def active_listeners_rolling(events: DataFrame) -> DataFrame:
    """Return exact daily, 7-day and 28-day active listener counts for each date with activity.

    A listener contributes +1 on each active date, and -1 when the window expires or on their next
    active date, whichever comes first. Running sums of these deltas give the counts, which avoids
    exploding each date into 28 rows.
    """
    user_window = Window.partitionBy("user_id").orderBy("play_date")
    daily_activity = (
        listener_plays(events)
        .select("user_id", utc_date("start_time").alias("play_date"))
        .distinct()
        .select(
            "play_date",
            F.datediff(F.lead("play_date").over(user_window), "play_date").alias(
                "pause"
            ),
            F.lag("play_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy(
            "play_date",
            F.least("pause", F.lit(max(_ACTIVE_WINDOW_DAYS.values()))).alias("pause"),
        )
        .agg(
            F.count("*").alias("listeners"),
            F.count_if("is_first").alias("new_listeners"),
        )
    )
    delta_dates = {"enter": F.col("play_date")} | {
        period: F.date_add("play_date", F.least("pause", F.lit(days)))
        for period, days in _ACTIVE_WINDOW_DAYS.items()
    }
    deltas = F.explode(
        F.map_from_arrays(F.lit(list(delta_dates)), F.array(*delta_dates.values()))
    )

    def sum_deltas(delta_type: str, count_col: str = "listeners") -> Column:
        return sum_or_zero(F.when(F.col("move") == delta_type, F.col(count_col)))

    cumulative_window = Window.orderBy("play_date")
    return (
        daily_activity.select(
            deltas.alias("move", "play_date"), "listeners", "new_listeners"
        )
        .groupBy("play_date")
        .agg(
            sum_deltas("enter").alias("daily"),
            *(
                (sum_deltas("enter") - sum_deltas(period)).alias(period)
                for period in _ACTIVE_WINDOW_DAYS
            ),
            sum_deltas("enter", "new_listeners").alias("new_listeners"),
        )
        .withColumns(
            {
                period: F.sum(period).over(cumulative_window)
                for period in _ACTIVE_WINDOW_DAYS
            }
        )
        .filter(F.col("daily") > 0)
        .withColumn("stickiness", F.col("daily") / F.col("monthly"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return weekly retention for listener cohorts defined by the week of their first play."""
    cohort_size = F.max("active").over(Window.partitionBy("cohort_week"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        listener_plays(events)
        .filter(F.col("start_time") >= utc_midnight(MIN_VALID_DATE))
        .select("user_id", week_start("start_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count listeners reaching each stage in order: free play, view, submission, paid play."""
    event_time = F.col("start_time")
    page = F.col("page")
    free_listeners = materialize(
        listener_plays(events)
        .groupBy("user_id")
        .agg(
            F.min(F.when(F.col("level") == "free", event_time)).alias("first_free"),
            F.max(F.when(F.col("level") == "paid", event_time)).alias("last_paid"),
        )
        .filter(F.col("first_free").isNotNull())
    )
    upgrade_events = filter_timestamped(filter_logged_in(events)).filter(
        page.isin(UPGRADE_PAGE, SUBMIT_UPGRADE_PAGE)
    )
    # A listener converts if any submission falls between their first view and their last paid
    # play, so min/max aggregates are enough and no per-listener sort is needed.
    first_view_time = F.min(F.when(page == UPGRADE_PAGE, event_time))
    submit_time = F.when(page == SUBMIT_UPGRADE_PAGE, event_time)
    stage_flags = (
        skew_join(
            upgrade_events.select("user_id", page, event_time),
            free_listeners,
            ["user_id"],
        )
        .filter(event_time >= F.col("first_free"))
        .groupBy("user_id")
        .agg(
            first_view_time.isNotNull().alias("viewed"),
            (F.max(submit_time) >= first_view_time).alias("submitted"),
            (
                F.max(F.when(event_time <= F.col("last_paid"), submit_time))
                >= first_view_time
            ).alias("paid_play"),
        )
    )
    stage_counts = (
        free_listeners.select(F.lit(True).alias("free_play"))
        .unionByName(stage_flags, allowMissingColumns=True)
        .agg(F.array(*map(F.count_if, FUNNEL_STAGES)).alias("counts"))
    )
    index = F.col("index")
    return stage_counts.select(
        "counts", F.posexplode("counts").alias("index", "listeners")
    ).select(
        (index + 1).alias("step"),
        F.get(F.lit(list(FUNNEL_STAGES)), index).alias("stage"),
        "listeners",
        F.try_divide("listeners", F.get("counts", index - 1)).alias("conversion"),
    )
