"""How users behave over time: visits, audiences and return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from behaviorhour.functions.times import UTC, event_time, hour_labels
from behaviorhour.operators.prepare import valid_raw_rows, with_computed
from behaviorhour.operators.rollups import decoded_sums

IDLE_SECONDS = 1800


def user_sessions(raw: DataFrame, idle: int = IDLE_SECONDS, zone: str = UTC) -> DataFrame:
    """Visits of each user: actions at most ``idle`` seconds apart.

    Rows of a user in one slot of ``idle`` seconds always belong together, so
    they are combined first, map-side too. Only slots are put in order, of
    which even the busiest user has no more than fit in the time covered.
    """
    second = F.unix_seconds("event_time")
    rows = with_computed(valid_raw_rows(raw, zone), ["uid", "aid", "publish_code", "view_code", "comment_code"],
                         {"event_time": event_time("behavior_time", zone)})
    return sessions_of(rows.groupBy("uid", F.floor(second / idle).alias("slot"), "aid").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("rows"), *decoded_sums()
    ), idle)


def sessions_of(slots: DataFrame, idle: int = IDLE_SECONDS) -> DataFrame:
    """The visits that are made up of actions already combined by ``uid``, ``slot`` of ``idle`` seconds and ``aid``."""
    spans = slots.groupBy("uid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("uid").orderBy("slot")
    gap = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(order))
    begun = spans.withColumn("start", F.when(gap.isNull() | (gap > idle), F.col("first")))
    begun = begun.select("uid", "slot", F.last("start", ignorenulls=True).over(order).alias("session_start"))
    by_article = slots.join(begun, ["uid", "slot"]).groupBy("uid", "session_start", "aid").agg(
        F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("rows", "publish", "view", "comment")]
    )
    return by_article.groupBy("uid", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("rows").alias("valid_rows"),
        F.count(F.lit(1)).alias("articles"),
        F.sum("publish").alias("behavior_publish"),
        F.sum("view").alias("behavior_view"),
        F.sum("comment").alias("behavior_comment"),
    )


def publisher_audience(events: DataFrame) -> DataFrame:
    """Per publishing user: articles published, and others' views and comments of them.

    A publisher's audience of an article is its total less the publisher's
    own actions, so readers and publishers are never paired.
    """
    own = events.groupBy("uid", "aid").agg(
        F.max("is_publish").alias("published"), F.sum("is_view").alias("views"), F.sum("is_comment").alias("comments")
    )
    totals = own.groupBy("aid").agg(F.sum("views").alias("all_views"), F.sum("comments").alias("all_comments"))
    return own.where("published = 1").join(totals, "aid").groupBy("uid").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum(F.col("all_views") - F.col("views")).alias("views"),
        F.sum(F.col("all_comments") - F.col("comments")).alias("comments"),
    )


def user_retention(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Users by first active day, and how many are active each number of days later."""
    hours = events.select("uid", "hour_key").distinct()
    days = hours.select("uid", F.to_date(hour_labels("hour_key", zone)["day_time"]).alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("uid")))
    active = first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return active.withColumn("cohort_users", cohort).select(
        F.col("first_day").cast("string").alias("first_day"), "days_later", "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )
