"""What readers do after an article is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from behaviorhour.functions.times import SECONDS_PER_DAY, UTC
from behaviorhour.operators.prepare import timed_events

#: Seconds of a time slice. A task puts the rows of one key and slice in order.
SLICE_SECONDS = 60


def greatest_so_far(rows: DataFrame, keys: list[str], value: Column, name: str, span: int = SLICE_SECONDS) -> DataFrame:
    """Adds the greatest ``value`` among the rows of the same keys up to and including each row's ``second``.

    Rows are put in order within slices of ``span`` seconds only, so the rows
    of a hot key spread over many tasks. Each slice also takes over the greatest
    value of the slices before it, of which there are no more than fit in the
    time covered. Nulls never count; without a value so far, it is null.
    """
    sliced = rows.withColumns({"time_slice": F.floor(F.col("second") / span), "own_value": value})
    slices = sliced.groupBy(*keys, "time_slice").agg(F.max("own_value").alias("slice_value"))
    before = Window.partitionBy(*keys).orderBy("time_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "time_slice", F.max("slice_value").over(before).alias("carried_value"))
    within = F.max("own_value").over(Window.partitionBy(*keys, "time_slice").orderBy("second"))
    found = sliced.withColumn("within_value", within).join(carried, [*keys, "time_slice"])
    return found.select(*rows.columns, F.greatest("within_value", "carried_value").alias(name))


def views_after_publish(raw: DataFrame, zone: str = UTC) -> DataFrame:
    """For each view, the article's latest publish up to then, and how many seconds ago that was.

    Publishes in the view's own second count. Of several in one second, the
    one with the greatest row key is taken. Views before any publish stay,
    without one.
    """
    rows = timed_events(raw, zone).where("is_publish = 1 OR is_view = 1")
    publish = F.when(F.col("is_publish") == 1, F.struct("second", "rowkey"))
    views = greatest_so_far(rows, ["aid"], publish, "publish").where("is_view = 1")
    return views.select(
        "rowkey",
        "uid",
        "aid",
        F.timestamp_seconds("second").alias("view_time"),
        F.col("publish.rowkey").alias("publish_rowkey"),
        F.timestamp_seconds("publish.second").alias("publish_time"),
        (F.col("second") - F.col("publish.second")).alias("seconds_since"),
    )


def reading_funnel(raw: DataFrame, zone: str = UTC, within: int = SECONDS_PER_DAY) -> DataFrame:
    """Per published article, the users who viewed it within a day of a publish, and those who then commented.

    A view belongs to the latest publish before it, which leaves the most
    time for a comment; a comment belongs to the latest view before it for the same
    reason. So two running values decide every step, and no user's rows need
    to be in one place.
    """
    published = F.when(F.col("is_publish") == 1, F.col("second"))
    rows = greatest_so_far(timed_events(raw, zone), ["aid"], published, "published")
    in_time = (F.col("is_view") == 1) & (F.col("second") <= F.col("published") + within)
    steps = greatest_so_far(rows, ["aid", "uid"], F.when(in_time, F.col("published") + within), "deadline")
    commented = (F.col("is_comment") == 1) & (F.col("second") <= F.col("deadline"))
    users = steps.groupBy("aid", "uid").agg(
        F.max("is_publish").alias("published"),
        F.count_if(in_time).alias("views"),
        F.count_if(commented).alias("comments"),
    )
    return users.groupBy("aid").agg(
        F.count_if(F.col("views") > 0).alias("readers"), F.count_if(F.col("comments") > 0).alias("commenters"), F.max("published").alias("published")
    ).where("published = 1").drop("published")
