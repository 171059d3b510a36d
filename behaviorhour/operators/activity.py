"""Unusual hours of articles, and small samples of active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from behaviorhour.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, hour_labels
from behaviorhour.operators.rollups import article_hourly_counts
from behaviorhour.workspace import staged


def median(values: Column) -> Column:
    """The median of a non-empty array of numbers; of an even number, the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return (low + high) / F.lit(2.0)


def unusual_article_hours(events: DataFrame, factor: int = 4) -> DataFrame:
    """Hours in which an article's total is far from the median of the same hour on other days.

    An article's hours are those of all days with any event, from its first
    event to the last of all; an hour without a row has a total of 0. Far means more than
    ``factor`` times the median distance from the median, or than ``factor``
    itself if that is more.

    Hours of 0 are only counted, until one turns out to be unusual. An array
    holds one article's totals of one hour of the day: as many as there are days.
    """
    total = (F.col("publish") + F.col("view") + F.col("comment")).alias("total")
    hourly = staged(article_hourly_counts(events).select("aid", "hour_key", total), "article-hours")
    day, hour = F.floor(F.col("hour_key") / SECONDS_PER_DAY), F.pmod("hour_key", F.lit(SECONDS_PER_DAY))
    # One entry per day reaches the driver.
    days = [row["day"] for row in hourly.select(day.alias("day")).distinct().orderBy("day").collect()]
    last = hourly.agg(F.max("hour_key")).first()[0]

    since = hourly.withColumn("first_hour", F.min("hour_key").over(Window.partitionBy("aid")))
    by_hour = since.groupBy("aid", hour.alias("hour")).agg(
        F.first("first_hour").alias("first_hour"), F.collect_list("hour_key").alias("present"), F.collect_list("total").alias("totals")
    )
    every = F.transform(F.array(*[F.lit(d).cast("bigint") for d in days]), lambda d: d * SECONDS_PER_DAY + F.col("hour"))
    covered = by_hour.withColumn("hours", F.filter(every, lambda key: (key >= F.col("first_hour")) & (key <= F.lit(last))))
    filled = F.concat("totals", F.array_repeat(F.lit(0).cast("bigint"), F.size("hours") - F.size("present")))
    usual = covered.withColumn("filled", filled).withColumn("usual", median(F.col("filled")))
    spread = usual.withColumn("spread", median(F.transform("filled", lambda value: F.abs(value - F.col("usual")))))

    def far(value: Column) -> Column:
        return F.abs(value - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0))

    pairs = F.filter(F.arrays_zip(F.col("present").alias("hour_key"), F.col("totals").alias("total")), lambda pair: far(pair["total"]))
    zero = F.lit(0).cast("bigint")
    empty = F.transform(F.array_except("hours", "present"), lambda key: F.struct(key.alias("hour_key"), zero.alias("total")))
    listed = spread.select("aid", "usual", "spread", F.inline(F.concat(pairs, F.when(far(zero), empty).otherwise(F.slice(empty, 1, 0)))))
    labels = hour_labels("hour_key")
    return listed.select(
        "aid", labels["day_time"].alias("day_time"), labels["hour_time"].alias("hour_time"),
        F.col("total").cast("int").alias("behavior_total"), "usual", "spread",
    )


def weighted_action_sample(hourly: DataFrame, size: int = 30) -> DataFrame:
    """A priority sample of the active users of each hour, with what each one stands for.

    Every user-hour draws a number between 0 and 1 that depends on user and
    hour alone. Its priority is its total divided by that number; the greatest
    ``size`` priorities are kept, which any split of the rows can do on its own
    first. The next one is the least total that a kept row stands for, so estimates
    summed over any group of users are right on average.
    """
    hour = ["day_time", "hour_time"]
    draw = (F.shiftrightunsigned(F.xxhash64("uid", *hour), 11) + 1) / F.lit(float(1 << 53))
    ranked = Window.partitionBy(*hour).orderBy(F.desc("priority"), "uid")
    first = (
        hourly.where("behavior_total > 0").select(*hour, "uid", "behavior_total", (F.col("behavior_total") / draw).alias("priority"))
        .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= size + 1)
    )
    bar = F.max(F.when(F.col("place") > size, F.col("priority"))).over(Window.partitionBy(*hour))
    return first.withColumn("bar", bar).where(F.col("place") <= size).select(
        *hour, "uid", "behavior_total", F.greatest(F.col("behavior_total").cast("double"), "bar").alias("estimate")
    )
