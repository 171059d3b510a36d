"""Removing one user's data from the raw table and from both result tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from behaviorhour.functions.times import UTC, hour_labels
from behaviorhour.operators.prepare import valid_events
from behaviorhour.operators.rollups import article_hourly
from behaviorhour.plans.refresh import read_both
from behaviorhour.sinks.tables import ResultTable
from behaviorhour.workspace import staged

HOUR = ["aid", "day_time", "hour_time"]


def article_hours_without(events: DataFrame, erased: Column, zone: str = UTC) -> DataFrame:
    """The article-hours that erased events counted in, with the counts and the number (``left_rows``) of all other events."""
    flags = [F.when(erased, 0).otherwise(F.col(c)).alias(c) for c in ("is_publish", "is_view", "is_comment")]
    marked = events.select("aid", "hour_key", *flags, erased.cast("int").alias("erased_rows"), (~erased).cast("int").alias("left_rows"))
    return article_hourly(marked, zone, ["erased_rows", "left_rows"]).where("erased_rows > 0")


def erase_user(raw: DataFrame, uid: str, kept_path: str, users: ResultTable, articles: ResultTable, zone: str = UTC) -> DataFrame:
    """Erase every trace of ``uid`` and return both result tables, stacked.

    The raw table without the user's rows goes to ``kept_path``. The user's
    rows leave the per-user table. Article rows that the user's valid actions
    counted in take the counts of the remaining rows, or go if none remain;
    no row is added and no other row changes. A second run changes nothing.

    One aggregation finds these hours and their remaining counts, so the raw
    rows are not joined with the hours of a user who may be very busy.
    """
    spark = raw.sparkSession
    is_user = F.col("uid").eqNullSafe(F.lit(uid))
    raw.where(~is_user).write.mode("overwrite").parquet(kept_path)

    corrections = staged(article_hours_without(valid_events(raw, zone), is_user, zone), "erased-article-hours")
    # Merged, as hours that take little room in files may be too many to hold in memory at once.
    hours = corrections.select(*HOUR).hint("merge")
    old = articles.read(spark)
    corrected = corrections.where("left_rows > 0").join(old.select(*HOUR).hint("merge"), HOUR, "left_semi").select(*articles.columns)
    new_articles = staged(old.join(hours, HOUR, "left_anti").select(*articles.columns).unionByName(corrected), "articles-without-user")
    new_users = staged(users.read(spark).where(~is_user), "users-without-user")
    users.replace(new_users)
    articles.replace(new_articles)
    return read_both(spark, users, articles)
