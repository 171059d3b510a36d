"""Reports over the valid events and the hourly rollups.

Distinct counts, top-k and quantiles use Spark's mergeable aggregates and
window group limits, so a hot hour, user or article is reduced map-side
before the shuffle and no group is collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from behaviorhour.functions.times import UTC, hour_labels
from behaviorhour.operators.prepare import REJECT_REASONS, tag_invalid_rows
from behaviorhour.operators.rollups import both_hourly_counts

VALID = "valid"


def _labels(df: DataFrame, zone: str = UTC, key: str = "hour_key") -> dict:
    labels = hour_labels(key, zone)
    return {"day_time": labels["day_time"], "hour_time": labels["hour_time"]}


def active_users_per_hour(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Per hour: distinct users, distinct articles and valid rows (repeats included)."""
    per_hour = events.groupBy("hour_key").agg(
        F.count_distinct("uid").alias("active_users"),
        F.count_distinct("aid").alias("active_articles"),
        F.count(F.lit(1)).alias("valid_rows"),
    )
    labels = _labels(per_hour, zone)
    return per_hour.select(
        "hour_key",
        labels["day_time"].alias("day_time"),
        labels["hour_time"].alias("hour_time"),
        "active_users",
        "active_articles",
        "valid_rows",
    )


def top_articles_per_hour(article_rows: DataFrame, k: int = 3) -> DataFrame:
    """Article-hours ranked within their hour by total; every rank up to ``k``, ties kept.

    ``rank`` is 1 plus the number of articles of the hour with a strictly
    greater total. Spark applies the rank limit per map partition before the
    shuffle, so a crowded hour is cut down early.
    """
    by_hour = Window.partitionBy("day_time", "hour_time").orderBy(F.col("behavior_total").desc())
    ranked = article_rows.withColumn("rank", F.rank().over(by_hour).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "day_time", "hour_time", "aid", "behavior_total", "rank"
    )


def top_users_overall(user_rows: DataFrame, k: int = 20) -> DataFrame:
    """Users ranked by their total over all hours; every rank up to ``k``, ties kept.

    Totals are aggregated per user first; the global rank then sees at most
    ``k`` rows (plus ties) from each partition.
    """
    totals = user_rows.groupBy("uid").agg(F.sum("behavior_total").cast("bigint").alias("behavior_total"))
    overall = Window.orderBy(F.col("behavior_total").desc())
    ranked = totals.withColumn("rank", F.rank().over(overall).cast("int"))
    return ranked.where(F.col("rank") <= k).select("uid", "behavior_total", "rank")


def hot_key_report(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users and articles holding at least ``min_share`` of the valid rows.

    Both entities are counted in one grouping-sets pass. The total is a
    scalar subquery summing the per-user counts of that same aggregation,
    whose shuffle Spark reuses, so the events are scanned once and no row is
    joined against the total.
    """
    counts = events.groupingSets([["uid"], ["aid"]], "uid", "aid").agg(
        F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("gid")
    )
    is_user = F.col("gid") == 1
    total = counts.where(is_user).select(F.sum("row_count")).scalar()
    out = counts.select(
        F.when(is_user, F.lit("user")).otherwise(F.lit("article")).alias("entity"),
        F.when(is_user, F.col("uid")).otherwise(F.col("aid")).alias("entity_id"),
        "row_count",
        (F.col("row_count") / total).cast("double").alias("share"),
    )
    return out.where(F.col("row_count") >= F.lit(min_share) * total)


def first_publish_hour(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Per published article: its first publish hour and the number of hours with a publish."""
    published = events.where(F.col("is_publish") == 1).groupBy("aid").agg(
        F.min("hour_key").alias("hour_key"),
        F.count_distinct("hour_key").alias("publish_hours"),
    )
    labels = _labels(published, zone)
    return published.select(
        "aid",
        "hour_key",
        labels["day_time"].alias("day_time"),
        labels["hour_time"].alias("hour_time"),
        "publish_hours",
    )


def approx_distinct_users_per_article_hour(
    events: DataFrame, precision: int = 13, zone: str = UTC
) -> DataFrame:
    """Estimated distinct users per article-hour, from HyperLogLog sketches of ``2**precision`` registers.

    The sketch is mergeable, so a hot article-hour is combined map-side; it
    counts few users exactly. It passes over empty texts, so each id gets a
    prefix.
    """
    est = events.groupBy("aid", "hour_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("_"), "uid"), F.lit(precision))).alias("approx_users")
    )
    labels = _labels(est, zone)
    return est.select(
        "aid",
        labels["day_time"].alias("day_time"),
        labels["hour_time"].alias("hour_time"),
        F.greatest(F.col("approx_users"), F.lit(1)).cast("bigint").alias("approx_users"),
    )


def approx_hourly_total_quantiles(user_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour: the number of user rows and approximate p50, p90 and p99 of their totals.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of about ``n / accuracy``; its summaries merge across partitions.
    """
    q = user_rows.groupBy("day_time", "hour_time").agg(
        F.count(F.lit(1)).alias("user_rows"),
        F.percentile_approx("behavior_total", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "day_time",
        "hour_time",
        "user_rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def publish_cap_effect(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Article-hours with two or more publishes, which the cap reduces to one."""
    publishes = events.where(F.col("is_publish") == 1).groupBy("aid", "hour_key").agg(
        F.count(F.lit(1)).alias("raw_publishes"),
        F.count_distinct("uid").alias("publishers"),
    )
    capped = publishes.where(F.col("raw_publishes") >= 2)
    labels = _labels(capped, zone)
    return capped.select(
        "aid",
        labels["day_time"].alias("day_time"),
        labels["hour_time"].alias("hour_time"),
        "raw_publishes",
        "publishers",
    )


def rollup_reconciliation(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Per hour: the user and the article rollups' publish, view and comment sums.

    Both rollups come from one grouping-sets aggregation and are summed per
    hour in a second, small one, so no join is needed. ``capped_article_hours``
    counts article-hours whose publishes the cap reduced.
    """
    counts = both_hourly_counts(events)
    user = F.col("entity") == "user"
    article = F.col("entity") == "article"

    def total(cond, c):
        return F.sum(F.when(cond, F.col(c)).otherwise(F.lit(0))).cast("bigint")

    per_hour = counts.groupBy("hour_key").agg(
        total(user, "publish").alias("user_publish"),
        total(article, "publish").alias("article_publish"),
        total(user, "view").alias("user_view"),
        total(article, "view").alias("article_view"),
        total(user, "comment").alias("user_comment"),
        total(article, "comment").alias("article_comment"),
        F.count_if(article & (F.col("raw_publish") >= 2)).alias("capped_article_hours"),
    )
    labels = _labels(per_hour, zone)
    return per_hour.select(
        "hour_key",
        labels["day_time"].alias("day_time"),
        labels["hour_time"].alias("hour_time"),
        "user_publish",
        "article_publish",
        "user_view",
        "article_view",
        "user_comment",
        "article_comment",
        "capped_article_hours",
    )


def reject_summary(raw: DataFrame, zone: str = UTC) -> DataFrame:
    """Raw rows counted by validation outcome: valid or the first reject reason."""
    tagged = tag_invalid_rows(raw, zone)
    outcome = F.coalesce(F.col("reject_reason"), F.lit(VALID))
    return tagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))


def scan_summary(raw: DataFrame, events: DataFrame) -> DataFrame:
    """One row: scanned and valid rows, valid hours, rollup row counts and totals.

    The rollups come from one grouping-sets aggregation; the scanned-row
    count is a scalar subquery over the raw rows.
    """
    counts = both_hourly_counts(events)
    user = F.col("entity") == "user"
    article = F.col("entity") == "article"
    total = F.col("publish") + F.col("view") + F.col("comment")
    stats = counts.agg(
        F.sum(F.when(user, F.col("rows"))).alias("valid_rows"),
        F.count_distinct(F.when(user, F.col("hour_key"))).alias("valid_hours"),
        F.count_if(user).alias("user_rows"),
        F.count_if(article).alias("article_rows"),
        F.sum(F.when(user, total)).alias("user_total"),
        F.sum(F.when(article, total)).alias("article_total"),
    )
    scanned = raw.select(F.count(F.lit(1))).scalar()
    return stats.select(
        scanned.cast("bigint").alias("scanned_rows"),
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.col("valid_hours").cast("bigint").alias("valid_hours"),
        F.col("user_rows").cast("bigint").alias("user_rows"),
        F.col("article_rows").cast("bigint").alias("article_rows"),
        F.coalesce(F.col("user_total"), F.lit(0)).cast("bigint").alias("user_total"),
        F.coalesce(F.col("article_total"), F.lit(0)).cast("bigint").alias("article_total"),
    )


DUPLICATE_KEY = ["uid", "aid", "publish_code", "view_code", "comment_code", "behavior_time"]


def duplicate_event_report(valid_raw: DataFrame) -> DataFrame:
    """Valid actions stored under two or more row keys, grouped by their exact text.

    ``valid_raw`` holds valid raw rows with their original text columns.
    Grouping treats null as equal only to null; nothing is trimmed.
    """
    groups = valid_raw.groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("rowkey").alias("first_rowkey")
    )
    return groups.where(F.col("copies") >= 2)


def count_rows(raw: DataFrame) -> DataFrame:
    """The number of scanned rows, invalid ones included."""
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def distinct_hours(keyed: DataFrame) -> DataFrame:
    """The distinct hour keys of all rows, the invalid key 0 included."""
    return keyed.select("hour_key").distinct()


__all__ = [
    "REJECT_REASONS",
    "active_users_per_hour",
    "approx_distinct_users_per_article_hour",
    "approx_hourly_total_quantiles",
    "count_rows",
    "distinct_hours",
    "duplicate_event_report",
    "first_publish_hour",
    "hot_key_report",
    "publish_cap_effect",
    "reject_summary",
    "rollup_reconciliation",
    "scan_summary",
    "top_articles_per_hour",
    "top_users_overall",
]
