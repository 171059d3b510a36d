"""Hourly and daily rollups per user and per article.

Each rollup is one hash aggregation: a partial aggregate combines rows
before the shuffle, so a hot user or article sends one row per map task,
not one per event. Sums are taken as BIGINT; one beyond the INT range raises
instead of wrapping, whatever the session's ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.functions.codes import decoded_flags
from behaviorhour.functions.times import UTC, hour_labels
from behaviorhour.schema import COUNT_COLUMNS, STACKED_COLUMNS


INT_MAX = 2**31 - 1


def _as_int(count):
    beyond = F.raise_error(F.lit("an hourly count exceeds the INT range"))
    return F.when(count > INT_MAX, beyond.cast("int")).otherwise(count.cast("int"))


def _counts(publish, view, comment) -> list:
    return [
        _as_int(publish + view + comment).alias("behavior_total"),
        _as_int(publish).alias("behavior_publish"),
        _as_int(view).alias("behavior_view"),
        _as_int(comment).alias("behavior_comment"),
    ]


def _labelled(df: DataFrame, id_column: str, zone: str, keep: Sequence[str] = ()) -> DataFrame:
    labels = hour_labels("hour_key", zone)
    return df.select(
        id_column,
        *_counts(F.col("publish"), F.col("view"), F.col("comment")),
        labels["day_time"].alias("day_time"),
        labels["hour_time"].alias("hour_time"),
        *keep,
    )


def decoded_sums() -> list:
    """Sums of the action flags of raw code cells, as publish, view and comment."""
    flags = decoded_flags()
    return [F.sum(flags[f"is_{name}"]).alias(name) for name in ("publish", "view", "comment")]


def user_hourly_counts(events: DataFrame) -> DataFrame:
    """Per (uid, hour_key): summed publish, view and comment flags as BIGINT."""
    return events.groupBy("uid", "hour_key").agg(
        F.sum("is_publish").alias("publish"),
        F.sum("is_view").alias("view"),
        F.sum("is_comment").alias("comment"),
    )


def article_hourly_counts(events: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Per (aid, hour_key): publish capped at one, summed views and comments.

    ``raw_publish`` keeps the uncapped publish count for reports on the cap.
    The sums of the further columns named in ``sums`` come last.
    """
    return events.groupBy("aid", "hour_key").agg(
        F.max("is_publish").cast("bigint").alias("publish"),
        F.sum("is_view").alias("view"),
        F.sum("is_comment").alias("comment"),
        F.sum("is_publish").alias("raw_publish"),
        *[F.sum(c).alias(c) for c in sums],
    )


def user_hourly(events: DataFrame, zone: str = UTC) -> DataFrame:
    """Per user and hour: publishes, views, comments and their total.

    A user has a row for every hour with at least one valid event, even when
    all counts are 0. The total is the sum of the three counts, not the
    number of rows.
    """
    return _labelled(user_hourly_counts(events), "uid", zone)


def article_hourly(events: DataFrame, zone: str = UTC, sums: Sequence[str] = ()) -> DataFrame:
    """Per article and hour: views, comments, publishes capped at 1, and total.

    The cap applies to the article-hour whoever published and restarts each
    hour; the total adds the capped publish. The sums of the further columns
    named in ``sums`` come last.
    """
    return _labelled(article_hourly_counts(events, sums), "aid", zone, sums)


def both_hourly_counts(events: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Both hourly rollups in one aggregation over grouping sets.

    One scan and one shuffle build the per-user and the per-article rows;
    ``entity`` tells them apart. Columns: entity, entity_id, hour_key,
    publish, view, comment, raw_publish (uncapped), rows (valid rows) and the
    sums of the further columns named in ``sums``.
    """
    grouped = events.groupingSets(
        [["hour_key", "uid"], ["hour_key", "aid"]], "hour_key", "uid", "aid"
    ).agg(
        F.sum("is_publish").alias("raw_publish"),
        F.max("is_publish").cast("bigint").alias("capped_publish"),
        F.sum("is_view").alias("view"),
        F.sum("is_comment").alias("comment"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(c) for c in sums],
        F.grouping_id().alias("gid"),
    )
    is_user = F.col("gid") == 1  # only aid is aggregated away (bits: hour_key, uid, aid)
    return grouped.select(
        F.when(is_user, F.lit("user")).otherwise(F.lit("article")).alias("entity"),
        F.when(is_user, F.col("uid")).otherwise(F.col("aid")).alias("entity_id"),
        "hour_key",
        F.when(is_user, F.col("raw_publish")).otherwise(F.col("capped_publish")).alias("publish"),
        "view",
        "comment",
        "raw_publish",
        "rows",
        *sums,
    )


def stacked_results(counts: DataFrame, zone: str = UTC, keep: Sequence[str] = ()) -> DataFrame:
    """Labels ``both_hourly_counts`` rows in the stacked result layout, the columns in ``keep`` last."""
    labels = hour_labels("hour_key", zone)
    return counts.select(
        "entity",
        "entity_id",
        *_counts(F.col("publish"), F.col("view"), F.col("comment")),
        labels["day_time"].alias("day_time"),
        labels["hour_time"].alias("hour_time"),
        *keep,
    )


def split_stacked(stacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The user and the article result rows of a stacked frame."""
    rest = COUNT_COLUMNS + ["day_time", "hour_time"]
    users = stacked.where(F.col("entity") == "user").select(
        F.col("entity_id").alias("uid"), *rest
    )
    articles = stacked.where(F.col("entity") == "article").select(
        F.col("entity_id").alias("aid"), *rest
    )
    return users, articles


def stack_results(users: DataFrame, articles: DataFrame) -> DataFrame:
    """Stacks a user and an article result table with ``entity`` and ``entity_id``."""
    rest = COUNT_COLUMNS + ["day_time", "hour_time"]
    u = users.select(F.lit("user").alias("entity"), F.col("uid").alias("entity_id"), *rest)
    a = articles.select(F.lit("article").alias("entity"), F.col("aid").alias("entity_id"), *rest)
    return u.unionByName(a).select(*STACKED_COLUMNS)


def record_counts(events: DataFrame) -> DataFrame:
    """Valid rows per user-hour and per article-hour in one grouping-sets pass."""
    grouped = events.groupingSets(
        [["hour_key", "uid"], ["hour_key", "aid"]], "hour_key", "uid", "aid"
    ).agg(F.count(F.lit(1)).alias("record_count"), F.grouping_id().alias("gid"))
    is_user = F.col("gid") == 1
    return grouped.select(
        F.when(is_user, F.lit("user")).otherwise(F.lit("article")).alias("entity"),
        F.when(is_user, F.col("uid")).otherwise(F.col("aid")).alias("entity_id"),
        "hour_key",
        "record_count",
    )


def daily_rollup(hourly: DataFrame, id_column: str) -> DataFrame:
    """Per id and day: sums of the hourly counts and the number of active hours.

    For articles the capped hourly publish is summed, so the daily publish
    count is the number of hours with a publish.
    """
    return hourly.groupBy(id_column, "day_time").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.count(F.lit(1)).cast("int").alias("active_hours"),
    )
