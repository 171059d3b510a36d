"""The states that hourly article counts went through while deliveries arrived.

A report made after some batch showed the counts of that moment. Later
deliveries correct them, so the report can only be made again from a history.
It is kept as runs: from which batch to which an article-hour had its counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from behaviorhour.functions.codes import decoded_flags
from behaviorhour.functions.times import UTC, hour_key
from behaviorhour.operators.landing import TIE_BREAK, counting_deliveries
from behaviorhour.operators.prepare import is_valid, with_computed
from behaviorhour.operators.rollups import stacked_results
from behaviorhour.schema import ARTICLE_RESULT_COLUMNS, VALUE_COLUMNS

FLAGS = ["is_publish", "is_view", "is_comment"]


def article_count_changes(landing: DataFrame, zone: str = UTC) -> DataFrame:
    """By how much each batch of deliveries moves the counts of each article-hour.

    A batch counts only if it changes a row key's current delivery. It then
    takes back what the earlier one added. Deliveries without a batch are in
    no state. Columns: aid, hour_key, batch, raw_publish (uncapped), view,
    comment and rows.

    Deliveries of a row key within a batch are combined before the shuffle,
    and so are the changes of an article-hour: a busy one sends one row per
    task and batch.
    """
    deliveries = counting_deliveries(landing).where(F.col("batch_id").isNotNull())
    latest = deliveries.groupBy("rowkey", "batch_id").agg(F.max(F.struct("arrived_at", *TIE_BREAK)).alias("latest"))
    by_batch = Window.partitionBy("rowkey").orderBy("batch_id")
    current = latest.select("rowkey", "batch_id", F.max("latest").over(by_batch).alias("current"))
    values = current.select("rowkey", "batch_id", *[F.col(f"current.{c}").alias(c) for c in VALUE_COLUMNS])
    keyed = with_computed(values, values.columns, {"hour_key": hour_key("behavior_time", zone)}).withColumns(decoded_flags())
    event = F.when(is_valid(), F.struct("aid", "hour_key", *FLAGS))
    after = keyed.select("rowkey", "batch_id", event.alias("after"))
    both = after.withColumn("before", F.lag("after").over(by_batch)).where(~F.col("before").eqNullSafe(F.col("after")))
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(side).alias("event")) for sign, side in ((-1, "before"), (1, "after"))]
    moved = both.select("batch_id", F.inline(F.array(*signed))).where(F.col("event").isNotNull())
    return moved.groupBy("event.aid", "event.hour_key", F.col("batch_id").alias("batch")).agg(
        *[F.sum(F.col("sign") * F.col(f"event.{flag}")).alias(name) for flag, name in zip(FLAGS, ("raw_publish", "view", "comment"))],
        F.sum("sign").alias("rows"),
    )


def runs_of_counts(changes: DataFrame, zone: str = UTC) -> DataFrame:
    """One row for each unbroken run of batches over which an article-hour had the same counts.

    ``changes`` are those of :func:`article_count_changes`. The columns are
    those of the per-article hourly table, ``first_batch`` and ``last_batch``,
    which is null while the run lasts. Changes that cancel out start no run.
    An article-hour that loses all its rows ends, and may come back as a new
    run. An article-hour has at most one change per batch, however busy it is.
    """
    by_batch = Window.partitionBy("aid", "hour_key").orderBy("batch")

    def so_far(name: str) -> Column:
        return F.sum(name).over(by_batch)

    sums = changes.select("aid", "hour_key", "batch", *[so_far(c).alias(c) for c in ("raw_publish", "view", "comment", "rows")])
    publish = F.least("raw_publish", F.lit(1).cast("bigint"))
    counts = F.when(F.col("rows") > 0, F.struct(publish.alias("publish"), "view", "comment"))
    states = sums.select("aid", "hour_key", "batch", counts.alias("counts"))
    starts = states.withColumn("earlier", F.lag("counts").over(by_batch)).where(~F.col("earlier").eqNullSafe(F.col("counts")))
    runs = starts.withColumn("last_batch", F.lead("batch").over(by_batch) - 1).where(F.col("counts").isNotNull())
    labelled = stacked_results(
        runs.select(F.lit("article").alias("entity"), F.col("aid").alias("entity_id"), "hour_key", "counts.*",
                    F.col("batch").alias("first_batch"), "last_batch"),
        zone, keep=["first_batch", "last_batch"],
    )
    return labelled.withColumnRenamed("entity_id", "aid").select(*ARTICLE_RESULT_COLUMNS, "first_batch", "last_batch")


def article_hour_history(landing: DataFrame, zone: str = UTC) -> DataFrame:
    """Every state of the per-article hourly table over the batches of a landing table."""
    return runs_of_counts(article_count_changes(landing, zone), zone)


def article_hourly_after(history: DataFrame, batch: int) -> DataFrame:
    """The per-article hourly table as it was after a batch."""
    lasted = F.col("last_batch").isNull() | (F.col("last_batch") >= batch)
    return history.where((F.col("first_batch") <= batch) & lasted).select(*ARTICLE_RESULT_COLUMNS)
