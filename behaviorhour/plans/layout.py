"""Jobs that write validated raw rows: quarantine split, hour layout and strict loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.functions.times import UTC, hour_labels
from behaviorhour.operators.prepare import is_valid, tag_invalid_rows, valid_events
from behaviorhour.schema import EVENT_COLUMNS, RAW_COLUMNS, USER_RESULT_COLUMNS
from behaviorhour.sinks.tables import ResultTable
from behaviorhour.sinks.text import FIELD_SEPARATOR, NULL_FIELD


def quarantine_invalid_rows(raw: DataFrame, clean_path: str, quarantine_path: str, zone: str = UTC) -> DataFrame:
    """Writes valid rows to a clean table and rejected rows, with reasons, to a quarantine.

    Each row goes to exactly one of the two. Returns the quarantine read back.
    """
    spark = raw.sparkSession
    tagged = tag_invalid_rows(raw, zone)
    clean = valid_events(raw, zone)
    clean.write.mode("overwrite").parquet(clean_path)
    tagged.where(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).select(*RAW_COLUMNS, "reject_reason")


def group_by_hour(events: DataFrame, path: str, zone: str = UTC) -> DataFrame:
    """Writes the valid events partitioned by day and clustered by hour; counts rows per hour read back.

    Rows are rebalanced on the hour and sorted by it within each task, so
    each day's files hold their hours in runs. The folder is read back with
    an explicit schema, which keeps ``day_time`` a string.
    """
    spark = events.sparkSession
    labels = hour_labels("hour_key", zone)
    laid = events.select(*EVENT_COLUMNS, labels["day_time"].alias("day_time"))
    (
        laid.hint("rebalance", "hour_key")
        .sortWithinPartitions("day_time", "hour_key")
        .write.mode("overwrite")
        .partitionBy("day_time")
        .parquet(path)
    )
    back = spark.read.schema(laid.schema).parquet(path)
    per_hour = back.groupBy("hour_key").agg(F.count(F.lit(1)).alias("record_count"))
    out_labels = hour_labels("hour_key", zone)
    return per_hour.select(
        "hour_key",
        out_labels["day_time"].alias("day_time"),
        out_labels["hour_time"].alias("hour_time"),
        "record_count",
    )


# Digits-only text, the only form a count or an hour may take in a strict load.
DIGITS = r"\A[0-9]+\z"
DAY_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_export_strictly(lines: DataFrame) -> DataFrame:
    """Each export line with its parsed fields and the first reason it is not well formed.

    Reasons: ``field_count``, ``missing_uid``, ``bad_count``, ``bad_day``,
    ``bad_hour``, ``bad_total``; null for a well-formed line. A final
    carriage return is removed first.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    fields = F.split(text, FIELD_SEPARATOR, -1)

    def f(i):
        return F.try_element_at(fields, F.lit(i))

    def int_field(i):
        return F.when(f(i).rlike(DIGITS), f(i).try_cast("int"))

    counts = [int_field(i) for i in (2, 3, 4, 5)]
    day, hour = f(6), int_field(7)
    real_day = day.rlike(DAY_TEXT) & F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).isNotNull()
    reason = (
        F.when(F.size(fields) != 7, F.lit("field_count"))
        .when(f(1) == F.lit(NULL_FIELD), F.lit("missing_uid"))
        .when(F.greatest(*[c.isNull() for c in counts]), F.lit("bad_count"))
        .when(~real_day, F.lit("bad_day"))
        .when(hour.isNull() | ~hour.between(0, 23), F.lit("bad_hour"))
        .when(counts[0].cast("bigint") != counts[1].cast("bigint") + counts[2] + counts[3], F.lit("bad_total"))
    )
    names = USER_RESULT_COLUMNS
    return lines.select(
        "line",
        f(1).alias(names[0]),
        *[c.alias(n) for c, n in zip(counts, names[1:5])],
        day.alias("day_time"),
        hour.alias("hour_time"),
        reason.alias("reason"),
    )


def strict_export_load(lines: DataFrame, table: ResultTable, quarantine_path: str) -> DataFrame:
    """Loads well-formed export lines into ``table``; every other line goes to a quarantine.

    Identical well-formed repeats are kept once. Well-formed lines that share
    (uid, day_time, hour_time) with different counts all go to the
    quarantine with reason ``conflict``. Returns the table read back.
    """
    spark = lines.sparkSession
    key = ["uid", "day_time", "hour_time"]
    parsed = parse_export_strictly(lines)
    good = parsed.where(F.col("reason").isNull())
    distinct_rows = good.select(*USER_RESULT_COLUMNS).distinct()
    conflict_keys = (
        distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(*key)
    )
    accepted = distinct_rows.join(conflict_keys, key, "left_anti")
    rejected = parsed.where(F.col("reason").isNotNull()).select("line", "reason").unionByName(
        good.join(conflict_keys, key, "left_semi").select("line", F.lit("conflict").alias("reason"))
    )
    rejected.write.mode("overwrite").parquet(quarantine_path)
    table.create(spark)
    table.replace(accepted)
    return table.read(spark)


__all__ = [
    "group_by_hour",
    "is_valid",
    "parse_export_strictly",
    "quarantine_invalid_rows",
    "strict_export_load",
]
