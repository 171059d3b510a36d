"""Decoding, time bucketing and validation of raw rows.

All steps are narrow projections: they run in the same stage as the scan,
and the id null checks of the validity filter push down to the Parquet
reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.functions.codes import decoded_flags
from behaviorhour.functions.times import UTC, event_seconds, event_time, hour_key, hour_labels, hour_of
from behaviorhour.schema import CODE_COLUMNS, RAW_COLUMNS

# Reject reasons, in the order in which they are checked.
MISSING_AID = "missing_aid"
MISSING_UID = "missing_uid"
BAD_TIME = "bad_time"
REJECT_REASONS = [MISSING_AID, MISSING_UID, BAD_TIME]


def decode_flags(raw: DataFrame) -> DataFrame:
    """Adds ``is_publish``, ``is_view``, ``is_comment`` (0/1) and ``bad_code``."""
    return raw.withColumns(decoded_flags())


def parse_event_time(raw: DataFrame, zone: str = UTC) -> DataFrame:
    """Adds ``event_time``, the lenient parse of ``behavior_time`` (null if unparsable)."""
    return raw.withColumn("event_time", event_time("behavior_time", zone))


def assign_hour_bucket(raw: DataFrame, zone: str = UTC) -> DataFrame:
    """Adds ``hour_key``: epoch seconds of the event hour, or 0 if the time is invalid."""
    return raw.withColumn("hour_key", hour_key("behavior_time", zone))


def label_day_hour(df: DataFrame, zone: str = UTC, key: str = "hour_key") -> DataFrame:
    """Adds ``hour_start``, ``day_time`` and ``hour_time`` of the bucket key in ``zone``."""
    return df.withColumns(hour_labels(key, zone))


def reject_reason():
    """First failing check of a row that already has ``hour_key``, else null."""
    return (
        F.when(F.col("aid").isNull(), F.lit(MISSING_AID))
        .when(F.col("uid").isNull(), F.lit(MISSING_UID))
        .when(F.col("hour_key") == 0, F.lit(BAD_TIME))
    )


def is_valid():
    """Validity of a row with ``hour_key``: both ids present and a real hour."""
    return F.col("uid").isNotNull() & F.col("aid").isNotNull() & (F.col("hour_key") != 0)


def tag_invalid_rows(raw: DataFrame, zone: str = UTC) -> DataFrame:
    """Adds ``reject_reason`` and sets ``hour_key`` to 0 for every rejected row.

    The texts ``"null"`` and ``""`` are present ids; nothing is trimmed.
    """
    keyed = assign_hour_bucket(raw, zone).withColumn("reject_reason", reject_reason())
    return keyed.withColumn(
        "hour_key",
        F.when(F.col("reject_reason").isNull(), F.col("hour_key")).otherwise(F.lit(0).cast("bigint")),
    )


def with_computed(df: DataFrame, keep: list, computed: dict) -> DataFrame:
    """``keep`` columns plus ``computed`` ones, each evaluated once per row.

    Spark pushes a filter below the projection that computes the columns it
    tests and inlines their expressions there, and a filter shares no common
    subexpressions, so a filter on a parsed hour key would parse every row
    again. Emitting the computed columns from a one-row generator (``inline``
    of a one-element array of structs) keeps later filters above it.
    """
    fields = F.struct(*[c.alias(name) for name, c in computed.items()])
    return df.select(*keep, F.inline(F.array(fields)))


def valid_events(raw: DataFrame, zone: str = UTC) -> DataFrame:
    """Valid rows with their ids, hour key and decoded flags, ready for the rollups.

    Columns: rowkey, uid, aid, hour_key, is_publish, is_view, is_comment.
    Repeated actions under different row keys all stay. The id checks reach
    the Parquet scan; the hour key is parsed once per row, and flags (and
    the code columns they need) are pruned away when no consumer uses them.
    """
    valid = valid_raw_rows(raw, zone)
    flags = decoded_flags()
    return valid.select(
        "rowkey",
        "uid",
        "aid",
        "hour_key",
        flags["is_publish"].alias("is_publish"),
        flags["is_view"].alias("is_view"),
        flags["is_comment"].alias("is_comment"),
    )


def valid_raw_rows(raw: DataFrame, zone: str = UTC) -> DataFrame:
    """Valid rows with their original text columns and ``hour_key``."""
    with_ids = raw.where(F.col("uid").isNotNull() & F.col("aid").isNotNull())
    keyed = with_computed(with_ids, RAW_COLUMNS, {"hour_key": hour_key("behavior_time", zone)})
    return keyed.where(F.col("hour_key") != 0)


def timed_events(raw: DataFrame, zone: str = UTC) -> DataFrame:
    """Valid rows with their ids, event time in epoch seconds (``second``) and decoded flags."""
    with_ids = raw.where(F.col("uid").isNotNull() & F.col("aid").isNotNull())
    timed = with_computed(with_ids, ["rowkey", "uid", "aid", *CODE_COLUMNS], {"second": event_seconds("behavior_time", zone)})
    flags = decoded_flags()
    return timed.where(hour_of("second") != 0).select(
        "rowkey", "uid", "aid", "second", *[flags[name].alias(name) for name in ("is_publish", "is_view", "is_comment")]
    )


def lookup_hour(events: DataFrame, key: int) -> DataFrame:
    """The valid events of one hour bucket; key 0 never matches a valid event."""
    return events.where(F.col("hour_key") == F.lit(key).cast("bigint"))
