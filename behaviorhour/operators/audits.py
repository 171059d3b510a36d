"""Data-quality audits of the landing area, the cell export and the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from behaviorhour.functions.codes import any_code_malformed, code_malformed
from behaviorhour.functions.times import UTC, hour_key, hour_labels
from behaviorhour.operators.prepare import with_computed
from behaviorhour.schema import CODE_COLUMNS, LANDING_COLUMNS
from behaviorhour.sources.cells import READER_CELLS, cell_is, decode_value, is_reader_cell
from behaviorhour.workspace import staged

# Hourly-table laws, by the rule name reported for a violating row.
RULES = ["total", "negative", "hour", "day", "publish_cap", "duplicate"]
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def find_malformed_codes(landing: DataFrame) -> DataFrame:
    """One row per distinct (delivery, code cell) whose code text is malformed.

    The three code cells are unpivoted into (cell_name, cell_value) rows, so
    a delivery with two bad cells gives two rows; byte-identical
    redeliveries collapse in the final aggregation.
    """
    cells = landing.unpivot(
        ["rowkey", "arrived_at", "batch_id"], CODE_COLUMNS, "cell_name", "cell_value"
    )
    bad = cells.where(code_malformed("cell_value"))
    return bad.groupBy("rowkey", "arrived_at", "cell_name", "cell_value").agg(
        F.min("batch_id").alias("batch_id")
    ).select("rowkey", "arrived_at", "batch_id", "cell_name", "cell_value")


def cell_version_audit(cells: DataFrame) -> DataFrame:
    """Reader cells that carry two or more distinct versions.

    ``current_value`` is the newest version decoded as the row reader decodes
    it; ``stale_malformed`` tells whether an older version of a Behavior code
    cell held a malformed code. Cells of one (rowkey, family, qualifier) are
    few, so the window and the aggregation share one shuffle on that key.
    """
    reader = cells.where(is_reader_cell())
    cell = Window.partitionBy("rowkey", "family", "qualifier")
    code_cell = F.lit(False)
    for _, family, qualifier in READER_CELLS:
        if family == "Behavior":
            code_cell = code_cell | cell_is(family, qualifier)
    marked = reader.withColumn("newest", F.max("version").over(cell)).withColumn(
        "stale_bad",
        code_cell
        & (F.col("version") < F.col("newest"))
        & code_malformed(decode_value(F.col("value"))),
    )
    audit = marked.groupBy("rowkey", "family", "qualifier").agg(
        F.count_distinct("version").alias("versions"),
        F.max_by("value", "version").alias("current"),
        F.max(F.col("stale_bad").cast("int")).alias("stale_bad"),
    )
    return audit.where(F.col("versions") >= 2).select(
        "rowkey",
        "family",
        "qualifier",
        "versions",
        decode_value(F.col("current")).alias("current_value"),
        (F.col("stale_bad") == 1).alias("stale_malformed"),
    )


def late_row_report(landing: DataFrame, late_after_seconds: int = 7200, zone: str = UTC) -> DataFrame:
    """Per event hour: usable deliveries and those arriving over an hour after it ended.

    Byte-identical redeliveries count once. Deliveries with a malformed code,
    a missing id or no valid hour are left out.
    """
    distinct = landing.select(*LANDING_COLUMNS).distinct()
    usable_ids = distinct.where(
        ~any_code_malformed() & F.col("uid").isNotNull() & F.col("aid").isNotNull()
    )
    keyed = with_computed(usable_ids, ["arrived_at"], {"hour_key": hour_key("behavior_time", zone)})
    usable = keyed.where(F.col("hour_key") != 0)
    deadline = F.timestamp_seconds(F.col("hour_key") + F.lit(late_after_seconds))
    per_hour = usable.groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("arrived_at") >= deadline).alias("late_deliveries"),
    )
    labels = hour_labels("hour_key", zone)
    return per_hour.select(
        "hour_key",
        labels["day_time"].alias("day_time"),
        labels["hour_time"].alias("hour_time"),
        "deliveries",
        "late_deliveries",
    )


def _violations(table: DataFrame, id_column: str, entity: str) -> DataFrame:
    counts = ["behavior_total", "behavior_publish", "behavior_view", "behavior_comment"]
    p, v, c, t = (F.col(x) for x in ["behavior_publish", "behavior_view", "behavior_comment", "behavior_total"])
    key = Window.partitionBy(id_column, "day_time", "hour_time")
    day = F.col("day_time")
    real_day = day.rlike(DAY_TEXT) & F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).isNotNull()
    checks = {
        "total": t.cast("bigint") != p.cast("bigint") + v + c,
        "negative": F.greatest(*[F.col(x).isNull() | (F.col(x) < 0) for x in counts]),
        "hour": F.col("hour_time").isNull() | ~F.col("hour_time").between(0, 23),
        "day": day.isNull() | ~real_day,
        "publish_cap": (p.isNotNull() & ~p.isin(0, 1)) if entity == "article" else F.lit(False),
        "duplicate": F.col("_copies") > 1,
    }
    rules = F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in RULES])
    flagged = table.withColumn("_copies", F.count(F.lit(1)).over(key)).select(
        F.lit(entity).alias("entity"),
        F.col(id_column).alias("entity_id"),
        "day_time",
        "hour_time",
        F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"),
    )
    return flagged


def check_result_tables(users: DataFrame, articles: DataFrame) -> DataFrame:
    """Every (row, rule) of the hourly result tables that breaks one of their laws."""
    return _violations(users, "uid", "user").unionByName(_violations(articles, "aid", "article"))


def refresh_diff_preview(prior: DataFrame, new: DataFrame) -> DataFrame:
    """User-hours whose counts a refresh would change, add or remove.

    Only hours present in ``new`` are compared. The join is on the full
    (uid, day_time, hour_time) key, which is unique on each side, so even a
    hot user spreads over its hours. ``new`` is computed once and kept in the
    checkpoint folder, as both the hours and the rows come from it.
    """
    new = staged(new, "new-rollup")
    hours = new.select("day_time", "hour_time").distinct()
    before = prior.join(hours, ["day_time", "hour_time"], "left_semi")
    key = ["uid", "day_time", "hour_time"]
    pairs = [("total", "behavior_total"), ("publish", "behavior_publish"),
             ("view", "behavior_view"), ("comment", "behavior_comment")]
    b = before.select(*key, *[F.col(c).alias(f"prior_{n}") for n, c in pairs], F.lit(True).alias("_b"))
    a = new.select(*key, *[F.col(c).alias(f"new_{n}") for n, c in pairs], F.lit(True).alias("_a"))
    joined = b.join(a, key, "full_outer")
    differs = F.col("_b").isNull() | F.col("_a").isNull()
    for n, _ in pairs:
        differs = differs | ~F.col(f"prior_{n}").eqNullSafe(F.col(f"new_{n}"))
    cols = key + [x for n, _ in pairs for x in (f"prior_{n}", f"new_{n}")]
    return joined.where(differs).select(*cols)


def late_publish_changes(closed: DataFrame, full: DataFrame) -> DataFrame:
    """Each article-hour's closed counts beside its capped publish with late deliveries.

    ``cap_changed`` marks where the two publishes differ, a missing row
    counting as none.
    """
    key = ["aid", "day_time", "hour_time"]
    final = full.select(*key, F.col("behavior_publish").alias("final_publish"))
    before, after = (F.coalesce(c, F.lit(0)) for c in ("behavior_publish", "final_publish"))
    joined = closed.join(final, key, "full_outer").withColumn("cap_changed", before != after)
    return joined.select(*closed.columns, "final_publish", "cap_changed")
