"""Rollup rules on hand-built rows, and laws over the sample tables."""

import pytest
from pyspark.sql import functions as F

from behaviorhour.catalog import Tables
from behaviorhour.operators import prepare as P
from behaviorhour.operators import reports, rollups
from helpers import bag, raw_frame

# Two readers and an author around midnight: codes say which action a row is.
ACTIONS = [
    ("author", "0", None, None, "news", "2026-03-07 23:05:00"),
    ("author", None, None, "2", "news", "2026-03-07 23:59:59"),
    ("ann", "1", "1", "1", "news", "2026-03-07 23:10:00"),
    ("ann", None, "01", None, "old", "2026-03-07 23:10:01"),
    ("ann", "null", "+1", "null", "news", "2026-03-08 00:00:00"),
    ("bob", None, "2", "02", "news", "2026-03-08 00:30:00"),
    ("bob", "-0", "7", None, "bobs", "2026-03-08 00:31:00"),
]

CAP = [
    ("u1", "0", "null", "null", "a1", "2015-01-09 16:00:00"),
    ("u2", "0", None, None, "a1", "2015-01-09 16:59:59"),
    ("u1", "0", "1", "2", "a1", "2015-01-09 16:30:00"),
    ("u1", "0", None, None, "a1", "2015-01-09 17:00:00"),
    ("u3", "1", "0", "1", "a2", "2015-01-09 16:10:00"),
    ("null", None, "1", None, "a1", "2015-01-09 16:20:00"),
    (None, None, "1", None, "a1", "2015-01-09 16:20:00"),
    ("u1", None, "1", None, None, "2015-01-09 16:20:00"),
    ("u1", None, "1", None, "a1", "0001"),
    ("u1", None, "1", None, "a1", "1970-01-01 00:30:00"),
]


def test_codes_are_not_counts(spark):
    events = P.valid_events(raw_frame(spark, ACTIONS))
    assert bag(rollups.user_hourly(events)) == bag([
        ("author", 2, 1, 0, 1, "2026-03-07", 23),
        ("ann", 2, 0, 2, 0, "2026-03-07", 23),
        ("ann", 1, 0, 1, 0, "2026-03-08", 0),
        ("bob", 2, 1, 0, 1, "2026-03-08", 0),
    ])
    assert bag(rollups.article_hourly(events)) == bag([
        ("news", 3, 1, 1, 1, "2026-03-07", 23),
        ("old", 1, 0, 1, 0, "2026-03-07", 23),
        ("news", 2, 0, 1, 1, "2026-03-08", 0),
        ("bobs", 1, 1, 0, 0, "2026-03-08", 0),
    ])


def test_publish_cap_and_validity(spark):
    events = P.valid_events(raw_frame(spark, CAP))
    assert bag(rollups.user_hourly(events)) == bag([
        ("null", 1, 0, 1, 0, "2015-01-09", 16),
        ("u1", 4, 2, 1, 1, "2015-01-09", 16),
        ("u2", 1, 1, 0, 0, "2015-01-09", 16),
        ("u3", 0, 0, 0, 0, "2015-01-09", 16),
        ("u1", 1, 1, 0, 0, "2015-01-09", 17),
    ])
    assert bag(rollups.article_hourly(events)) == bag([
        ("a1", 4, 1, 2, 1, "2015-01-09", 16),
        ("a2", 0, 0, 0, 0, "2015-01-09", 16),
        ("a1", 1, 1, 0, 0, "2015-01-09", 17),
    ])
    reasons = {r["rowkey"]: r["reject_reason"] for r in P.tag_invalid_rows(raw_frame(spark, CAP)).collect()}
    assert [reasons[f"k{i:04d}"] for i in range(6, 10)] == ["missing_uid", "missing_aid", "bad_time", "bad_time"]


def test_grouping_sets_equal_separate_rollups(spark):
    events = P.valid_events(raw_frame(spark, CAP + ACTIONS))
    stacked = rollups.stacked_results(rollups.both_hourly_counts(events))
    users, articles = rollups.split_stacked(stacked)
    assert bag(users) == bag(rollups.user_hourly(events))
    assert bag(articles) == bag(rollups.article_hourly(events))


def test_laws_on_sample_tables(spark, small_dir):
    raw = Tables(spark, small_dir).raw()
    events = P.valid_events(raw)
    rec = reports.rollup_reconciliation(events).collect()
    for r in rec:
        assert r["user_view"] == r["article_view"] and r["user_comment"] == r["article_comment"]
        assert r["article_publish"] <= r["user_publish"]
        if r["capped_article_hours"] == 0:
            assert r["article_publish"] == r["user_publish"]
    summary = reports.reject_summary(raw).agg(F.sum("row_count")).first()[0]
    assert summary == raw.count()
    art = rollups.article_hourly(events)
    assert art.where(~F.col("behavior_publish").isin(0, 1)).count() == 0


def test_top_k_keeps_ties(spark):
    rows = [("a", 5, "2026-03-01", 0), ("b", 5, "2026-03-01", 0), ("c", 4, "2026-03-01", 0),
            ("d", 4, "2026-03-01", 0), ("e", 1, "2026-03-01", 0)]
    df = spark.createDataFrame(rows, "aid string, behavior_total int, day_time string, hour_time int")
    got = {(r["aid"], r["rank"]) for r in reports.top_articles_per_hour(df).collect()}
    assert got == {("a", 1), ("b", 1), ("c", 3), ("d", 3)}


def test_approx_distinct_is_close(spark, small_dir):
    events = P.valid_events(Tables(spark, small_dir).raw())
    approx = reports.approx_distinct_users_per_article_hour(events)
    exact = events.groupBy("aid", "hour_key").agg(F.count_distinct("uid").alias("n"))
    labels = P.hour_labels("hour_key")
    exact = exact.select("aid", labels["day_time"].alias("day_time"), labels["hour_time"].alias("hour_time"), "n")
    joined = approx.join(exact, ["aid", "day_time", "hour_time"], "full_outer").collect()
    assert all(r["approx_users"] is not None and r["n"] is not None for r in joined)
    within5 = sum(abs(r["approx_users"] - r["n"]) <= 0.05 * r["n"] for r in joined)
    assert within5 >= 0.95 * len(joined)
    assert all(abs(r["approx_users"] - r["n"]) <= 0.15 * r["n"] and r["approx_users"] >= 1 for r in joined)


def test_few_distinct_users_are_counted_exactly(spark):
    rows = [(f"u{n}-{i}" if i else "", None, "1", None, f"a{n}-{g}", "2026-03-01 00:00:00")
            for n in range(1, 7) for g in range(400) for i in range(n)]
    found = reports.approx_distinct_users_per_article_hour(P.valid_events(raw_frame(spark, rows)))
    assert all(row["approx_users"] == int(row["aid"][1]) for row in found.collect())


def test_counts_beyond_int_raise_without_ansi_mode(spark):
    counts = spark.createDataFrame([("user", "u", 0, 2**31 - 1, 1, 0)],
                                   "entity string, entity_id string, hour_key long, publish long, view long, comment long")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="INT range"):
            rollups.stacked_results(counts).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
