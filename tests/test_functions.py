"""Code decoding, lenient time parsing, hour buckets and labels."""

import pytest
from pyspark.sql import functions as F

from behaviorhour.functions.codes import code_flag, code_malformed
from behaviorhour.functions.times import event_seconds, hour_key, hour_labels

TIME_CASES = [
    (" 2015-01-09  17:03:41", 1420822800),
    ("2015-1-9 7:3:4", 1420786800),
    ("2015-01-09 17:03:41.987", 1420822800),
    ("2015-02-30 10:00:00", 1425290400),
    ("2015-01-09 24:00:00", 1420848000),
    ("1969-12-31 22:30:00", -3600),
    ("1970-01-01 00:30:00", 0),
    ("2015-01-09T17:03:41", 0),
    ("2015-01-09", 0),
    ("0001", 0),
    (None, 0),
    ("2015-01-09\t17:03:41", 0),
    ("2015-01-09 \t17:03:41", 1420822800),
    ("2015-01-09 17:03:411", 0),
    ("2015-01-09 17:03:41\n", 1420822800),
]


def test_hour_keys(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r["k"] for r in df.select(hour_key("t").alias("k")).collect()]
    assert got == [k for _, k in TIME_CASES]


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2015-01-09 17:03:41",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        row = df.select(event_seconds("t").alias("s"), *[v.alias(k) for k, v in hour_labels(hour_key("t")).items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["s"] == 1420823021
    assert (row["hour_start"], row["day_time"], row["hour_time"]) == ("2015-01-09 17:00:00", "2015-01-09", 17)


@pytest.mark.parametrize("zone,key,hour", [("Asia/Shanghai", 1420794000, 17), ("Asia/Kolkata", 1420801200, 16)])
def test_zone_buckets_align_to_epoch_hours(spark, zone, key, hour):
    df = spark.createDataFrame([(" 2015-01-09  17:03:41",)], "t string")
    labels = hour_labels(hour_key("t", zone), zone)
    row = df.select(hour_key("t", zone).alias("k"), labels["hour_time"].alias("h"), labels["hour_start"].alias("s")).first()
    assert row["k"] == key and row["h"] == hour
    if zone == "Asia/Kolkata":
        assert row["s"] == "2015-01-09 16:30:00"


def test_key_zero_has_null_labels(spark):
    row = spark.range(1).select(*[v.alias(k) for k, v in hour_labels(F.lit(0).cast("bigint")).items()]).first()
    assert tuple(row) == (None, None, None)


CODE_CASES = [
    # text, publish flag, view flag, comment flag, malformed
    ("0", 1, 0, 0, False),
    ("-0", 1, 0, 0, False),
    ("1", 0, 1, 0, False),
    ("+1", 0, 1, 0, False),
    ("01", 0, 1, 0, False),
    ("2", 0, 0, 1, False),
    ("02", 0, 0, 1, False),
    (None, 0, 0, 0, False),
    ("null", 0, 0, 0, False),
    ("7", 0, 0, 0, False),
    ("", 0, 0, 0, True),
    (" 1", 0, 0, 0, True),
    ("1.0", 0, 0, 0, True),
    ("NULL", 0, 0, 0, True),
    ("Null", 0, 0, 0, True),
    ("2147483648", 0, 0, 0, True),
    ("１", 0, 0, 0, True),
    ("1\n", 0, 0, 0, True),
]


def test_codes(spark):
    df = spark.createDataFrame([(c[0],) for c in CODE_CASES], "c string")
    got = df.select(
        code_flag("c", 0).alias("p"), code_flag("c", 1).alias("v"), code_flag("c", 2).alias("m"),
        code_malformed("c").alias("bad"),
    ).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in CODE_CASES]
