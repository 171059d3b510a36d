"""Row helpers for tests: raw rows built in the test, and order-free comparison."""

from collections import Counter

from behaviorhour.schema import LANDING_SCHEMA, RAW_SCHEMA


def raw_frame(spark, rows):
    """Raw rows from (uid, publish, view, comment, aid, time) tuples, with made-up row keys."""
    keyed = [(f"k{i:04d}",) + tuple(r) for i, r in enumerate(rows)]
    return spark.createDataFrame(keyed, RAW_SCHEMA)


def landing_frame(spark, rows):
    """Landing deliveries from full nine-column tuples."""
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def bag(df_or_rows):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Counter(tuple(r) for r in rows)
