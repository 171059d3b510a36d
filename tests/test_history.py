"""The history of article counts, checked against states derived by hand and against the table of every batch."""

import datetime
import tempfile

from pyspark.sql import functions as F

from behaviorhour.operators import history as H
from behaviorhour.operators.prepare import valid_events
from behaviorhour.operators.rollups import article_hourly
from behaviorhour.streaming.landing import LandingSinks
from helpers import bag, landing_frame


def delivery(batch, rowkey, uid="u1", publish=None, view=None, aid="a1", hour=1, minute=0, arrived=None):
    at = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(minutes=batch if arrived is None else arrived)
    return (rowkey, uid, publish, view, None, aid, f"2026-03-01 0{hour}:{minute:02d}:00", at, batch)


# Made-up deliveries.
DELIVERIES = [
    delivery(2, "r1", view="1"),
    delivery(2, "r1", view="1"),
    delivery(3, "r1", view="1", minute=5),  # the same counts again: no new run
    delivery(5, "r2", publish="0"),
    delivery(6, "r3", "u2", publish="0"),  # beyond the cap: no new run
    delivery(7, "r1", view=" 1"),  # malformed: never counts
    delivery(8, "r1", view="1", hour=2, arrived=1),  # older than what batch 2 brought
    delivery(9, "r1", None, view="1"),  # no user any more: the view goes
    delivery(11, "r2", publish="0", aid="A1"),
    delivery(11, "r3", None, publish="0"),  # the article-hour is gone
    delivery(14, "r3", "u2", publish="0"),  # and comes back as it was
    delivery(15, "r9", aid=None),
]
RUNS = [
    ("a1", 1, 0, 1, 0, "2026-03-01", 1, 2, 4),
    ("a1", 2, 1, 1, 0, "2026-03-01", 1, 5, 8),
    ("a1", 1, 1, 0, 0, "2026-03-01", 1, 9, 10),
    ("A1", 1, 1, 0, 0, "2026-03-01", 1, 11, None),
    ("a1", 1, 1, 0, 0, "2026-03-01", 1, 14, None),
]


def test_runs_of_counts(spark):
    assert bag(H.article_hour_history(landing_frame(spark, DELIVERIES))) == bag(RUNS)


def test_stream_keeps_the_same_history(spark):
    landing = landing_frame(spark, DELIVERIES)
    sinks = LandingSinks(tempfile.mkdtemp(prefix="history-"), rollups=True)
    sinks.initialize(spark)
    for batch in (2, 3, 5, 6, 7, 8, 9, 11, 14, 15):
        sinks.apply_batch(landing.where(F.col("batch_id") == batch), batch)
    assert bag(sinks.article_history(spark)) == bag(RUNS)


def test_no_deliveries_have_no_history(spark):
    assert H.article_hour_history(landing_frame(spark, [])).collect() == []
