"""Jobs that replace tables and folders: guards, stale content, resuming and scans."""

import pytest
from helpers import bag, raw_frame
from pyspark.sql import functions as F
from behaviorhour.operators.prepare import valid_events
from behaviorhour.plans import erasure, refresh

# Made-up actions in three hours.
ROWS = [
    ("u1", "0", None, None, "a1", "2026-03-01 01:10:00"),
    ("u2", None, "1", None, "a1", "2026-03-01 01:20:00"),
    ("u2", None, None, "2", "a2", "2026-03-01 02:20:00"),
    ("u1", None, "1", None, "a1", "2026-03-01 04:20:00"),
    (None, None, "1", None, "a1", "2026-03-01 05:20:00"),
]
RESULT = bag([
    ("user", "u1", 1, 1, 0, 0, "2026-03-01", 1), ("user", "u2", 1, 0, 1, 0, "2026-03-01", 1),
    ("user", "u2", 1, 0, 0, 1, "2026-03-01", 2), ("user", "u1", 1, 0, 1, 0, "2026-03-01", 4),
    ("article", "a1", 2, 1, 1, 0, "2026-03-01", 1), ("article", "a2", 1, 0, 0, 1, "2026-03-01", 2),
    ("article", "a1", 1, 0, 1, 0, "2026-03-01", 4),
])
STALE = [("stale", 1, 0, 1, 0, "2026-02-01", 1)]


NO_VALID_ROWS = [[], [(None, None, "1", None, "a1", "2026-03-01 01:10:00"), ("u1", "0", None, None, "a1", "no time")]]


def test_refresh_reports_what_it_scanned(spark):
    found = refresh.stage_rollups(raw_frame(spark, ROWS))
    assert (found.scanned_rows, found.valid_rows, found.hour_keys()) == (5, 4, 4)
    found = refresh.stage_rollups(raw_frame(spark, NO_VALID_ROWS[1]))
    assert (found.scanned_rows, found.valid_rows, found.hour_keys()) == (2, 0, 1)
    found = refresh.stage_rollups(raw_frame(spark, []))
    assert (found.scanned_rows, found.valid_rows, found.hour_keys()) == (0, 0, 0)


def test_counts_without_a_user_need_no_join_with_the_log(spark):
    raw = raw_frame(spark, [*ROWS, ("u3", "0", None, None, "a1", "2026-03-01 01:30:00")])
    found = erasure.article_hours_without(valid_events(raw), F.col("uid") == "u1")
    # Counts of the other users, then the rows of the erased user and of all others.
    assert bag(found) == bag([("a1", 2, 1, 1, 0, "2026-03-01", 1, 1, 2), ("a1", 0, 0, 0, 0, "2026-03-01", 4, 1, 0)])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
