"""Cell exports, times, late rows and quantiles on hand-built rows."""

import datetime

from helpers import bag, landing_frame, raw_frame

from behaviorhour.operators import audits, reports
from behaviorhour.operators import prepare as P
from behaviorhour.schema import CELL_SCHEMA, result_schema
from behaviorhour.sources import cells_to_rows

# Made-up cells: an older malformed code, a repeated cell, stray bytes and families that no reader uses.
CELLS = [
    ("k1", "Uid", "", 5, b"u1"), ("k1", "Uid", "", 5, b"u1"), ("k1", "Behavior", "view", 7, b"1"),
    ("k1", "Behavior", "view", 6, b" 1"), ("k1", "behavior", "view", 9, b"2"), ("k1", "Aid", "", 1, b"old"),
    ("k1", "Aid", "", 2, b""), ("k2", "Meta", "src", 1, b"x"), ("k3", "Uid", "", 1, b"a\xffb"),
]


def test_cells_become_rows_and_versions_are_audited(spark):
    cells = spark.createDataFrame([(*c[:4], bytearray(c[4])) for c in CELLS], CELL_SCHEMA)
    assert bag(cells_to_rows(cells)) == bag([
        ("k1", "u1", None, "1", None, "", None),
        ("k2", None, None, None, None, None, None),
        ("k3", "a�b", None, None, None, None, None),
    ])
    assert bag(audits.cell_version_audit(cells)) == bag([
        ("k1", "Behavior", "view", 2, "1", True), ("k1", "Aid", "", 2, "", False),
    ])


def test_event_times(spark):
    texts = [" 2026-03-05  7:03:04", "2026-02-30 10:00:00", "2026-03-05 24:00:00.5", "2026-03-05T07:00:00", None]
    rows = P.parse_event_time(raw_frame(spark, [("u", None, None, None, "a", t) for t in texts]))
    got = [r[0] for r in rows.orderBy("rowkey").selectExpr("date_format(event_time, 'yyyy-MM-dd HH:mm:ss')").collect()]
    assert got == ["2026-03-05 07:03:04", "2026-03-02 10:00:00", "2026-03-06 00:00:00", None, None]


def test_late_rows(spark):
    def row(key, minute, uid="u"):
        arrived = datetime.datetime(2026, 3, 1, 2, minute, tzinfo=datetime.timezone.utc)
        return (key, uid, None, "1", None, "a", "2026-03-01 00:10:00", arrived, 8)

    rows = [row("r1", 0), row("r1", 0), row("r2", 30), row("r3", 30, None)]
    early = (*rows[0][:7], datetime.datetime(2026, 3, 1, 1, 59, tzinfo=datetime.timezone.utc), 7)
    found = audits.late_row_report(landing_frame(spark, [*rows, early]))
    assert bag(found) == bag([(1772323200, "2026-03-01", 0, 3, 2)])


def test_quantiles_of_an_hour(spark):
    rows = [(f"u{i}", i, 0, i, 0, "2026-03-01", 5) for i in range(1, 101)]
    found = reports.approx_hourly_total_quantiles(spark.createDataFrame(rows, result_schema("uid"))).first()
    assert found["user_rows"] == 100
    assert all(abs(found[name] - place) <= 2 for name, place in (("p50", 50), ("p90", 90), ("p99", 99)))
