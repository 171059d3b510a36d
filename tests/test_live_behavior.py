"""Visits and reactions kept from the stream, against rows worked out by hand and the whole table at once."""

import datetime
import glob
import random
import tempfile

import pytest
from helpers import landing_frame
from pyspark.sql import functions as F
from behaviorhour.operators.behavior import user_sessions
from behaviorhour.streaming.behavior import ReactionSinks, SessionSinks
from behaviorhour.streaming.landing import LandingSinks

T0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
PUBLISH, VIEW, COMMENT = ("0", None, None), (None, "1", None), (None, None, "2")


def landed(rowkey, uid, codes, aid, happened, arrived):
    """A made-up delivery; both times are minutes after midnight."""
    text = (T0 + datetime.timedelta(minutes=happened)).strftime("%Y-%m-%d %H:%M:%S")
    return (rowkey, uid, *codes, aid, text, T0 + datetime.timedelta(minutes=arrived), 0)


def streamed(spark, sinks, *batches):
    """Results after the given batches of deliveries."""
    sinks.folder = tempfile.mkdtemp(prefix="results-")
    sinks.initialize(spark)
    for number, rows in enumerate(batches):
        sinks.apply_batch(landing_frame(spark, rows), number)
    return sinks


def live(sinks, spark):
    minute = (F.unix_seconds("session_start") - int(T0.timestamp())) / 60, (F.unix_seconds("session_end") - int(T0.timestamp())) / 60
    return {(r[0], int(r[1]), int(r[2]), r[3], r[4]) for r in sinks.sessions(spark).select("uid", *minute, "valid_rows", "state").collect()}


def test_visits_open_and_finish_and_late_rows_stay_out(spark):
    first = [landed("1", "u", VIEW, "a", 0, 1), landed("2", "u", VIEW, "a", 30, 31), landed("3", "v", VIEW, "a", 31, 32)]
    in_time = [landed("4", "u", COMMENT, "b", 60, 179), landed("5", "u", VIEW, "b", 60, 179)]
    too_late = [landed("6", "u", VIEW, "a", 61, 181), landed("1", "w", VIEW, "a", 2, 181)]
    sinks = streamed(spark, SessionSinks("", late_by=7200), first)
    assert live(sinks, spark) == {("u", 0, 30, 2, "open"), ("v", 31, 31, 1, "open")}
    sinks = streamed(spark, SessionSinks("", late_by=7200), first, in_time, too_late)
    # Deliveries that come too late do not move the clock either: it stands at minute 179.
    assert live(sinks, spark) == {("u", 0, 60, 4, "open"), ("v", 31, 31, 1, "open")}
    later = [landed("7", "x", VIEW, "a", 181, 181)]
    sinks = streamed(spark, SessionSinks("", late_by=7200), first, in_time, too_late, later)
    assert live(sinks, spark) == {("u", 0, 60, 4, "open"), ("v", 31, 31, 1, "finished"), ("x", 181, 181, 1, "open")}


def made_up(seed, many=120):
    draw = random.Random(seed)
    codes = [PUBLISH, VIEW, COMMENT, ("0", None, "2"), (None, " 1", None)]
    rows = []
    for _ in range(many):
        happened = draw.choice([draw.randrange(200), 1380 + draw.randrange(200)])
        rows.append(landed(f"{draw.randrange(many)}", draw.choice(["u", "v", "w", None]), draw.choice(codes), draw.choice("ab"), happened, happened + draw.choice([1, 60, 119, 120, 900])))
    return sorted(rows, key=lambda row: row[7])


def slow_reactions(rows):
    """Reactions by looking at every pair of current rows."""
    current = {}
    for row in rows:
        if " 1" not in row[2:5]:
            rank = (row[7], row[6], row[1] or "", row[5], *[c or "" for c in row[2:5]])
            if row[0] not in current or current[row[0]][0] < rank:
                current[row[0]] = rank, row
    valid = [row for _, row in current.values() if row[1]]
    found = {}
    for p in valid:
        for c in valid:
            wait = datetime.datetime.fromisoformat(c[6]) - datetime.datetime.fromisoformat(p[6])
            if p[2] == "0" and c[4] == "2" and p[5] == c[5] and p[1] != c[1] and datetime.timedelta(0) <= wait <= datetime.timedelta(hours=1):
                first, n = found.get(p[0], (c[6], 0))
                found[p[0]] = min(first, c[6]), n + 1
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_reactions_whichever_side_arrives_first(spark, seed):
    rows = made_up(seed)
    for batches in ([rows], [rows[60:], rows[:60]], [rows[:20], rows[20:70], rows[70:]]):
        found = streamed(spark, ReactionSinks(""), *batches).first_reactions(spark)
        text = F.date_format("first_comment_time", "yyyy-MM-dd HH:mm:ss")
        assert {r[0]: (r[1], r[2]) for r in found.select("rowkey", text, "comments").collect()} == slow_reactions(rows)


def test_a_superseded_comment_takes_its_reaction_back(spark):
    rows = [landed("p", "u", PUBLISH, "a", 0, 1)], [landed("c", "v", COMMENT, "a", 60, 61)], [landed("c", "u", COMMENT, "a", 60, 62)]
    assert [r.comments for r in streamed(spark, ReactionSinks(""), *rows[:2]).first_reactions(spark).collect()] == [1]
    assert streamed(spark, ReactionSinks(""), *rows).first_reactions(spark).count() == 0


def test_a_batch_reads_only_its_own_key_ranges_and_leaves_nothing_else(spark):
    def one(key, arrived):
        return landed(key, "u", VIEW, "a", 5, arrived)

    def folders():
        return set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/*"))

    before = folders()
    sinks = streamed(spark, LandingSinks("", rollups=True, quarantine=True), [one("17721-1", 6), one("17722-1", 6), one("17723-1", 6)])
    others = [f for key in ("k17721", "k17723") for f in glob.glob(f"{sinks.folder}/deliveries/*/key_range={key}/*.parquet")]
    for path in others:
        with open(path, "w") as file:
            file.write("deliberately broken for the test: reading this fails")
    sinks.apply_batch(landing_frame(spark, [one("17722-1", 7)]), 1)
    assert len(others) == 2
    assert [r.behavior_view for r in sinks.user_hourly(spark).collect()] == [3]
    assert folders() == before
