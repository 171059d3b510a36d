"""Reading after publishes, audiences, ranks, samples and unusual hours on rows worked out by hand or by brute force."""

import random
from collections import Counter, defaultdict

import pytest
from helpers import bag, raw_frame
from pyspark.sql import functions as F

from behaviorhour.operators import activity, audiences, publishers, reading
from behaviorhour.operators.prepare import valid_events
from behaviorhour.operators.rollups import user_hourly
from behaviorhour.workspace import fresh_dir

PUBLISH, VIEW, COMMENT = ("0", None, None), (None, "1", None), (None, None, "2")


def at(second):
    """A time text so many seconds after 2026-03-01 00:00:00."""
    days, rest = divmod(second, 86400)
    return f"2026-03-{1 + days:02d} {rest // 3600:02d}:{rest % 3600 // 60:02d}:{rest % 60:02d}"


def rows(spark, *actions):
    """Made-up raw rows of (uid, codes, aid, second)."""
    return raw_frame(spark, [(uid, *codes, aid, at(second)) for uid, codes, aid, second in actions])


def test_views_take_the_latest_publish_across_slices(spark):
    # A made-up busy article: publishes hours before the views, in the same slice, in the same second and after them.
    raw = rows(
        spark, ("p", PUBLISH, "a", 5), ("q", PUBLISH, "a", 5), ("u", VIEW, "a", 4), ("u", VIEW, "a", 5), ("u", VIEW, "a", 50),
        ("u", VIEW, "a", 90_000), ("u", ("0", "1", None), "a", 90_100), ("u", VIEW, "a", 90_101), ("u", VIEW, "b", 90_101), ("p", PUBLISH, "b", 90_102),
    ).repartition(7)
    found = {r.rowkey: (r.publish_rowkey, r.seconds_since) for r in reading.views_after_publish(raw).collect()}
    assert found == {
        "k0002": (None, None), "k0003": ("k0001", 0), "k0004": ("k0001", 45), "k0005": ("k0001", 89_995),
        "k0006": ("k0006", 0), "k0007": ("k0006", 1), "k0008": (None, None),
    }


def test_rows_of_a_busy_article_are_dealt_over_tasks(spark):
    raw = rows(spark, *[("u", VIEW, "a", 61 * i) for i in range(200)], ("p", PUBLISH, "a", 0))
    views = reading.views_after_publish(raw)
    assert {r.publish_rowkey for r in views.collect()} == {"k0200"}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = reading.views_after_publish(raw).groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1


def test_funnel_steps_must_be_in_order_and_within_a_day(spark):
    day = 86_400
    raw = rows(
        spark, ("p", PUBLISH, "a", 100), ("p", PUBLISH, "a", 100 + day // 2),
        ("early", VIEW, "a", 99), ("early", COMMENT, "a", 200),
        ("same", (None, "1", "2"), "a", 100),
        # The first view is too early for this comment, the second one belongs to the later publish.
        ("later", VIEW, "a", 200), ("later", VIEW, "a", 100 + day), ("later", COMMENT, "a", 100 + day + day // 2),
        ("last", VIEW, "a", 100 + day + day // 2), ("last", COMMENT, "a", 101 + day + day // 2),
        ("none", VIEW, "a", 101 + day + day // 2), ("other", VIEW, "b", 300), ("p", PUBLISH, "c", 0), ("p", COMMENT, "c", 0),
    )
    assert bag(reading.reading_funnel(raw)) == bag([("a", 3, 2), ("c", 0, 0)])


def test_a_reader_sends_one_row_per_article_not_per_pair(spark):
    read = spark.range(40).selectExpr("'u' AS uid", "CAST(id AS INT) AS number", "id + 10 AS readers", "1Y AS part", "0Y AS rest")
    sent = audiences.partner_lists(read, 0.5).collect()
    # The last article has no larger one; none is paired with one over twice its size.
    assert {r["number_a"]: list(r["number_b"]) for r in sent} == {n: list(range(n + 1, min(39, 2 * n + 10) + 1)) for n in range(39)}


def test_similar_audiences_of_large_articles(spark):
    # Made up: two audiences of 3000 that share exactly a tenth of all their readers, or one reader less.
    for shared, expected in ((600, 1), (599, 0)):
        ids = spark.range(3300).selectExpr("id", "CAST(id AS STRING) AS uid")
        a, b = ids.where("id < 3000"), ids.where(f"id < {shared}").unionByName(ids.selectExpr("id", "concat('x', id) AS uid").where(f"id >= {shared} AND id < 3600"))
        events = a.selectExpr("'A' AS aid", "uid", "1 AS is_view").unionByName(b.selectExpr("'B' AS aid", "uid", "1 AS is_view"))
        assert audiences.similar_audiences(events, 600 / 5700).count() == expected


def test_similar_audiences_match_all_pairs(spark):
    draw = random.Random(4)
    # Made-up audiences of very different sizes; one user reads everything, some read much.
    read = {(f"a{a}", "crawler") for a in range(60)}
    read |= {(f"a{a}", f"u{int(draw.paretovariate(0.6)) % 400}") for a in range(60) for _ in range(draw.choice([0, 1, 3, 9, 40, 300]))}
    audience = defaultdict(set)
    for aid, uid in read:
        audience[aid].add(uid)
    for least in (0.1, 0.5):
        expected = Counter()
        for a in audience:
            for b in audience:
                both, either = len(audience[a] & audience[b]), len(audience[a] | audience[b])
                if a < b and both / either >= least:
                    expected[a, b, both, either, both / either] = 1
        events = spark.createDataFrame([(aid, uid, 1) for aid, uid in read] * 2, "aid string, uid string, is_view int")
        assert bag(audiences.similar_audiences(events, least)) == expected


def test_stored_audiences_answer_any_range(spark):
    draw = random.Random(6)
    views = [(f"a{a}", draw.choice(["", "null", *(f"u{i}" for i in range(3000))]), h * 3600, 1) for a in range(4) for h in range(5) for _ in range(900 * (a + 1))]
    events = spark.createDataFrame(views, "aid string, uid string, hour_key long, is_view int")
    path = fresh_dir(spark, "audiences")
    audiences.store_audiences(events, path)
    for start, stop, top in ((0, 18_000, 4), (3600, 10_800, 2)):
        audience = defaultdict(set)
        for aid, uid, hour, _ in views:
            if start <= hour < stop:
                audience[aid].add(uid)
        first = sorted(audience)[-top:]
        found = {(r.aid_a, r.aid_b): r.approx_shared for r in audiences.audience_overlap(spark, path, start, stop, top).collect()}
        assert set(found) == {(a, b) for a in first for b in first if a < b}
        for (a, b), shared in found.items():
            assert abs(shared - len(audience[a] & audience[b])) <= 0.015 * len(audience[a] | audience[b])


def slow_ranks(actions):
    """Publisher scores by the rule as it is stated, step by step."""
    published, votes = defaultdict(set), []
    for uid, codes, aid in actions:
        if codes == PUBLISH:
            published[aid].add(uid)
    for uid, codes, aid in actions:
        if codes == COMMENT and published[aid] and uid not in published[aid]:
            votes.append((uid, aid))
    writers = {uid for uids in published.values() for uid in uids}
    members = writers | {uid for uid, _ in votes}
    given = Counter(uid for uid, _ in votes)
    scores = dict.fromkeys(members, 1.0)
    for _ in range(300):
        idle = sum(scores[m] for m in members if not given[m]) / len(members)
        new = dict.fromkeys(members, 0.15 + 0.85 * idle)
        for uid, aid in votes:
            for writer in published[aid]:
                new[writer] += 0.85 * scores[uid] / given[uid] / len(published[aid])
        scores = new
    assert sum(scores.values()) == pytest.approx(len(members))
    return {uid: scores[uid] for uid in writers}


def test_publisher_rank_matches_the_stated_steps(spark):
    draw = random.Random(8)
    # Made-up actions: shared articles, repeated votes, votes on own articles, and publishers and voters without votes.
    actions = [(f"u{draw.randrange(9)}", PUBLISH, f"a{i % 7}") for i in range(14)]
    actions += [(f"u{draw.randrange(25)}", COMMENT, f"a{draw.randrange(9)}") for _ in range(60)] + [("quiet", PUBLISH, "a99")]
    raw = raw_frame(spark, [(uid, *codes, aid, at(i)) for i, (uid, codes, aid) in enumerate(actions)])
    found = {r.uid: r.score for r in publishers.publisher_rank(valid_events(raw)).collect()}
    assert found == pytest.approx(slow_ranks(actions), rel=1e-4)
    assert publishers.publisher_rank(valid_events(raw.limit(0))).count() == 0
    assert {r.score for r in publishers.publisher_rank(valid_events(raw.where("uid = 'quiet'"))).collect()} == {1.0}


def test_publisher_rank_steps_move_numbers_of_articles_with_votes(spark, monkeypatch):
    kept, stage = {}, publishers.staged
    monkeypatch.setattr(publishers, "staged", lambda df, label: kept.setdefault(label, stage(df, label)))
    raw = rows(spark, ("u1", PUBLISH, "a1", 0), ("u2", PUBLISH, "a2", 1), ("u2", COMMENT, "a1", 2), ("u3", COMMENT, "a2", 3))
    publishers.publisher_rank(valid_events(raw), tolerance=1.0)
    assert kept["votes-of-publishers"].dtypes == [("member", "bigint"), ("article", "bigint"), ("part", "double")]
    # Only u2 publishes and votes, so a2 passes nothing on between publishers.
    assert kept["articles-with-votes"].count() == 1


def test_sample_is_the_same_for_any_split_and_right_on_average(spark):
    draw = random.Random(9)
    hours = [(f"u{i}", n, 0, n, 0, "2026-03-01", h) for h in range(20) for i in range(100) for n in [int(draw.paretovariate(1.2))]]
    hours += [("only", 3, 0, 3, 0, "2026-03-02", 0), ("idle", 0, 0, 0, 0, "2026-03-02", 0)]
    kinds = "uid string, behavior_total int, behavior_publish int, behavior_view int, behavior_comment int, day_time string, hour_time int"
    first = activity.weighted_action_sample(spark.createDataFrame(hours, kinds)).collect()
    assert bag(first) == bag(activity.weighted_action_sample(spark.createDataFrame(hours[::-1], kinds).repartition(9)))
    assert set(Counter((r.day_time, r.hour_time) for r in first).values()) == {30, 1}
    assert [tuple(r) for r in first if r.uid in ("only", "idle")] == [("2026-03-02", 0, "only", 3, 3.0)]
    assert sum(r.estimate for r in first) == pytest.approx(sum(row[1] for row in hours), rel=0.05)
    even = sum(r.estimate for r in first if int(r.uid[1:].replace("nly", "1")) % 2 == 0)
    assert even == pytest.approx(sum(row[1] for row in hours if row[0][1:].isdigit() and int(row[0][1:]) % 2 == 0), rel=0.25)


def test_an_hour_without_rows_can_be_unusual(spark):
    # Ten views at noon on each of six days but the fourth, on which only another article has a row.
    busy = [("u", VIEW, "a", day * 86_400 + 43_200 + i) for day in range(6) if day != 3 for i in range(10)]
    raw = rows(spark, *busy, ("u", VIEW, "b", 3 * 86_400), ("u", VIEW, "b", 5 * 86_400 + 50_000))
    assert bag(activity.unusual_article_hours(valid_events(raw))) == bag([("a", "2026-03-04", 12, 0, 10.0, 0.0)])
    assert activity.unusual_article_hours(valid_events(raw.limit(0))).count() == 0
