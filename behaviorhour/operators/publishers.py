"""Ranking publishers by the comments that they draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.workspace import staged

#: Share of a score that is passed on by comments.
PASSED_ON = 0.85
#: Steps that one job takes before it is checked whether scores still change.
STEPS = 5


def publisher_rank(events: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Scores of all publishers; a comment is a vote that weighs more the higher its author's own score.

    A vote is a comment on a published article by someone who did not publish
    it. Members are all who publish or vote. A member passes its score on in equal parts
    by its votes, each shared by the article's publishers, or equally to all
    members if it has none. The new score is what is received, times ``PASSED_ON``, plus the rest
    of one. Steps end when no score changes by more than ``tolerance`` of itself.

    What members without votes pass on is the same for all and only scales
    the scores, which average 1. So it is left out of the steps and the
    scores are scaled once at the end. Votes go by way of the article, so voters
    and publishers are never paired, and only publishers, whose scores differ,
    take part in the steps. Steps move numbers that stand for users and articles,
    not their ids, and only articles that publishers vote for.
    """
    own = staged(
        events.groupBy("uid", "aid").agg(F.max("is_publish").alias("published"), F.sum("is_comment").alias("votes"))
        .where("published = 1 OR votes > 0"),
        "publishes-and-votes",
    )
    published = own.where("published = 1").select("uid", "aid")
    number = F.monotonically_increasing_id()
    articles = staged(published.groupBy("aid").agg(F.count(F.lit(1)).alias("publishers")).withColumn("article", number), "published-articles")
    publishers = staged(published.select("uid").distinct().withColumn("member", number), "publishers")
    owned = staged(published.join(articles, "aid").join(publishers, "uid").select("member", "article"), "owned-articles")
    votes = own.where("published = 0").join(articles, "aid").select("uid", "article", "publishers", "votes")
    # Voters who publish nothing have no member number.
    given = staged(votes.groupBy("uid").agg(F.sum("votes").alias("given")).join(publishers, "uid", "left"), "voters")
    others = given.where("member IS NULL").count()
    # What an article's publishers each receive of a voter's score.
    part = F.col("votes") / F.col("given") / F.col("publishers")
    parts = staged(votes.join(given, "uid").select("member", "article", part.alias("part")), "votes")

    # The score of members who publish nothing stays at the start value, so their votes count the same in each step.
    fixed = parts.where("member IS NULL").groupBy("article").agg(F.sum("part").alias("received"))
    start = owned.join(fixed, "article", "left").groupBy("member").agg(F.coalesce(F.sum("received"), F.lit(0.0)).alias("fixed"))
    base = staged(start.select("member", (F.col("fixed") * PASSED_ON + 1).alias("base")), "base-scores")
    inner = staged(parts.where("member IS NOT NULL"), "votes-of-publishers")
    drawn = staged(owned.join(inner.select("article").distinct(), "article", "left_semi").select("member", "article"), "articles-with-votes")
    scores = base.select("member", F.lit(1.0).alias("score"))
    while True:
        step = scores
        for _ in range(STEPS):
            before = step
            flow = inner.join(before, "member").groupBy("article").agg(F.sum(F.col("part") * F.col("score")).alias("flow"))
            received = drawn.join(flow, "article").groupBy("member").agg(F.sum("flow").alias("received"))
            score = F.col("base") + PASSED_ON * F.coalesce("received", F.lit(0.0))
            step = base.join(received, "member", "left").select("member", score.alias("score"))
        scores = staged(step.join(before.withColumnRenamed("score", "before"), "member"), "scores")
        figures = scores.agg(
            F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.max(F.abs(F.col("score") - F.col("before")) / F.col("before")).alias("change")
        ).first()
        scores = scores.select("member", "score")
        if not figures["n"] or figures["change"] <= tolerance:
            break
    scale = (figures["n"] + others) / (figures["total"] + others) if figures["n"] else 1.0
    return publishers.join(scores, "member").select("uid", (F.col("score") * scale).alias("score"))
