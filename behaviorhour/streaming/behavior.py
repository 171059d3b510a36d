"""Visits and first reactions, kept up to date while deliveries land.

Both follow from the current rows: each micro-batch adds what it changes, and
takes back what its deliveries supersede. So they come out the same however
the stream is cut into batches, and a stopped batch can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behaviorhour.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from behaviorhour.operators.behavior import IDLE_SECONDS, sessions_of
from behaviorhour.operators.prepare import timed_events
from behaviorhour.streaming.landing import PARTS, LandingSinks, counted_part

ACTIONS = ["publish", "view", "comment"]
IS_DONE = {"publishes": "is_publish", "comments": "is_comment"}


@dataclass
class SessionSinks(LandingSinks):
    """Keeps what each user did in each second, from which visits are joined.

    ``late_by`` must be set: a visit is finished once no delivery that is still
    in time could extend it.
    """

    parts = PARTS | {"activity": counted_part(["uid", "aid"], ["second"], ["rows", *ACTIONS])}

    def _activity(self, rows: DataFrame) -> DataFrame:
        flags = [F.sum(f"is_{action}").alias(action) for action in ACTIONS]
        return timed_events(rows, self.zone).groupBy("uid", "aid", "second").agg(F.count(F.lit(1)).alias("rows"), *flags)

    def follow(self, before: DataFrame, after: DataFrame, number: int) -> None:
        super().follow(before, after, number)
        self._write(self._moved(self._activity(before), self._activity(after), "activity"), "activity", number)

    def sessions(self, spark: SparkSession, idle: int = IDLE_SECONDS) -> DataFrame:
        """Every visit up to now, with its ``state``: ``open`` or ``finished``."""
        seconds = self._summed(spark, "activity").where("rows > 0").withColumn("time", F.timestamp_seconds("second"))
        slots = seconds.groupBy("uid", F.floor(F.col("second") / idle).alias("slot"), "aid").agg(
            F.min("time").alias("first"), F.max("time").alias("last"), *[F.sum(c).alias(c) for c in ("rows", *ACTIONS)]
        )
        latest = self._read(spark, "deliveries").agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        over = F.unix_micros("session_end") + (idle + self.late_by) * 1_000_000 <= F.lit(latest)
        return sessions_of(slots, idle).withColumn("state", F.when(over, "finished").otherwise("open"))


@dataclass
class ReactionSinks(LandingSinks):
    """Matches publishes with the comments of others that follow within ``within`` seconds.

    Publishes and comments lie in folders by the day of the event, and a batch reads
    only the days around what it changes. New publishes meet all comments, new
    comments the publishes that were there before, so either may arrive first.
    """

    parts = PARTS | {
        "publishes": counted_part(["rowkey", "aid", "uid"], ["second", "day"], ["publishes"], "day"),
        "comments": counted_part(["aid", "uid"], ["second", "day"], ["comments"], "day"),
        "reactions": counted_part(["rowkey", "aid", "uid"], ["second", "commented"], ["reactions"]),
    }

    within: int = SECONDS_PER_HOUR

    def _actions(self, rows: DataFrame, part: str) -> DataFrame:
        day = F.floor(F.col("second") / SECONDS_PER_DAY).alias("day")
        keys = [c for c in self.parts[part].keys if c != "day"]
        done = timed_events(rows, self.zone).where(F.col(IS_DONE[part]) == 1)
        return done.groupBy(*keys, day).agg(F.count(F.lit(1)).alias(part))

    def _met(self, publishes: DataFrame, comments: DataFrame) -> DataFrame:
        """Pairs of publishes and comments, by article and hour-long slots."""
        slot = F.floor(F.col("second") / self.within)
        p = publishes.withColumn("slot", F.explode(F.array(slot, slot + 1)))
        c = comments.select("aid", F.col("uid").alias("by"), F.col("second").alias("commented"), slot.alias("slot"), "comments")
        near = (F.col("commented") >= F.col("second")) & (F.col("commented") <= F.col("second") + self.within) & (F.col("by") != F.col("uid"))
        return p.join(c, ["aid", "slot"]).where(near).withColumn("reactions", F.col("publishes") * F.col("comments"))

    def follow(self, before: DataFrame, after: DataFrame, number: int) -> None:
        super().follow(before, after, number)
        spark = after.sparkSession
        for part in ("publishes", "comments"):
            self._write(self._moved(self._actions(before, part), self._actions(after, part), part), part, number)
        moved = {part: self._read(spark, part).where(F.col("batch") == number) for part in ("publishes", "comments")}
        # One entry per day that the batch touches.
        days = {part: [row[0] for row in rows.select("day").distinct().collect()] for part, rows in moved.items()}
        reach = range(-(-self.within // SECONDS_PER_DAY) + 1)
        comments = self._summed(spark, "comments", number + 1, [day + i for day in days["publishes"] for i in reach])
        publishes = self._summed(spark, "publishes", number, [day - i for day in days["comments"] for i in reach])
        found = self._met(moved["publishes"], comments).unionByName(self._met(publishes, moved["comments"]), allowMissingColumns=True)
        self._write(self._sum(found, "reactions"), "reactions", number)

    def first_reactions(self, spark: SparkSession) -> DataFrame:
        """Each publish with a comment by someone else in time: the first one's time, and how many there are."""
        return self._summed(spark, "reactions").groupBy("rowkey", "aid", "uid", F.timestamp_seconds("second").alias("publish_time")).agg(
            F.timestamp_seconds(F.min("commented")).alias("first_comment_time"), F.sum("reactions").alias("comments")
        )
