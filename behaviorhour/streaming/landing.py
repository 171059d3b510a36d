"""Maintaining current rows and hourly rollups from the landing stream.

The landing folder is read with ``readStream``; ``foreachBatch`` adds what
each micro-batch brings, in a folder of its own:

* ``deliveries`` holds the batch's latest delivery of each row key; a row
  key's current delivery is the latest over all batches;
* ``changes`` holds by how much the batch moves each user's and article's
  hourly counts; the rollups are the sums over all batches;
* ``quarantine`` holds rejected deliveries that no earlier batch had.

Deliveries and rejects lie in folders by range of row keys, and a batch reads
only the ranges that its own row keys fall into. Row keys begin with the time
of ingestion, so that is the last day or two and a few older ones.

Nothing that an earlier batch wrote is ever rewritten. What a batch writes
depends on the batch and on earlier batches alone, so a batch that is stopped
anywhere and repeated replaces its own folders with the same content, and a
restart from the checkpoint neither loses nor double-counts a delivery.
``compacted`` merges all batches into a new folder from time to time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from behaviorhour.functions.codes import any_code_malformed
from behaviorhour.functions.times import UTC, event_seconds, hour_key
from behaviorhour.operators.history import runs_of_counts
from behaviorhour.operators.landing import current_deliveries, rejected_deliveries
from behaviorhour.operators.prepare import valid_events
from behaviorhour.operators.rollups import both_hourly_counts, split_stacked, stacked_results
from behaviorhour.schema import LANDING_COLUMNS, LANDING_SCHEMA, RAW_COLUMNS

CURRENT_COLUMNS = RAW_COLUMNS + ["arrived_at"]
CHANGE_COUNTS = ["raw_publish", "view", "comment", "rows"]
#: The batch number of rows that were there before the stream.
BASE = -1
#: Leading characters of a row key that name its range: about a day of keys in epoch milliseconds.
RANGE_CHARS = 5


@dataclass(frozen=True)
class Part:
    """One stored result: its columns, the column whose values have folders of their own, and the columns that add up over batches."""

    schema: StructType
    by: str | None = None
    counts: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        return [c for c in self.schema.names if c not in self.counts]


def counted_part(texts: list[str], numbers: list[str], counts: list[str], by: str | None = None) -> Part:
    """A part with sums by some texts and numbers."""
    fields = [StructField(c, StringType()) for c in texts] + [StructField(c, LongType()) for c in (*numbers, *counts)]
    return Part(StructType(fields), by, tuple(counts))


PARTS = {
    "deliveries": Part(StructType([f for f in LANDING_SCHEMA.fields if f.name in CURRENT_COLUMNS]), "key_range"),
    "changes": counted_part(["entity", "entity_id"], ["hour_key"], CHANGE_COUNTS),
    "quarantine": Part(StructType([*LANDING_SCHEMA.fields]).add("reject_reason", "string"), "key_range"),
}


def key_range_of(rowkey: str = "rowkey") -> Column:
    """The name of a row key's range."""
    return F.concat(F.lit("k"), F.coalesce(F.left(rowkey, F.lit(RANGE_CHARS)), F.lit("")))


def landing_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """The landing folder as a stream of deliveries with the fixed landing schema.

    New files in ``folder`` (optionally only those matching ``file_pattern``)
    are picked up oldest first, ``files_per_batch`` at a time.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


@dataclass
class LandingSinks:
    """Where a landing stream keeps its results, and which ones it maintains.

    All lie under ``folder``. ``deliveries``, ``rollups`` and ``quarantine``
    select what is maintained; rollups need the deliveries. ``late_after``
    ignores deliveries that arrive that many seconds or more after their hour
    starts, so that hour is final from then on; ``late_by`` ignores those that
    arrive that many seconds or more after their own event.
    """

    parts = PARTS

    folder: str
    deliveries: bool = True
    rollups: bool = False
    quarantine: bool = False
    late_after: int | None = None
    late_by: int | None = None
    zone: str = UTC

    def initialize(self, spark: SparkSession, log: DataFrame | None = None) -> None:
        """Start with empty results, or with the rows of a raw table."""
        for part, kind in self.parts.items():
            self._write(spark.createDataFrame([], kind.schema), part, BASE)
        if log is not None:
            start = log.withColumn("arrived_at", F.lit(None).cast("timestamp"))
            self._write(start, "deliveries", BASE)
            self.follow(start.limit(0), start, BASE)

    def _write(self, rows: DataFrame, part: str, batch: int) -> None:
        kind = self.parts[part]
        rows = rows.select(*kind.schema.names)
        if kind.by == "key_range":
            rows = rows.withColumn("key_range", key_range_of())
        writer = rows.hint("rebalance", kind.by).write.partitionBy(kind.by) if kind.by else rows.write
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.folder}/{part}/batch={batch}")

    def _read(self, spark: SparkSession, part: str, before: int | None = None, among: list | None = None) -> DataFrame:
        """What all batches wrote, or all before one, with ``batch``; of some folders only if ``among`` names them."""
        kind = self.parts[part]
        schema = StructType([*kind.schema.fields]).add("batch", "long")
        if kind.by == "key_range":
            schema = schema.add("key_range", "string")
        rows = spark.read.schema(schema).parquet(f"{self.folder}/{part}")
        rows = rows if before is None else rows.where(F.col("batch") < before)
        return rows if among is None else rows.where(F.col(kind.by).isin(among))

    def _summed(self, spark: SparkSession, part: str, before: int | None = None, among: list | None = None) -> DataFrame:
        """The sums over batches, without those that came to nothing."""
        return self._sum(self._read(spark, part, before, among), part)

    def _sum(self, rows: DataFrame, part: str) -> DataFrame:
        kind = self.parts[part]
        sums = rows.groupBy(*kind.keys).agg(*[F.sum(c).alias(c) for c in kind.counts])
        return sums.where(" OR ".join(f"{c} <> 0" for c in kind.counts))

    def _moved(self, before: DataFrame, after: DataFrame, part: str) -> DataFrame:
        """By how much the counts of a part move when the rows ``before`` make way for ``after``."""
        kind = self.parts[part]
        gone = before.select(*kind.keys, *[(-F.col(c)).alias(c) for c in kind.counts])
        return self._sum(gone.unionByName(after.select(*kind.keys, *kind.counts)), part)

    def _counts(self, rows: DataFrame) -> DataFrame:
        """Hourly counts of users and articles, publishes without a cap."""
        counts = both_hourly_counts(valid_events(rows.select(*RAW_COLUMNS), self.zone))
        return counts.select("entity", "entity_id", "hour_key", *CHANGE_COUNTS)

    def apply_batch(self, batch: DataFrame, number: int) -> None:
        """Add what one micro-batch of deliveries brings to every result."""
        spark = batch.sparkSession
        landed = batch.select(*LANDING_COLUMNS)
        # Few names: a batch holds row keys of the last days and some older ones.
        ranges = [row[0] for row in landed.select(key_range_of()).distinct().collect()]
        if self.quarantine:
            self._write(self._newly_rejected(spark, landed, number, ranges), "quarantine", number)
        if not self.deliveries:
            return
        counting = landed.where(~any_code_malformed())
        if self.late_after is not None:
            closed = F.timestamp_seconds(hour_key("behavior_time", self.zone) + F.lit(self.late_after))
            counting = counting.where(F.col("arrived_at") < closed)
        if self.late_by is not None:
            counting = counting.where(F.col("arrived_at") < F.timestamp_seconds(event_seconds("behavior_time", self.zone) + F.lit(self.late_by)))
        self._write(current_deliveries(counting), "deliveries", number)

        known = self._read(spark, "deliveries", number + 1, ranges)
        earlier = F.col("batch") < number
        # Only row keys that the batch delivers can change.
        now = known.join(known.where(~earlier).select("rowkey"), "rowkey", "left_semi")
        self.follow(current_deliveries(now.where(earlier)), current_deliveries(now), number)

    def _newly_rejected(self, spark: SparkSession, landed: DataFrame, number: int, ranges: list[str]) -> DataFrame:
        same = F.struct(*LANDING_COLUMNS)
        mark = F.xxhash64(*LANDING_COLUMNS)
        known = self._read(spark, "quarantine", number, ranges).select(mark.alias("known_mark"), same.alias("known"))
        rejected = rejected_deliveries(landed, self.zone)
        return rejected.join(known, (mark == F.col("known_mark")) & same.eqNullSafe(F.col("known")), "left_anti")

    def follow(self, before: DataFrame, after: DataFrame, number: int) -> None:
        """Move the results that follow from current rows, given those of a batch's row keys without and with the batch."""
        if self.rollups:
            self._write(self._moved(self._counts(before), self._counts(after), "changes"), "changes", number)

    def compacted(self, spark: SparkSession, folder: str) -> LandingSinks:
        """The same results merged into a new folder, for a later run of the stream to go on with.

        Call it between runs. This folder stays as it is, so a compaction that
        fails can be tried again.
        """
        merged = replace(self, folder=folder)
        for part, kind in self.parts.items():
            rows = self._summed(spark, part) if kind.counts else self._read(spark, part)
            merged._write(self.current_rows(spark) if part == "deliveries" else rows, part, BASE)
        return merged

    # Results.

    def current_rows(self, spark: SparkSession) -> DataFrame:
        """Each row key's current delivery: the raw columns and ``arrived_at``."""
        return current_deliveries(self._read(spark, "deliveries")).select(*CURRENT_COLUMNS)

    def _rollup(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        capped = F.when(F.col("entity") == "article", F.least("raw_publish", F.lit(1))).otherwise(F.col("raw_publish"))
        return split_stacked(stacked_results(self._summed(spark, "changes").where("rows > 0").withColumn("publish", capped), self.zone))

    def user_hourly(self, spark: SparkSession) -> DataFrame:
        """The per-user hourly table over the current rows."""
        return self._rollup(spark)[0]

    def article_hourly(self, spark: SparkSession) -> DataFrame:
        """The per-article hourly table over the current rows, publishes capped at one."""
        return self._rollup(spark)[1]

    def article_history(self, spark: SparkSession) -> DataFrame:
        """Every state of the per-article hourly table, by the stream's own batches since the last compaction."""
        articles = self._read(spark, "changes").where("entity = 'article'").withColumnRenamed("entity_id", "aid")
        return runs_of_counts(articles, self.zone)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Every distinct rejected delivery with its reason."""
        return self._read(spark, "quarantine").select(*LANDING_COLUMNS, "reject_reason")


def run_landing_stream(
    spark: SparkSession,
    landing_folder: str,
    sinks: LandingSinks,
    checkpoint: str,
    files_per_batch: int | None = None,
    file_pattern: str | None = None,
):
    """Runs the landing stream until every available file is processed, then stops.

    Progress and offsets live in ``checkpoint``; running again with the same
    checkpoint resumes after the last completed batch.
    """
    stream = landing_stream(spark, landing_folder, files_per_batch, file_pattern)
    query = (
        stream.writeStream.foreachBatch(sinks.apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
