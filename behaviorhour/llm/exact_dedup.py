"""Exact deduplication that settles very frequent texts before any shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.staging import staged


def _frequent(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of one partition's digests: at most ``counters`` of them."""
    counts: Counter[str] = Counter()
    for batch in batches:
        counts.update(batch.column(0).to_pylist())
        if len(counts) > counters:
            cut = sorted(counts.values(), reverse=True)[counters]
            counts = Counter({digest: n - cut for digest, n in counts.items() if n > cut})
    yield pa.RecordBatch.from_pydict(
        {"text_sha256": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())}
    )


def heavy_digests(digests: DataFrame, key: str, counters: int) -> DataFrame:
    """The digests that more than one in ``counters + 1`` rows share, with exact figures.

    With twice the counters, the summaries of all partitions together
    undercount a digest by half that share at most. So each digest looked for
    keeps more than the other half, which fewer than ``2 * counters + 2``
    digests can. A second look at the rows settles the true counts and leaves
    at most ``counters`` digests.
    """
    total = digests.count()
    summary = digests.select("text_sha256").mapInArrow(
        lambda batches: _frequent(batches, 2 * counters + 1), "text_sha256 string, n long"
    )
    likely = (
        summary.groupBy("text_sha256").agg(F.sum("n").alias("n"))
        .where(F.col("n") * (2 * counters + 2) > total).select("text_sha256")
    )
    return (
        digests.join(F.broadcast(likely), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") * (counters + 1) > total)
    )


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = 1000) -> DataFrame:
    """Group rows with identical texts and keep the row with the largest key.

    Returns one row per input row: the key, ``keep_id`` (key of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.

    Texts shared by more than one row in ``counters + 1`` are found with
    Misra-Gries summaries, counted exactly and broadcast, so their rows are
    settled where they are read. All other texts are grouped with an ordinary
    shuffle, in which no group is larger than that share.

    A null text counts as empty. A null key never wins over another key; a
    group with only null keys keeps all its rows. Rows that repeat the winning
    key are all kept. An empty table gives an empty result.
    """
    digests = staged(
        docs.select(
            F.col(key).alias("doc_key"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256")
        ),
        "digests",
    )
    heavy = staged(heavy_digests(digests, "doc_key", counters), "heavy-digests")
    marked = digests.join(F.broadcast(heavy), "text_sha256", "left")
    settled = marked.where("group_size IS NOT NULL")
    light = marked.where("group_size IS NULL").select("doc_key", "text_sha256")
    winners = light.groupBy("text_sha256").agg(F.max("doc_key").alias("keep_id"), F.count("*").alias("group_size"))
    found = light.join(winners, "text_sha256").unionByName(settled)
    return found.select(
        F.col("doc_key").alias(key),
        "keep_id",
        "group_size",
        F.col("doc_key").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
