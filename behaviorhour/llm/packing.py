"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from behaviorhour.llm.cutting_stock import plan
from behaviorhour.llm.staging import staged
from behaviorhour.llm.tokens import word_encoder

#: Lengths are planned in steps of so many tokens.
GRAIN = 8
#: Pieces that are ranked together in one task.
RANKED = 20_000


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        rows, pieces = [], []
        for row, text in enumerate(batch.column(1)):
            ids = encoder.encode(text.as_py()) + end
            for start in range(0, len(ids), 4 * length):
                piece = ids[start : start + 4 * length]
                rows.append(row)
                pieces.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if with_ids else None))
        columns = list(zip(*pieces)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:4]),
             pa.array(columns[4], pa.binary())],
            names=["doc_key", "start", "length", "ids_crc32", "doc_tokens", "ids"],
        )


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each ``size`` from 0 without bringing a size together.

    Rows are dealt into groups by a hash of their key, numbered there, and
    moved up by the number of pieces in the groups before.
    """
    groups = 1 + pieces.count() // RANKED
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_key", "start"), F.lit(groups)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("size", "part").agg(F.count("*").alias("n")).select(
        "size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")
    )
    within = Window.partitionBy("size", "part").orderBy("doc_key", "start", "length", "ids_crc32")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["size", "part"])
        .withColumn("place", F.col("place") + F.col("ahead"))
        .drop("part", "ahead")
    )


def _slots(patterns: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """Which places of each size go to which sequences: (size, from, to, first sequence, sequences)."""
    rows, used, first = [], {}, 0
    for pattern, bins in patterns:
        for size, items in pattern.items():
            start = used.get(size, 0)
            used[size] = start + items * bins
            rows.append((size, start, used[size], first, bins))
        first += bins
    return rows


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
    length: int = 2048, with_ids: bool = False,
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``length``.

    ``tokenizer`` is the path of a tokenizer file, known on every executor,
    whose tokens end at white space; ``end_id`` follows each document. A
    document is cut only where a sequence is full: it gives full pieces from
    its start on and at most one shorter piece.

    Returns one row per piece: the key, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` of the ids as little-endian 32-bit
    integers, ``doc_tokens``, ``sequence_id`` and ``offset`` (ids before it in
    its sequence), and with ``with_ids`` the ``ids`` themselves.

    The histogram of piece lengths, in steps of ``GRAIN`` tokens, is planned
    as a cutting-stock problem on the driver: it has at most ``length /
    GRAIN`` entries at any size. Pieces are ranked within their length, and
    their ranks decide which sequence they go to.

    A null text counts as empty and gives the end id alone; rows with null or
    repeated keys are packed like any other; an empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("doc_key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["doc_key"].dataType.simpleString()
    pieces = staged(
        rows.mapInArrow(
            lambda batches: _cut(batches, tokenizer, end_id, length, with_ids),
            f"doc_key {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary",
        ).withColumn("size", F.ceil(F.col("length") / GRAIN)),
        "pieces",
    )
    counts = {row["size"]: row["count"] for row in pieces.groupBy("size").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        _slots(plan(counts, -(-length // GRAIN))), "size long, low long, high long, first long, bins long"
    )
    placed = _ranked(pieces).join(F.broadcast(slots), "size").where("place >= low AND place < high").withColumn(
        "sequence_id", F.expr("first + (place - low) % bins")
    )
    before = (
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "place").rowsBetween(Window.unboundedPreceding, -1)
    )
    found = placed.select(
        F.col("doc_key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "ids",
    )
    return found if with_ids else found.drop("ids")
