"""SimHash near-deduplication with pigeonring candidate filtering."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.components import connected_components
from behaviorhour.llm.staging import staged

BITS = 64
HASH_SEED = 42
#: Shingle hashes whose bits are counted at a time.
SLICE = 1 << 15


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased and words are runs of other characters than ASCII
    white space. Each run of ``shingle`` words counts once per occurrence; a
    shorter text is one shingle and a text without words gives 0. A bit is set
    if over half the shingles' XXH64 values have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle + 1)
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64, runs)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, runs, SLICE):
        part = hashes[at : at + SLICE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > runs, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_key", "bits"])


def budgets(segments: int, distance: int) -> list[int]:
    """How many bits the first 1, 2, ... segments of a chain may differ in together."""
    return [length * distance // segments for length in range(1, segments + 1)]


def _segment_masks(segments: int) -> list[int]:
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]


def _literal(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def _chain_masks(segments: int, start: int) -> list[int]:
    """Bits of the chains of 1, 2, ... segments around the ring from ``start``."""
    masks, total = _segment_masks(segments), 0
    chains = []
    for i in range(segments):
        total |= masks[(start + i) % segments]
        chains.append(total)
    return chains


def near_links(prints: DataFrame, distance: int = 2, segments: int = 5, bucket: int = 200) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``distance`` bits.

    ``prints`` has one row per distinct fingerprint: ``bits`` and ``node``.
    Returns node pairs ``a``, ``b``. Every pair of fingerprints within the
    distance is linked directly or over others within the distance of both.

    The bits are cut into ``segments`` that form a ring. If two fingerprints
    differ in at most ``distance`` bits, some chain around the ring stays
    within its proportional budget at every length. The lengths with budget
    zero make the join key; the longer ones discard candidates before the full
    distance is taken.

    In a bucket of more than ``bucket`` fingerprints, pairs are not formed.
    There, each fingerprint is filed under itself and all values one flipped
    bit away; two of them are within two bits exactly if they share such a
    value. That is why a larger distance than 2 is refused.
    """
    if distance not in (1, 2) or segments <= distance:
        raise ValueError("distance must be 1 or 2 and smaller than the number of segments")
    allowed = budgets(segments, distance)
    fixed = allowed.count(0)
    starts = F.array(*(
        F.struct(F.lit(start).alias("start"), F.col("bits").bitwiseAND(_literal(_chain_masks(segments, start)[fixed - 1])).alias("chain"))
        for start in range(segments)
    ))
    filed = prints.select("bits", "node", F.inline(starts))
    crowded = filed.groupBy("start", "chain").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(filed.join(crowded, ["start", "chain"]), "simhash-buckets")

    left = shared.where(F.col("n") <= bucket)
    right = left.select("start", "chain", F.col("bits").alias("other_bits"), F.col("node").alias("other"))
    differing = F.col("bits").bitwiseXOR(F.col("other_bits"))
    within = F.lit(False)
    for start in range(segments):
        chains = _chain_masks(segments, start)
        stays = F.col("start") == start
        for length in range(fixed, segments):
            stays &= F.bit_count(differing.bitwiseAND(_literal(chains[length]))) <= allowed[length]
        within |= stays
    pairs = left.join(right, ["start", "chain"]).where("bits < other_bits").where(within).select(
        F.col("node").alias("a"), F.col("other").alias("b")
    )

    flips = F.array(*(_literal(bit) for bit in [0, *(1 << i for i in range(BITS))]))
    around = shared.where(F.col("n") > bucket).select("bits", "node").distinct().select(
        "bits", "node", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("near")
    )
    if distance == 1:
        met = around.where("near = bits").select("near", F.col("node").alias("low"))
    else:
        met = around.groupBy("near").agg(F.min("node").alias("low"))
    stars = around.join(met, "near").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    return pairs.unionByName(stars)


def simhash_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Group documents whose SimHash fingerprints are connected by small distances.

    Returns one row per input row: the key, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest key that can be reached over
    fingerprints differing in at most ``distance`` bits.

    Null and empty texts and texts of white space have the fingerprint zero
    and are linked like any other. Rows with a null key take part with their
    fingerprint; rows that share a key count as one document. An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(key).alias("doc_key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["doc_key"].dataType.simpleString()
    prints = staged(
        rows.mapInArrow(lambda batches: _fingerprints(batches, shingle), f"doc_key {kind}, bits long"), "fingerprints"
    )
    distinct = staged(prints.groupBy("bits").agg(F.min("doc_key").alias("node")), "distinct-fingerprints")
    labels = connected_components(near_links(distinct, distance))
    groups = distinct.join(labels, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select(
        F.col("doc_key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
