"""Near-deduplication of embeddings by exact cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.components import connected_components
from behaviorhour.llm.cover_tree import CoverTree, near_pairs
from behaviorhour.llm.staging import staged

#: Vectors that one tree holds.
BLOCK = 2048
#: Most centres of the top level, however many vectors there are.
CENTRES = 4096


def _distance(a: Column, b: Column) -> Column:
    """Distance of two unit vectors."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _divided(values: Column, by: Column) -> Column:
    """Each component divided by a number that is computed once for all of them."""
    return F.zip_with(values, F.array_repeat(by, F.size(values)), lambda x, divisor: x / divisor)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _link(table: pa.Table, cosine: float) -> pa.Table:
    """Link the vectors of one pair of blocks, or within one block."""
    second = table.column("second").to_numpy(zero_copy_only=False)
    table = table.take(pa.array(np.argsort(second, kind="stable")))
    split = int((~second).sum())
    vectors = _matrix(table.column("unit"))
    weights = table.column("copies").to_numpy()
    trees = [CoverTree(part) for part in (vectors[:split], vectors[split:]) if len(part)]
    links = near_pairs(trees[0], trees[1] if len(trees) > 1 else None, cosine, weights)
    # Each linked vector is passed on once, with the smallest one that it is connected with here.
    a, b = np.concatenate(links.pairs, axis=1) if links.pairs else np.empty((2, 0), np.int64)
    lowest = np.arange(len(vectors))
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, lowest[a])
        lowest = lowest[lowest]
        if (lowest == before).all():
            break
    linked = np.flatnonzero(links.counts)
    nodes = table.column("node")
    return pa.table({
        "node": nodes.take(pa.array(linked)),
        "n": pa.array(links.counts[linked], pa.int64()),
        "other": nodes.take(pa.array(lowest[linked])),
    })


def _blocks(vectors: DataFrame) -> DataFrame:
    """Deal vectors into blocks of ``BLOCK`` or so, near ones together.

    The top level of the tree is a bounded sample of centres; each vector
    goes to the nearest one of its label. What exceeds a block around one
    centre is dealt into several by hash.
    """
    sample = (
        vectors.orderBy(F.xxhash64("unit"), "node").limit(min(CENTRES, 1 + vectors.count() // BLOCK))
        .groupBy("label", "width").agg(F.collect_list("unit").alias("centres"))
    )
    nearest = F.array_min(F.transform(
        "centres", lambda centre, at: F.struct(_distance(F.col("unit"), centre).alias("apart"), at.alias("cell"), centre.alias("centre"))
    ))
    near = staged(
        vectors.join(F.broadcast(sample), ["label", "width"], "left").withColumn("nearest", nearest)
        .select(*vectors.columns, F.coalesce("nearest.cell", F.lit(-1)).alias("cell"), "nearest.apart", "nearest.centre"),
        "vectors-by-centre",
    )
    parts = near.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return near.join(parts, ["label", "width", "cell"]).withColumn(
        "block", F.struct("cell", F.pmod(F.xxhash64("node", "unit"), "parts").alias("part"))
    )


def _dealt_pairs(vectors: DataFrame, cosine: float) -> DataFrame:
    """Each vector once for each pair of blocks that it has to be compared in.

    Two blocks whose centres lie further apart than the distance sought and
    both their radii have no links and are left out.
    """
    dealt = _blocks(vectors)
    blocks = staged(
        dealt.groupBy("label", "width", "block").agg(F.max("apart").alias("radius"), F.first("centre").alias("centre")), "blocks"
    )
    others = blocks.select("label", "width", F.col("block").alias("other"), F.col("radius").alias("other_radius"), F.col("centre").alias("other_centre"))
    gap = _distance(F.col("centre"), F.col("other_centre")) - F.col("radius") - F.col("other_radius")
    within = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    pairs = staged(
        blocks.join(others, ["label", "width"]).where("block <= other").where(F.coalesce(gap <= within, F.lit(True)))
        .select("label", "width", "block", "other"),
        "block-pairs",
    )
    dealt = dealt.select("label", "width", "block", "node", "copies", "unit")
    first = dealt.join(pairs, ["label", "width", "block"]).withColumn("second", F.lit(False))
    second = (
        dealt.withColumnRenamed("block", "other").join(pairs.where("block < other"), ["label", "width", "other"])
        .withColumn("second", F.lit(True))
    )
    return first.unionByName(second)


def near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93
) -> DataFrame:
    """Link all vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: the key, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest key reachable over links, its own
    included) and ``kept`` (whether the key is its ``component_id``).

    Equal directions are settled as one vector. The others are dealt into
    blocks around the centres of a common top level; each pair of blocks that
    can hold a link is searched with two cover trees, descended together. The
    result is exact. Blocks of vectors without any structure cannot be told
    apart by distance, so their number of pairs grows with the square of a
    label's vectors.

    A vector that is null or zero, holds null or non-finite components or has
    no label is linked with nothing; so are vectors of different lengths.
    Rows that share a key count as one node. An empty table gives an empty
    result.
    """
    values = F.col(vector).cast("array<double>")
    largest = F.array_max(F.transform(values, F.abs))
    sound = F.col(label).isNotNull() & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (largest > 0)
    rows = staged(
        vectors.select(F.col(key).alias("vec_key"), F.col(label).alias("label"), F.when(sound, _divided(values, largest)).alias("scaled"))
        .withColumn("norm", F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)))
        .select("vec_key", "label", _divided(F.col("scaled"), F.col("norm")).alias("unit")),
        "unit-vectors",
    )
    distinct = staged(
        rows.where("unit IS NOT NULL").groupBy("label", "unit").agg(F.min("vec_key").alias("node"), F.count("*").alias("copies"))
        .withColumn("width", F.size("unit")),
        "distinct-vectors",
    )
    kind = distinct.schema["node"].dataType.simpleString()
    found = staged(
        _dealt_pairs(distinct, cosine).select("label", "width", "block", "other", "second", "node", "copies", "unit")
        .groupBy("label", "width", "block", "other")
        .applyInArrow(lambda table: _link(table, cosine), f"node {kind}, n long, other {kind}"),
        "vector-links",
    )
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    groups = (
        distinct.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .join(components, "node", "left")
        .select("label", "unit", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_key")
    return rows.join(groups, ["label", "unit"], "left").select(
        F.col("vec_key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_key").eqNullSafe(component).alias("kept"),
    )
