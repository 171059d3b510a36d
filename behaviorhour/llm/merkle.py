"""A Merkle tree over a data set, stored as aligned blocks, and proofs for its rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.ordering import in_order
from behaviorhour.llm.staging import staged

#: Levels of nodes below the root of a stored block.
HEIGHT = 10
WIDTH = 1 << HEIGHT
DIGEST_BYTES = 32

BLOCK = "tree long, block long, n long, leaves int, nodes binary, root string"
#: Siblings on the way up: ``<`` and a digest that stands left, ``>`` and one that stands right, or nothing.
PATH = "path array<string>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the UTF-8 byte count, ``:`` and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined(digests: Sequence[str]) -> str:
    """SHA-256 of hexadecimal digests, one behind the other."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@lru_cache
def addresses(levels: int) -> np.ndarray:
    """Where the nodes of a complete binary tree are stored, level by level from the root.

    The tree is cut at half its height. Its upper part comes first, then each
    tree below, all laid out the same way, so nodes that are close in the tree
    are close in memory whatever the size of a cache line or page.
    """
    if levels == 1:
        return np.zeros(1, np.int64)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    begin = len(upper) + np.arange(len(upper) + 1) * len(lower)
    rows = [lower[(1 << depth) - 1 : (2 << depth) - 1] for depth in range(levels - levels // 2)]
    return np.concatenate([upper, *((begin[:, None] + row).ravel() for row in rows)])


def _height(leaves: int, n: int) -> int:
    """Levels that a block rises: all of them, unless its root is the tree's."""
    return HEIGHT if n > WIDTH else (leaves - 1).bit_length()


def _grow(group: pa.Table) -> pa.Table:
    """Build one block from its leaves."""
    tree, block, n = (group.column(name)[0].as_py() for name in ("tree", "block", "n"))
    row = group.sort_by("place").column("digest").to_pylist()
    leaves, height = len(row), _height(len(row), n)
    at = addresses(height + 1)
    nodes = np.zeros((len(at), DIGEST_BYTES), np.uint8)
    for depth in range(height, -1, -1):
        first = (1 << depth) - 1
        nodes[at[first : first + len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, DIGEST_BYTES)
        if depth:
            row = [joined(row[i : i + 2]) for i in range(0, len(row), 2)]
    return pa.table({
        "tree": [tree], "block": [block], "n": [n], "leaves": pa.array([leaves], pa.int32()), "nodes": [nodes.tobytes()], "root": row,
    })


def grow_trees(leaves: DataFrame) -> list[DataFrame]:
    """Build the trees over ``tree``, ``place`` (from 0), ``n`` (leaves of the tree) and ``digest``.

    Leaves are cut into aligned blocks of ``WIDTH``. The blocks' roots are the
    leaves of the next tier, until each tree ends in one block. Returns the
    blocks of each tier.
    """
    tiers = []
    while not tiers or not leaves.isEmpty():
        keyed = leaves.withColumn("block", F.shiftright("place", HEIGHT))
        blocks = staged(keyed.groupBy("tree", "block").applyInArrow(_grow, BLOCK), "tree-blocks")
        tiers.append(blocks)
        leaves = blocks.where(F.col("n") > WIDTH).select(
            "tree", F.col("block").alias("place"), F.shiftright(F.col("n") + WIDTH - 1, HEIGHT).alias("n"), F.col("root").alias("digest")
        )
    return tiers


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    tops = [blocks.where(F.col("n") <= WIDTH).select("tree", "root") for blocks in tiers]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


@dataclass(frozen=True)
class Block:
    """A stored block, from which the siblings of its leaves are read."""

    leaves: int
    height: int
    nodes: bytes

    def siblings(self, leaf: int) -> list[str]:
        """The siblings on the way from a leaf to the block's root."""
        at, found = addresses(self.height + 1), []
        for up in range(self.height):
            beside = (leaf >> up) ^ 1
            if beside << up < self.leaves:
                start = int(at[(1 << self.height - up) - 1 + beside]) * DIGEST_BYTES
                found.append("><"[leaf >> up & 1] + self.nodes[start : start + DIGEST_BYTES].hex())
            else:
                found.append("")
        return found


def folded(digest: str, path: Sequence[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for beside in path:
        digest = joined([beside[1:], digest] if beside[:1] == "<" else [digest, beside[1:]])
    return digest


def _below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way to the root for each leaf of some blocks, which is a block of the tier below."""
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row["leaves"], _height(row["leaves"], row["n"]), row["nodes"])
            paths = [block.siblings(leaf) + row["path"] for leaf in range(block.leaves)]
            first = row["block"] << HEIGHT
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([row["tree"]] * len(paths), pa.int64()),
                "block": pa.array(range(first, first + len(paths)), pa.int64()),
                "path": pa.array(paths, pa.list_(pa.string())),
            })


def with_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the lowest tier, each with the siblings between its own root and the root of all.

    ``above`` has the ``path`` of each ``tree``'s root.
    """
    below = None
    for blocks in reversed(tiers):
        found = blocks.where(F.col("n") <= WIDTH).join(above, "tree")
        if below is not None:
            found = found.unionByName(blocks.where(F.col("n") > WIDTH).join(below, ["tree", "block"]))
        if blocks is not tiers[0]:
            below = staged(found.select("tree", "block", "n", "leaves", "nodes", "path").mapInArrow(_below, f"tree long, block long, {PATH}"), "paths")
            # All that trees share lies above their roots.
            below = below.join(above.drop("path"), "tree")
    return found


def _prove(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """Proofs for the leaves of one block."""
    row = blocks.to_pylist()[0]
    block = Block(row["leaves"], _height(row["leaves"], row["n"]), row["nodes"])
    ends: dict[str, str] = {}
    proofs, roots = [], []
    for place, received in zip(leaves.column("place").to_pylist(), leaves.column("received").to_pylist()):
        path = block.siblings(place % WIDTH)
        proofs.append(joined([beside[1:] for beside in (*path, *row["path"])]))
        top = folded(received, path)
        if top not in ends:
            ends[top] = folded(top, row["path"])
        roots.append(ends[top])
    return pa.table({
        "doc_key": leaves.column("doc_key"),
        "leaf": leaves.column("digest"),
        "subroot": pa.array([row["subroot"]] * len(proofs), pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()),
        "folded_root": pa.array(roots, pa.string()),
    })


def verify_rows(
    docs: DataFrame, columns: Sequence[str | Column], received: Sequence[str | Column], key: str = "doc_id", group: str = "lang"
) -> DataFrame:
    """Build a Merkle tree over all rows and check the rows that were received against it.

    A leaf is the digest of a row's ``columns`` (see ``row_digest``). Each
    value of ``group`` has a tree over its leaves in the order of ``key``; the
    trees' roots, in the order of the values, are the leaves of the tree above.
    Two nodes that follow each other become one, and so does a last one alone.
    ``received`` has the same columns as they came from elsewhere.

    Returns one row per input row: the key, ``leaf``, ``subroot`` (of its
    group), ``root``, ``proof_sha256`` (digest of its siblings, from the leaf
    up), ``folded_root`` (what the received row and these siblings lead to)
    and ``verified`` (whether that is the root).

    Nulls are values of their own and come first, as keys and as groups. Rows
    that repeat a key are leaves of their own, ordered by digest. An empty
    table gives an empty result.
    """
    hashed = staged(
        docs.select(
            F.col(key).alias("doc_key"), F.col(group).alias("doc_group"),
            row_digest(columns).alias("digest"), row_digest(received).alias("received"),
        ),
        "row-digests",
    )
    rows = in_order(hashed, "doc_group", "doc_key", "digest")
    # The place of a group's first row names its tree, so trees have the order of their groups.
    groups = rows.groupBy("doc_group").agg(F.min("place").alias("tree"), F.count("*").alias("n"))
    leaves = staged(
        rows.join(groups.withColumnRenamed("doc_group", "of"), F.col("doc_group").eqNullSafe(F.col("of")))
        .select("tree", (F.col("place") - F.col("tree")).alias("place"), "n", "digest", "received", "doc_key"),
        "leaves",
    )
    tiers = grow_trees(leaves.drop("received", "doc_key"))
    subroots = staged(in_order(tree_roots(tiers).withColumnRenamed("tree", "below"), "below"), "subroots")
    top = grow_trees(subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("n"), F.col("root").alias("digest")))
    root = tree_roots(top).first()
    start = docs.sparkSession.createDataFrame([(0, [])], f"tree long, {PATH}")
    lowest = with_paths(top, start).select("block", "n", "leaves", "nodes", "path").withColumn("tree", F.lit(0).cast("long"))
    ways = lowest.mapInArrow(_below, f"tree long, block long, {PATH}").select(F.col("block").alias("place"), "path")
    above = staged(subroots.join(ways, "place").select(F.col("below").alias("tree"), F.col("root").alias("subroot"), "path"), "paths")
    blocks = with_paths(tiers, above).select("tree", "block", "n", "leaves", "nodes", "path", "subroot")
    kind = hashed.schema["doc_key"].dataType.simpleString()
    proofs = (
        leaves.withColumn("block", F.shiftright("place", HEIGHT)).groupBy("tree", "block")
        .cogroup(blocks.groupBy("tree", "block"))
        .applyInArrow(_prove, f"doc_key {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    )
    whole = F.lit(root["root"] if root else None).cast("string")
    return proofs.select(
        F.col("doc_key").alias(key), "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == whole).alias("verified"),
    )
