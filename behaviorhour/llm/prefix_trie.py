"""What conversations share from their start: a trie of turns, packed shard by shard."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.ordering import numbered
from behaviorhour.llm.staging import staged

#: Hexadecimal digits that stand for a turn.
TURN = 32
#: Distinct conversations of a shard.
SHARD = 4096
#: Conversation ids that are written down together.
IDS = 4096
#: Places that are tried, each from the first free one and near the end, before children go behind the end.
TRIES = 32

FREE, TOP = -1, -2


class DoubleArray:
    """A trie in two arrays: child ``c`` of a node is at ``base[node] + c``, where ``check`` names the node."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, FREE, np.int64)
        self.check[0] = TOP
        self.low = self.end = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE, np.int64))

    def _room(self, ahead: np.ndarray) -> int:
        """A free place with free places ``ahead`` of it."""
        while self.low < self.end and self.check[self.low] != FREE:
            self.low += 1
        width = int(ahead[-1])
        self._reserve(self.end + width + 1)
        first = range(self.low, min(self.low + TRIES, self.end))
        # Far-apart children leave gaps near the end, in which others fit.
        for place in chain(first, np.linspace(max(self.low, self.end - width), self.end, TRIES, dtype=np.int64)):
            if (self.check[place + ahead] == FREE).all():
                return int(place)
        return self.end

    def add(self, node: int, children: np.ndarray) -> None:
        """Give a node its children, in ascending order."""
        ahead = children - children[0]
        place = self._room(ahead)
        self.end = max(self.end, place + int(ahead[-1]) + 1)
        self.base[node] = place - children[0]
        self.check[place + ahead] = node

    def step(self, nodes: np.ndarray, children: np.ndarray) -> np.ndarray:
        """Go from each node to one of its children."""
        return self.base[nodes] + children


def _shared(a: str | None, b: str | None) -> int:
    """Leading turns that two conversations have in common; -1 if there is only one conversation."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b)) // TURN
    return next((i for i in range(most) if a[i * TURN : (i + 1) * TURN] != b[i * TURN : (i + 1) * TURN]), most)


def _prefix_id(path: str, depth: int) -> str:
    return hashlib.sha256(path[: depth * TURN].encode()).hexdigest()


NODE = (
    "shared_id string, above_id string, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _nodes(shard: pa.Table) -> pa.Table:
    """Pack one shard and read its nodes.

    Shards are cut from the sorted conversations, so a node can lie in two
    shards only on the way to the conversations at their edges. Such a node
    has a ``shared_id``, by which its parts are added up later; a node below it
    refers to it by ``above_id``. What must count once counts in the first shard.
    """
    shard = shard.sort_by("place")
    own = shard.column("place").to_numpy() // SHARD == shard.column("shard")[0].as_py()
    paths = shard.column("path").to_pylist()
    if not own.any():
        return pa.table({field.split()[0]: pa.array([], pa.string() if field.endswith("string") else pa.int64()) for field in NODE.split(", ")})
    first, last = np.flatnonzero(own)[[0, -1]]
    before = _shared(paths[first - 1] if first else None, paths[first])
    behind = _shared(paths[last], paths[last + 1] if last + 1 < len(paths) else None)
    goes_on = behind == len(paths[last]) // TURN

    paths, rows = paths[first : last + 1], shard.slice(first, last + 1 - first)
    turns = np.array([len(path) // TURN for path in paths])
    begin = np.cumsum(turns) - turns
    _, ids = np.unique(np.frombuffer("".join(paths).encode(), f"S{TURN}"), return_inverse=True)
    lengths = np.array([n for row in rows.column("lengths").to_pylist() for n in row], np.int64)
    many, convs = rows.column("n").to_numpy(), rows.column("conv_id").to_numpy()

    trie, at = DoubleArray(), np.zeros(len(paths), np.int64)
    levels = [(at.copy(), np.arange(len(paths)), np.zeros(len(paths), np.int64))]
    for depth in range(turns.max()):
        on = np.flatnonzero(turns > depth)
        nodes, children = at[on], ids[begin[on] + depth]
        pairs = np.unique(np.stack([nodes, children], axis=1), axis=0)
        for group in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
            trie.add(int(group[0, 0]), group[:, 1])
        at[on] = trie.step(nodes, children)
        levels.append((at[on], on, lengths[begin[on] + depth]))

    size = trie.end
    depths, n, length = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
    lowest = np.full(size, np.iinfo(np.int64).max)
    for depth, (nodes, on, last_text) in enumerate(levels):
        depths[nodes], length[nodes] = depth, last_text
        np.add.at(n, nodes, many[on])
        np.minimum.at(lowest, nodes, convs[on])
    parent = trie.check[:size]

    def way(row: int, known: int) -> list[int]:
        """The nodes on the way to a conversation, as far as another shard knows them."""
        nodes = [0] if known >= 0 else []
        for depth in range(known):
            nodes.append(int(trie.step(nodes[-1], ids[begin[row] + depth])))
        shared.update((node, _prefix_id(paths[row], depth)) for depth, node in enumerate(nodes))
        return nodes

    shared: dict[int, str] = {}
    way(len(paths) - 1, behind)
    counted = np.ones(size, np.int64)
    counted[way(0, before)] = 0
    children, leaves = np.zeros(size, np.int64), np.zeros(size, np.int64)
    used = np.flatnonzero(depths >= 0)
    below = used[depths[used] > 0]
    np.add.at(children, parent[below], counted[below])
    has_child = np.zeros(size, bool)
    has_child[parent[below]] = True
    leaves[used] = counted[used] * ~has_child[used]
    if goes_on:
        leaves[at[-1]] = 0
    saved = (n - counted) * length
    for depth in range(len(levels) - 1, 0, -1):
        nodes = np.unique(levels[depth][0])
        np.add.at(leaves, parent[nodes], leaves[nodes])
        np.add.at(saved, parent[nodes], saved[nodes])

    ends: list[str | None] = [None] * size
    for node, digest in zip(at.tolist(), rows.column("ends_sha256").to_pylist()):
        ends[node] = digest
    above = [int(parent[node]) for node in used]
    return pa.table({
        "shared_id": pa.array([shared.get(int(node)) for node in used], pa.string()),
        "above_id": pa.array([shared.get(node) for node in above], pa.string()),
        "conv_id": lowest[used],
        "depth": depths[used],
        "parent_conv_id": pa.array([None if node == TOP or node in shared else int(lowest[node]) for node in above], pa.int64()),
        "n_convs": n[used],
        "n_children": children[used],
        "n_leaves": leaves[used],
        "saved_tokens": saved[used],
        "ends_sha256": pa.array([ends[node] for node in used], pa.string()),
    })


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted rows of equal conversations into one, and hash their ids in order."""
    path, row, digest = None, None, None

    def merged(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema([
            ("path", pa.string()), ("lengths", pa.list_(pa.int32())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string()),
        ]))

    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if part["path"] == path:
                digest.update(b"," + part["ids"].encode())
                row["n"] += part["n"]
                continue
            if row is not None:
                done.append(row | {"ends_sha256": digest.hexdigest()})
            path, digest = part["path"], hashlib.sha256(part.pop("ids").encode())
            row = part
        yield merged(done)
    if row is not None:
        yield merged([row | {"ends_sha256": digest.hexdigest()}])


def prefix_trie(
    turns: DataFrame, members: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The trie of all conversations, whose nodes are the distinct sequences that some of them start with.

    Returns one row per node: ``conv_id`` (the smallest conversation that
    starts with it), ``depth`` (its turns; the root has none),
    ``parent_conv_id``, ``n_convs`` (conversations that start with it),
    ``n_children``, ``n_leaves`` (nodes without children from here down),
    ``saved_tokens`` (characters of repeated turns from here down that need not
    be stored again) and ``ends_sha256`` (digest of the ids of the
    conversations that end here, ascending and joined by commas).

    Turns are equal if role and text are; a null counts as empty. They are
    ordered by number, nulls first, then by role and digest. Keys are whole
    numbers. Turns without a key belong to no conversation and are left out.
    ``members`` may name conversations without turns, which end at the root.
    Without any conversation, there is no node.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    speaker = F.coalesce(F.col(role), F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(speaker).cast("string"), F.lit(":"), speaker, said), 256), 1, TURN)
    rows = turns.select(
        F.col(conversation).cast("long").alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), speaker.alias("role"), digest.alias("digest"), F.length(said).alias("length")).alias("said"),
    )
    if members is not None:
        silent = members.select(F.col(conversation).cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["said"].dataType).alias("said"))
        rows = rows.unionByName(silent)
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    sequences = whole.select("conv_id", F.array_join("said.digest", "").alias("path"), F.col("said.length").alias("lengths"))
    # Of a conversation that many repeat, each row stands for up to IDS of them.
    parts = sequences.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("part")).agg(
        F.first("lengths").alias("lengths"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
    )
    ordered = staged(parts, "conversations").repartitionByRange("path").sortWithinPartitions("path", "part").drop("part")
    distinct = numbered(ordered.mapInArrow(_distinct, "path string, lengths array<int>, n long, conv_id long, ends_sha256 string"))
    # Each shard also gets the conversation before its first and the one behind its last.
    shard, inside = F.shiftright("place", SHARD.bit_length() - 1), F.col("place") % SHARD
    shards = F.array_compact(F.array(shard, F.when((inside == 0) & (shard > 0), shard - 1), F.when(inside == SHARD - 1, shard + 1)))
    nodes = staged(distinct.withColumn("shard", F.explode(shards)).groupBy("shard").applyInArrow(_nodes, NODE), "trie-nodes")

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    whole = nodes.where("shared_id IS NOT NULL").groupBy("shared_id").agg(
        F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in ("above_id", "depth", "parent_conv_id", "ends_sha256")],
        *[F.sum(c).alias(c) for c in sums],
    )
    above = whole.select(F.col("shared_id").alias("id"), F.col("conv_id").alias("above_conv_id"))
    found = nodes.where("shared_id IS NULL").unionByName(whole).join(above, F.col("above_id") == F.col("id"), "left")
    return found.select(
        F.col("conv_id").alias(conversation),
        "depth",
        F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"),
        *sums,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
