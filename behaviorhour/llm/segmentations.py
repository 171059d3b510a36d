"""Sampling distinct ways to cut texts into pieces, with Gumbel top-k search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.pieces import SPAN, Lattices, Pieces, lattices, pieces, spellings, spread, units

#: Characters of text that are searched together.
TOGETHER = 1 << 21
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _random(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1) that depend on the seed and the counter alone."""
    x = seeds + (counters.astype(np.uint64) + np.uint64(1)) * _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


def _drawn(grid: Lattices, nodes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """An edge of each node, drawn by its share."""
    edges, last = grid.first[nodes], grid.first[nodes + 1] - 1
    rest = chances.copy()
    active = np.flatnonzero((rest > grid.share[edges]) & (edges < last))
    while len(active):
        rest[active] -= grid.share[edges[active]]
        edges[active] += 1
        now = edges[active]
        active = active[(rest[active] > grid.share[now]) & (now < last[active])]
    return edges


def _walk(grid: Lattices, nodes: np.ndarray, ends: np.ndarray, seeds: np.ndarray, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the rest of each part at random: edges in order, and their number for each part."""
    steps, active, nodes = [], np.flatnonzero(nodes < ends), nodes.copy()
    taken = np.zeros(len(nodes), np.int64)
    while len(active) and len(steps) < SPAN:
        edges = _drawn(grid, nodes[active], _random(seeds[active], counters[active] + taken[active]))
        steps.append((active, edges))
        nodes[active] += grid.length[edges]
        taken[active] += 1
        active = active[nodes[active] < ends[active]]
    alone = {part: _walk_alone(grid, int(nodes[part]), int(ends[part]), seeds[part], counters[part] + SPAN) for part in active.tolist()}
    for part, edges in alone.items():
        taken[part] += len(edges)
    begins = np.cumsum(taken) - taken
    path = np.empty(int(taken.sum()), np.int64)
    for step, (active, edges) in enumerate(steps):
        path[begins[active] + step] = edges
    for part, edges in alone.items():
        path[begins[part] + SPAN : begins[part] + taken[part]] = edges
    return path, taken


def _walk_alone(grid: Lattices, node: int, end: int, seed: np.uint64, counter: int) -> list[int]:
    """Cut the rest of one long part at random."""
    found = []
    for rest in _random(seed, counter + np.arange(end - node)).tolist():
        if node == end:
            break
        edge, last = int(grid.first[node]), int(grid.first[node + 1]) - 1
        while edge < last and rest > grid.share[edge]:
            rest -= grid.share[edge]
            edge += 1
        found.append(edge)
        node += int(grid.length[edge])
    return found


class _Search:
    """Perturbed best-first search over the cuts of one text.

    All cuts carry Gumbel noise on top of their log chance, and the largest
    sums are wanted. The largest of all comes first. All other cuts leave its
    path at some node; those that leave at the same node form a branch, whose
    largest sum is drawn at once, given that it is below the sum above it.
    The best branch is opened next, which gives its best cut and new branches.
    """

    def __init__(self, grid: Lattices, seed: int, nodes: np.ndarray, ends: np.ndarray):
        self.grid, self.random = grid, np.random.default_rng(seed)
        self.nodes, self.ends = nodes, ends
        self.top = -float(np.log(self.random.standard_exponential()))
        self.paths: list[np.ndarray] = []
        self.marks: list[np.ndarray] = []
        self.logs: list[float] = []
        self.branches: list[tuple[np.ndarray, int]] = []
        self.settled: dict[tuple[int, int], list[int]] = {}

    def add(self, path: np.ndarray, marks: np.ndarray, since: int = 0, settled: list[int] | None = None) -> None:
        """Take in the best cut of a branch that leaves an earlier path at step ``since``.

        ``marks`` has the number of steps up to the end of each part.
        """
        shares = self.grid.share[path]
        logs = np.log(shares)
        before = np.cumsum(logs)
        others = 1 - shares[since:]
        if settled:
            both = [*settled, int(path[since])]
            self.settled[len(self.paths), since] = both
            # Nothing is left once all edges of the node are settled.
            others[0] = 1 - self.grid.share[both].sum() if len(both) < len(self._edges(both[0])) else 0
        with np.errstate(divide="ignore"):
            centres = before[since:] - logs[since:] + np.log(np.maximum(others, 0))
            sums = centres - np.log(np.exp(centres - self.top) + self.random.standard_exponential(len(centres)))
        self.paths.append(path)
        self.marks.append(marks)
        self.logs.append(float(before[-1]))
        self.branches.append((sums, since))

    def descend(self) -> tuple[int, int] | None:
        """The path and step of the best branch, whose sum becomes the new top; None if all cuts are found."""
        tops = [float(sums.max()) for sums, _ in self.branches]
        parent = int(np.argmax(tops))
        self.top = tops[parent]
        if self.top == -np.inf:
            return None
        sums, since = self.branches[parent]
        return parent, since + int(np.argmax(sums))

    def leave(self, parent: int, step: int) -> tuple[int, list[int]]:
        """Draw another edge for a path's step. Also tell which edges there are settled."""
        sums, since = self.branches[parent]
        sums[step - since] = -np.inf
        edge = int(self.paths[parent][step])
        settled = self.settled.get((parent, step), [edge])
        edges = [other for other in self._edges(edge) if other not in settled]
        shares = np.cumsum(self.grid.share[edges])
        return edges[min(int(np.searchsorted(shares, self.random.random() * shares[-1])), len(edges) - 1)], settled

    def _edges(self, edge: int) -> range:
        """All edges that leave the same node."""
        node = int(np.searchsorted(self.grid.first, edge, side="right")) - 1
        return range(int(self.grid.first[node]), int(self.grid.first[node + 1]))


def sample(texts: list[str], seeds: np.ndarray, samples: int, known: Pieces) -> list[list[tuple[np.ndarray, float, float]]]:
    """Distinct cuts of each text: piece ids, log chance and log inclusion chance, best perturbed first."""
    cut = [units(text) for text in texts]
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    distinct = dict.fromkeys(chain.from_iterable(cut))
    places = dict(zip(distinct, range(len(distinct))))
    grid = lattices(list(distinct), known)
    all_units = np.fromiter(map(places.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
    counts = grid.parts[all_units + 1] - grid.parts[all_units]
    borders = np.cumsum(counts)[np.cumsum(sizes)[:-1] - 1]
    searches = []
    for seed, own in zip(seeds, np.split(spread(grid.parts[all_units], counts), borders)):
        searches.append(_Search(grid, int(seed), grid.starts[own], grid.ends[own]))

    # Each round walks the texts' new paths together, from where they leave earlier ones.
    fresh = [(search, None, 0, None, 0) for search in searches]
    for turn in range(samples):
        if turn:
            fresh = []
            for search in searches:
                if (best := search.descend()) is not None:
                    edge, settled = search.leave(*best)
                    part = int(np.searchsorted(search.marks[best[0]], best[1], side="right"))
                    fresh.append((search, best, edge, settled, part))
        if not fresh:
            break
        nodes = [search.nodes[part:] for search, _, _, _, part in fresh]
        counts = np.fromiter(map(len, nodes), np.int64, len(nodes))
        nodes = np.concatenate(nodes)
        heads = np.cumsum(counts) - counts
        for head, (search, best, edge, _, _) in zip(heads, fresh):
            if best:
                node = int(np.searchsorted(grid.first, edge, side="right")) - 1
                nodes[head] = node + grid.length[edge]
        ends = np.concatenate([search.ends[part:] for search, _, _, _, part in fresh])
        # No part takes more steps than it has characters.
        counters = np.cumsum(ends - nodes) - (ends - nodes)
        counters -= np.repeat(counters[heads], counts)
        own_seeds = np.repeat(np.fromiter((search.random.integers(1 << 63) for search, *_ in fresh), np.uint64, len(fresh)), counts)
        path, taken = _walk(grid, nodes, ends, own_seeds, counters)
        steps = np.concatenate(([0], np.cumsum(taken)))
        for head, count, (search, best, edge, settled, part) in zip(heads, counts, fresh):
            tail = path[steps[head] : steps[head + count]]
            marks = steps[head + 1 : head + count + 1] - steps[head]
            if best:
                parent, step = best
                tail = np.concatenate((search.paths[parent][:step], [edge], tail))
                marks = np.concatenate((search.marks[parent][:part], marks + step + 1))
            search.add(tail, marks, best[1] if best else 0, settled)

    found = []
    for search in searches:
        search.descend()
        cuts = []
        for path, log in zip(search.paths, search.logs):
            ids = grid.piece[path]
            if ids.min() < 0:
                ids = np.concatenate([[i] if i >= 0 else known.spelling(chr(-i)) for i in ids.tolist()])
            over = log - search.top
            cuts.append((ids, log, over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 30)))))))
        found.append(cuts)
    return found


def _sample(batches: Iterator[pa.RecordBatch], model: str, samples: int) -> Iterator[pa.RecordBatch]:
    known = pieces(model)
    for batch in batches:
        sizes = np.cumsum([len(text.as_py()) for text in batch.column(2)])
        low = 0
        while low < batch.num_rows:
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + TOGETHER, side="right")))
            part = batch.slice(low, high - low)
            found = sample(part.column(2).to_pylist(), part.column(1).to_numpy().view(np.uint64), samples, known)
            rows = [(row, number, *cut) for row, cuts in enumerate(found) for number, cut in enumerate(cuts, 1)]
            row, number, ids, logs, inclusions = zip(*rows)
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(number, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
                 pa.array(logs, pa.float64()), pa.array(inclusions, pa.float64())],
                names=["doc_key", "sample", "pieces", "log_chance", "log_inclusion"],
            )
            low = high


def sample_segmentations(
    docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", samples: int = 2, seed: int = 0
) -> DataFrame:
    """Sample ``samples`` distinct ways to cut each text into pieces, without replacement.

    ``model`` is the path of a SentencePiece model, known on every executor.
    Returns a row for each text and sample: the key, ``sample`` (from 1),
    ``pieces`` (ids), ``log_chance`` (log of the cut's chance among all cuts
    of the text) and ``log_inclusion`` (log of the chance to be among the
    samples, given the largest perturbed sum that is not).

    The random numbers depend on the row's key and ``seed`` alone. A text
    with fewer cuts gives them all. A null text counts as empty and is cut
    into the blank that precedes each text; null and repeated keys are
    allowed; an empty table gives no rows.
    """
    rows = docs.select(
        F.col(key).alias("doc_key"), F.xxhash64(F.col(key), F.lit(seed)).alias("seed"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    kind = rows.schema["doc_key"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _sample(batches, model, samples),
        f"doc_key {kind}, sample int, pieces array<int>, log_chance double, log_inclusion double",
    ).withColumnRenamed("doc_key", key)


def decode_pieces(segmented: DataFrame, model: str, column: str = "pieces", text: str = "text") -> DataFrame:
    """Replace a column of piece ids by the text that they stand for, without the blank put before each text.

    Null stays null. Bytes that are no UTF-8 become the replacement character.
    """
    # Each byte travels as one Latin-1 character, since a piece may be a part of a character.
    table = F.split(F.lit("\u0100".join(piece.decode("latin-1") for piece in spellings(model))), "\u0100")
    letters = F.array_join(F.transform(column, lambda piece: F.get(table, piece)), "")
    whole = F.make_valid_utf8(F.encode(letters, "ISO-8859-1").cast("string"))
    return segmented.withColumn(text, F.substr(whole, F.lit(2))).drop(column)
