"""Vocabularies of text pieces and the lattices of ways to cut words into them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Added to a piece's rank before its chance is taken as the reciprocal.
FLAT = 10
#: Steps that are taken for many units at once; what is longer goes on alone. No piece may be longer.
SPAN = 48
#: No piece has a blank after another character, or a line feed.
UNIT = re.compile(" +[^ \n]*|\n[^ \n]*")


class Pieces:
    """The pieces of a SentencePiece model, with a chance for each, as a prefix tree.

    A model of merges has ranks instead of chances; they are turned into
    chances by Zipf's law. A character without a piece is written as its
    UTF-8 bytes. Blanks are plain blanks here, and the blank sign itself is an
    ordinary character without a piece.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.bytes = np.zeros(256, np.int64)
        ranked: list[tuple[str, int]] = []
        for at in range(size):
            piece = model.id_to_piece(at)
            if model.is_byte(at):
                self.bytes[int(piece[1:-1], 16)] = at
            elif not (model.is_control(at) or model.is_unknown(at) or model.is_unused(at)):
                ranked.append((piece.replace(SPACE, " "), at))
        ranked.sort(key=lambda item: (-model.get_score(item[1]), item[1]))
        total = sum(1 / (FLAT + rank) for rank in range(size))
        self.byte_chance = 1 / (FLAT + size) / total
        self.letters = np.zeros(0x110000, np.int32)
        states: dict[tuple[int, int], int] = {}
        self.piece, self.chance = [-1], [0.0]
        for rank, (piece, at) in enumerate(ranked):
            state = 0
            for char in piece:
                if not self.letters[ord(char)]:
                    self.letters[ord(char)] = self.letters.max() + 1
                step = (state, int(self.letters[ord(char)]))
                if step not in states:
                    states[step] = len(self.piece)
                    self.piece.append(-1)
                    self.chance.append(0.0)
                state = states[step]
            self.piece[state], self.chance[state] = at, 1 / (FLAT + rank) / total
        self.width = int(self.letters.max()) + 1
        steps = np.array([state * self.width + letter for state, letter in states], np.int64)
        order = np.argsort(steps)
        self.steps, self.targets = steps[order], np.array(list(states.values()), np.int64)[order]
        #: The state behind each first letter; 0 if no piece starts with it.
        self.starts = np.zeros(self.width, np.int64)
        begun = self.steps < self.width
        self.starts[self.steps[begun]] = self.targets[begun]
        self.piece, self.chance = np.array(self.piece), np.array(self.chance)

    def spelling(self, character: str) -> np.ndarray:
        """The pieces of a character's UTF-8 bytes."""
        return self.bytes[list(character.encode("utf-8", "replace"))]


def spellings(path: str) -> list[bytes]:
    """What each piece of a model stands for, in UTF-8; nothing for control signs."""
    model = SentencePieceProcessor(model_file=path)
    found = []
    for at in range(model.vocab_size()):
        piece = model.id_to_piece(at)
        if model.is_byte(at):
            found.append(bytes([int(piece[1:-1], 16)]))
        else:
            silent = model.is_control(at) or model.is_unknown(at) or model.is_unused(at)
            found.append(b"" if silent else piece.replace(SPACE, " ").encode())
    return found


@cache
def pieces(path: str) -> Pieces:
    """The worker's own copy of a model's pieces."""
    return Pieces(path)


def units(text: str) -> list[str]:
    """Cut a text, with a blank put before it, where no piece can reach across."""
    return UNIT.findall(" " + text)


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after another."""
    ends = np.cumsum(count)
    return np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Lattices:
    """All ways to cut some units into pieces.

    Each character of each unit is a node. Unit ``u`` consists of the parts
    from ``parts[u]`` up to ``parts[u + 1]``, which are cut independently:
    no piece reaches from one into the next. Part ``p`` has the nodes from
    ``starts[p]`` up to ``ends[p]``. The edges from node ``n`` are
    ``first[n]`` up to ``first[n + 1]``, the longest piece first. ``share`` is
    the chance of an edge, given that the cut passes its node and ends with
    the part. ``piece`` is negative for a character written as several bytes.
    """

    parts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    share: np.ndarray


def lattices(distinct: list[str], known: Pieces) -> Lattices:
    """Build the lattices of distinct units together, level by level."""
    points = np.frombuffer("".join(distinct).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(points))
    letters = known.letters[points].astype(np.int64)
    found = []
    nodes, depth = np.arange(len(points)), 0
    while len(nodes):
        if depth:
            step = state * known.width + letters[nodes + depth]
            at = np.minimum(np.searchsorted(known.steps, step), len(known.steps) - 1)
            state = np.where(known.steps[at] == step, known.targets[at], 0)
        else:
            state = known.starts[letters]
        there = state > 0
        nodes, state, depth = nodes[there], state[there], depth + 1
        whole = known.piece[state] >= 0
        if depth == 1:
            alone = np.ones(len(points), bool)
            alone[nodes[whole]] = False
            spelt = np.flatnonzero(alone)
            width = 1 + (points[spelt] > 0x7F).astype(np.int64) + (points[spelt] > 0x7FF) + (points[spelt] > 0xFFFF)
            codes = np.where(width == 1, known.bytes[points[spelt] & 0x7F], -points[spelt].astype(np.int64))
            found.append((spelt, 1, codes, known.byte_chance**width))
        found.append((nodes[whole], depth, known.piece[state[whole]], known.chance[state[whole]]))
        more = left[nodes] > depth
        nodes, state = nodes[more], state[more]
    degree = np.zeros(len(points), np.int64)
    for sources, *_ in found:
        degree[sources] += 1
    first = np.concatenate(([0], np.cumsum(degree)))
    length, piece, chance = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64), np.empty(first[-1])
    free = first[1:].copy()
    for sources, depth, codes, chances in found:
        free[sources] -= 1
        places = free[sources]
        length[places], piece[places], chance[places] = depth, codes, chances
    # All cuts pass a node that no piece spans, so the way from there on makes no difference before it.
    sources = np.repeat(np.arange(len(points)), degree)
    spanned = np.bincount(sources + 1, minlength=len(points) + 1) - np.bincount(sources + length, minlength=len(points) + 1)
    passed = np.cumsum(spanned)[:-1] == 0
    stops = np.append(np.flatnonzero(passed), len(points))
    left = np.repeat(stops[1:], np.diff(stops)) - np.arange(len(points))
    # The chance to get from a node to the next such node, nearest nodes first.
    onward = np.ones(len(points) + 1)
    order = np.argsort(np.minimum(left, SPAN + 1).astype(np.uint8), kind="stable")
    for nodes in np.split(order, np.cumsum(np.bincount(np.minimum(left, SPAN + 1), minlength=SPAN + 2)[1:-1])):
        if not len(nodes) or left[nodes[0]] > SPAN:
            continue
        edges = spread(first[nodes], degree[nodes])
        targets = np.repeat(nodes, degree[nodes]) + length[edges]
        chance[edges] *= np.where(length[edges] == left[nodes[0]], 1.0, onward[targets])
        onward[nodes] = np.add.reduceat(chance[edges], np.cumsum(degree[nodes]) - degree[nodes])
    chance /= np.repeat(onward[:-1], degree)
    _carry_on(np.flatnonzero(left > SPAN)[::-1], left, first, length, chance, onward)
    # Short units stay whole, as many small parts take longer.
    heads = passed & np.repeat(sizes > SPAN, sizes)
    heads[ends - sizes] = True
    starts = np.append(np.flatnonzero(heads), len(points))
    return Lattices(np.searchsorted(starts, np.append(0, ends)), starts[:-1], starts[1:], first, length, piece, chance)


def _carry_on(nodes: np.ndarray, left: np.ndarray, first: np.ndarray, length: np.ndarray, chance: np.ndarray, onward: np.ndarray) -> None:
    """Turn the chances of edges into shares at nodes far from the next stop, the last node first.

    Only ratios between neighbouring nodes are kept, as the chances
    themselves vanish over thousands of characters.
    """
    longest = int(length.max(initial=0))
    for node in nodes.tolist():
        if left[node] == SPAN + 1:
            ahead = onward[node + 1 : node + 1 + longest].tolist()
        edges = slice(first[node], first[node + 1])
        ways = [part * ahead[size - 1] for part, size in zip(chance[edges].tolist(), length[edges].tolist())]
        total = sum(ways)
        chance[edges] = [way / total for way in ways]
        ahead = [1.0, *(other / total for other in ahead[:-1])]
