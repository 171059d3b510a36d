"""The conversation trie against prefixes that are listed one by one."""

import hashlib
import random

import numpy as np
import pytest

from behaviorhour.llm import prefix_trie
from behaviorhour.llm.prefix_trie import DoubleArray

KINDS = "conv_id long, turn long, role string, text string"


def slow_trie(convs):
    """All nodes, by brute force over the prefixes of ``{id: [(role, text), ...]}``."""
    nodes = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    found = []
    for prefix, members in nodes.items():
        below = [other for other in nodes if other[: len(prefix)] == prefix]
        children = [other for other in below if len(other) == len(prefix) + 1]
        leaves = [leaf for leaf in below if not any(len(o) == len(leaf) + 1 and o[:-1] == leaf for o in below)]
        saved = sum((len(nodes[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(prefix))
        parent = min(nodes[prefix[:-1]]) if prefix else None
        found.append((min(members), len(prefix), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def trie_of(spark, convs):
    rows = [(c, i, role or None, text or None) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, KINDS).selectExpr("*", "'mine' AS path", "1 AS n")
    members = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    return sorted((tuple(row) for row in prefix_trie.prefix_trie(turns.repartition(3), members).collect()), key=str)


def made_up(many, seed):
    """Made-up conversations with common beginnings, copies, odd texts and some without turns."""
    draw = random.Random(seed)
    texts = ["", "hi", "hello there", "漢字", "x" * 3000]
    return {
        draw.randrange(5) * 10_000 + i: [(draw.choice(["user", ""]), draw.choice(texts[: 2 + depth])) for depth in range(draw.choice([0, 1, 2, 3, 3, 4]))]
        for i in range(many)
    }


@pytest.mark.parametrize("many", [1, 150])
def test_trie_matches_brute_force(spark, many):
    convs = made_up(many, many)
    assert trie_of(spark, convs) == slow_trie(convs)


def test_nodes_that_lie_in_several_shards(spark):
    # Beginnings that all share, then so many different turns that several shards are needed.
    convs = {i: [("user", "hi"), ("assistant", f"{i % 3}"), ("user", f"{i // 2}")] for i in range(9000)}
    convs |= {9000 + i: [("user", "hi"), ("assistant", "1")][:i] for i in range(3)}
    found = trie_of(spark, convs)
    nodes = {(row[0], row[1]): row for row in found}
    assert len(nodes) == len(found) == 5 + len({(i % 3, i // 2) for i in range(9000)})
    assert nodes[0, 0][2:6] == (None, 9003, 1, len(found) - 5)
    assert nodes[0, 1][2:5] == (0, 9002, 3)
    assert [nodes[i, 2][2:5] for i in range(3)] == [(0, 3000, 3000), (0, 3001, 3000), (0, 3000, 3000)]
    own = sum((row[3] - 1) * n for row in found for n in [(0, 2, 1)[row[1]] if row[1] < 3 else 0])
    assert nodes[0, 0][6] == own
    assert nodes[1, 2][7] == hashlib.sha256(b"9002").hexdigest()
    assert {row[2] for row in found if row[1] == 3} == {0, 1, 2}


def test_no_conversation(spark):
    turns = spark.createDataFrame([(None, 1, "user", "made up, without a conversation")], KINDS)
    assert prefix_trie.prefix_trie(turns).count() == 0


def test_double_array_keeps_children_apart():
    draw, trie, known = random.Random(2), DoubleArray(), {}
    nodes = [0]
    for _ in range(400):
        node = nodes.pop(draw.randrange(len(nodes)))
        children = np.array(sorted(draw.sample(range(500), draw.choice([1, 1, 2, 9]))))
        trie.add(node, children)
        found = trie.step(np.full(len(children), node), children)
        known[node] = found
        nodes += found.tolist()
    places = np.concatenate(list(known.values()))
    assert len(set(places.tolist())) == len(places)
    assert all((trie.check[found] == node).all() for node, found in known.items())
    assert trie.end < 3 * len(places)
