"""Merkle proofs against a tree built by hand from the rule."""

import hashlib

import pytest

from behaviorhour.llm.merkle import addresses, verify_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def rise(nodes, paths):
    """The root over some nodes; adds each member's siblings to its path."""
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            for at, other in ((0, 1), (1, 0)):
                if len(pair) == 2:
                    for member in groups[i + at]:
                        paths[member].append(pair[other])
            above.append(digest(*pair))
            merged.append(sum(groups[i : i + 2], []))
        nodes, groups = above, merged
    return nodes[0]


def slow_proofs(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots, inner = [], {}
    for lang in langs:
        members = sorted(by_lang[lang], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        paths = [[] for _ in members]
        subroots.append(rise([leaf(row) for row in members], paths))
        inner[lang] = list(zip(members, paths))
    outer = [[] for _ in langs]
    root = rise(subroots, outer)
    return [
        (row[0], leaf(row), subroot, root, digest(*path, *up))
        for lang, subroot, up in zip(langs, subroots, outer) for row, path in inner[lang]
    ]


def rows_of(spark, rows, changed=()):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    return docs.selectExpr("*", "'mine' AS place", "'mine' AS tree", f"n_chars + int(coalesce(doc_id IN ({', '.join(map(str, changed or [-1]))}), false)) AS got")


@pytest.mark.parametrize("many", [1, 2, 7, 2500])
def test_proofs_match_the_rule(spark, many):
    # Made-up rows; with 2500 rows one group spans several stored blocks and ends in a single node.
    rows = [(i * 3, "s", "en", i, f"text {i}") for i in range(many)]
    rows += [(1, None, None, None, None), (4, "", "é", 0, ""), (5, "x", "z", 1, "漢字"), (5, "x", "z", 2, "again"), (None, "x", "z", 3, "no key")][: many // 2]
    changed = {row[0] for row in rows[::5] if row[0] is not None}
    found = verify_rows(rows_of(spark, rows, changed).repartition(3), COLUMNS, [*COLUMNS[:3], "got", "text"]).collect()
    assert sorted((str(r.doc_id), *r[1:5]) for r in found) == sorted((str(r[0]), *r[1:]) for r in slow_proofs(rows))
    touched = {row[0] for row in rows if row[0] in changed and row[3] is not None}
    for row in found:
        assert row.verified == (row.folded_root == row.root) == (row.doc_id not in touched)


def test_empty_table(spark):
    assert verify_rows(rows_of(spark, [(1, "s", "en", 1, "x")]).limit(0), COLUMNS, COLUMNS).count() == 0


def test_layout_keeps_subtrees_together():
    for levels in range(1, 12):
        assert sorted(addresses(levels)) == list(range(2**levels - 1))
    # Four levels: the upper two, then four trees of two levels each.
    assert addresses(4).tolist() == [0, 1, 2, 3, 6, 9, 12, 4, 5, 7, 8, 10, 11, 13, 14]
