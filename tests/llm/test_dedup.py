"""Exact, SimHash, line and embedding deduplication against brute force."""

import random

import numpy as np
import pytest
import xxhash

from behaviorhour.llm import simhash
from behaviorhour.llm.components import connected_components
from behaviorhour.llm.exact_dedup import exact_duplicates
from behaviorhour.llm.line_templates import drop_recurring_lines
from behaviorhour.llm.vector_dedup import near_vectors


def components(nodes, links):
    """Smallest node reachable from each, by repeated relaxation."""
    lowest = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (5, None), (59, 2)]
    edges = spark.createDataFrame(links, "a long, b long")
    got = {row.node: row.component for row in connected_components(edges).collect()}
    known = [(a, b) for a, b in links if b is not None]
    expected = components({n for link in known for n in link}, known)
    assert got == {node: low for node, low in expected.items() if node != low}
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_exact_duplicates(spark, counters):
    texts = ["hot"] * 40 + ["warm"] * 9 + ["warm "] * 2 + [None, "", "Hot", "é", "e\u0301"]
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), counters=counters)
    for row in found.collect():
        same = [i for i, text in enumerate(texts) if (text or "") == (texts[row.doc_id] or "")]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
    assert found.count() == len(texts)


def test_exact_duplicates_of_odd_rows(odd_docs):
    rows = exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {row.doc_id: row.keep_id for row in rows if row.doc_id in (1, 3, 4)} == {1: 2, 3: 4, 4: 4}
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [word for word in words if word]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ("", " \n", "One", "one TWO", "a b c", "A b\tc\x0bd  e a b c d e", "Été é\u00a0x y z w"):
        assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("bucket", [0, 2, 200])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_all_near_fingerprints(spark, bucket, distance):
    rng = random.Random(distance)
    bits = {0, 1, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        start = rng.getrandbits(64)
        for _ in range(8):
            bits.add(start)
            for _ in range(rng.randint(1, 3)):
                start ^= 1 << rng.randrange(64)
    bits = sorted(bits)
    prints = spark.createDataFrame([(b - (b >> 63 << 64), i) for i, b in enumerate(bits)], "bits long, node long")
    found = [(row.a, row.b) for row in simhash.near_links(prints, distance, bucket=bucket).collect()]
    near = [(i, j) for i, a in enumerate(bits) for j, b in enumerate(bits[:i]) if (a ^ b).bit_count() <= distance]
    assert components(range(len(bits)), found) == components(range(len(bits)), near)
    with pytest.raises(ValueError):
        simhash.near_links(prints, 3)


def test_simhash_groups_of_odd_rows(odd_docs):
    rows = {row.doc_id: row for row in simhash.simhash_groups(odd_docs).where("doc_id IS NOT NULL").collect()}
    assert rows[2].component_id == 1 and rows[3].fingerprint == "0" * 16
    assert {rows[i].component_id for i in (3, 4, 5)} == {3}
    assert simhash.simhash_groups(odd_docs.limit(0)).count() == 0


def test_recurring_lines_go_from_all_documents_but_one(spark):
    notice = "Copyright 20{} by the made up company of this test"
    rows = [(i, f"Own line number {'abcdefgh'[i]} of this text only\n{notice.format(i)}\nshort") for i in range(6)]
    docs = spark.createDataFrame([*rows, (6, "Nothing here recurs in any other text"), (7, None)], "doc_id long, text string")
    found = {row.doc_id: row for row in drop_recurring_lines(docs, dropped="gone").collect()}
    assert found[0].text == rows[0][1] and found[0].gone == 0
    assert all(not {notice.format(i), "short"} & set(found[i].text.split("\n")) for i in range(1, 6))
    assert found[6].text == "Nothing here recurs in any other text" and found[7].text is None
    assert all(row.text is None or "\n" in row.text or row.doc_id == 6 or row.gone for row in found.values())


def test_unrelated_lines_with_the_same_opening_stay(spark):
    lines = ["At the end of the day we left", "At the end of the road they met", "At the end of the story she smiled"]
    rows = [(i, f"{line}\nand {line} as the others had done long before that") for i, line in enumerate(lines)]
    assert dict(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == dict(rows)
    # A name may vary where the rest of a longer line is the same.
    notice = "Copyright by {} of this made up test and all rights in it are reserved"
    rows = [(i, notice.format(name)) for i, name in enumerate(["Ada", "Bo", "Cy", "Di"])]
    found = dict(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == {0: rows[0][1], 1: "", 2: "", 3: ""}


def slow_alike(a, b, part):
    """Whether two lines agree but for one third of what follows their first two words."""
    a, b = a.split(), b.split()
    rest = len(a) - 2
    if len(a) != len(b):
        return False
    varying = range(2 + rest * part // 3, 2 + rest * (part + 1) // 3) if rest >= 10 else ()
    return all(x == y or i in varying for i, (x, y) in enumerate(zip(a, b)))


def test_lines_match_pairwise_comparison(spark):
    draw = random.Random(12)
    forms = [[f"w{chr(97 + f)}{chr(97 + i)}" for i in range(n)] for f, n in enumerate([5, 9, 12, 13, 18, 18])]
    rows = []
    for i in range(60):
        line = list(draw.choice(forms))
        for _ in range(draw.choice([0, 1, 2, 3])):
            line[draw.randrange(len(line))] = draw.choice(["red", "green"])
        rows.append((i, " ".join(line)))
    found = dict(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    for i, line in rows:
        groups = [[j for j, other in rows if slow_alike(line, other, part)] for part in range(3)]
        gone = any(len(group) >= 3 and min(group) != i for group in groups)
        assert found[i] == ("" if gone else line)
    assert 5 < sum(not text for text in found.values()) < 55


def test_long_lines_go_from_the_second_document_on(spark):
    passage = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(1, f"first\n{passage}"), (2, f"{passage}\nsecond"), (3, f"third\n{passage} and more"), (4, "a line that two documents share"),
            (5, "a line that two documents share")]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(found.collect()) == {**dict(rows), 2: "second"}


def test_short_lines_recur_as_a_whole(spark):
    rows = [(i, f"Read more\n\nPage 12\nPage {i}\n3 4 5 6 7 8 9 {i}") for i in range(4)]
    found = dict(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == {0: rows[0][1]} | {i: f"\nPage {i}\n3 4 5 6 7 8 9 {i}" for i in range(1, 4)}


def test_lines_of_odd_rows(odd_docs):
    found = drop_recurring_lines(odd_docs)
    assert found.columns == odd_docs.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, odd_docs.collect()))
    assert drop_recurring_lines(odd_docs.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for label in (1, 2, None):
        centres = rng.normal(size=(12, 8))
        for centre in centres:
            for noise in (0, 0.05, 0.2, 0.25, 0.3):
                rows.append((len(rows), (centre + rng.normal(size=8) * noise).tolist(), label))
    rows += [(1000, rows[0][1], 1), (1001, [2 * x for x in rows[0][1]], 1), (1002, None, 1), (1003, [0.0] * 8, 1),
             (1004, [float("nan")] * 8, 1), (1005, [None] * 8, 1), (1006, [1.0], 1), (1007, [], 2), (1008, [float("inf")] * 8, 2)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:-7] if label}
    links = [(a, b) for a, (u, k) in usable.items() for b, (v, m) in usable.items() if a < b and k == m and u @ v >= 0.93]
    lowest = components([i for i, *_ in rows], links)
    for row in found.collect():
        assert row.n_links == sum(row.vec_id in link for link in links)
        assert (row.component_id, row.kept) == (lowest[row.vec_id], lowest[row.vec_id] == row.vec_id)
    assert found.count() == len(rows) and links


def test_near_vectors_of_repeated_keys_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.99, 0.01], 1), (None, [0.0, 1.0], 1), (3, [0.0, 2.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(near_vectors(vectors).collect(), key=str)
    assert [(row.vec_id, row.n_links, row.component_id) for row in found if row.vec_id in (1, 2)] == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert len(found) == len(rows) and near_vectors(vectors.limit(0)).count() == 0


def test_blocks_of_vectors_meet(spark, monkeypatch):
    monkeypatch.setattr("behaviorhour.llm.vector_dedup.BLOCK", 7)
    test_near_vectors_equal_brute_force(spark)
