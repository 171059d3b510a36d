"""Licence labels against a word-by-word reading."""

import random
import re

from behaviorhour.llm.license_scan import NOTICES, scan_licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def read_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_base(text):
    words = read_words(text)
    hits = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))


def scanned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'mine' AS row", "1 AS words")
    return {row.doc_id: row for row in scan_licenses(docs.repartition(3), PHRASES).collect()}


def test_phrases_are_counted_as_read(spark):
    draw = random.Random(3)
    parts = ["MIT", "License", "license", "apache", "General", "public", "the", "é", "42", "mit-license", "GENERAL  PUBLIC\nLICENSE"]
    texts = [draw.choice(["", " ", "(", "#\t"]).join(["", *(f" {draw.choice(parts)}" for _ in range(draw.randrange(40)))]) for _ in range(60)]
    texts += [None, "", " .,\n", "mit license " * 3000, "\x00mit\x7flicense", "MİT license", "mit license"]
    found = scanned(spark, texts)
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == slow_base(text)
        assert set(filter(None, row.base_labels.split(","))) <= set(filter(None, row.labels.split(",")))
        assert 0 <= row.score <= 1


def test_every_notice_is_found_in_other_text(spark):
    texts = [f"Made-up words before it.\n# {notice.text.upper()}.\nAnd others behind it." for notice in NOTICES]
    found = scanned(spark, texts)
    for i, notice in enumerate(NOTICES):
        assert notice.label in found[i].labels.split(",")
        assert found[i].score > 0.99


def test_words_out_of_place_or_a_changed_phrase_give_no_label(spark):
    mit = next(notice.text for notice in NOTICES if notice.text.startswith("Permission is"))
    shuffled = mit.split()
    random.Random(1).shuffle(shuffled)
    found = scanned(spark, [
        " ".join(shuffled),
        mit.replace("documentation files", "documentation pages"),
        "The committee granted permission to copy its files; the software has documentation.",
        "cc by post, licensed under nc",
    ])
    assert {row.labels for row in found.values()} == {""}
    assert {row.score for row in found.values()} == {0.0}


def test_odd_rows(spark, odd_docs):
    assert scan_licenses(odd_docs, PHRASES).count() == odd_docs.count()
    assert scan_licenses(odd_docs.limit(0), PHRASES).count() == 0
