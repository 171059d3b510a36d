"""Finding licence notices in texts by the positions of their rare words.

All work is done by Spark's own expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from behaviorhour.llm.staging import staged

#: Words are runs of digits, a-z and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of notices that are no help in telling them apart.
COMMON = frozenset(
    "a and any are as can following for free in into is it of or other person provided that the this to under use used with without you".split()
)
#: Rare words by which a notice is looked up.
RARE = 6
#: Share of these words' weight that must stand in place.
IN_PLACE = 0.6


@dataclass(frozen=True)
class Notice:
    """A sentence by which a text states its licence, and phrases in it that must not differ."""

    label: str
    text: str
    phrases: Sequence[str]


#: Usual licence notices.
NOTICES = (
    Notice("agpl", "under the terms of the GNU Affero General Public License", ["gnu affero general public license"]),
    Notice("apache", "Licensed under the Apache License, Version 2.0", ["apache license version"]),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ["binary forms", "conditions"],
    ),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    Notice("cc-by-nc", "under a Creative Commons Attribution-NonCommercial 4.0 International License", ["creative commons attribution noncommercial"]),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    Notice("cc-by-sa", "under a Creative Commons Attribution-ShareAlike 4.0 International License", ["creative commons attribution sharealike"]),
    Notice("epl", "made available under the terms of the Eclipse Public License", ["eclipse public license"]),
    Notice("gpl", "licensed under the GNU General Public License", ["gnu general public license"]),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ["permission", "hereby granted"],
    ),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License", ["gnu lesser general public license"]),
    Notice("mit", "Released under the MIT License", ["mit license"]),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        ["hereby granted", "associated documentation files"],
    ),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", ["mozilla public license"]),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ["unencumbered software", "public domain"]),
)


def lower_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def phrase_places(found: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one behind the other; ``found`` has at least all places of these words, in order."""
    def start(word: Column, i: Column) -> Column:
        fits = F.lit(True)
        for j, expected in enumerate(phrase.split()):
            other = word if j == 0 else F.get(found, i + j)
            fits = fits & (other["word"] == expected) & (other["at"] == word["at"] + j)
        return F.when(fits, word["at"])

    return F.array_compact(F.transform(found, start))


def _as_terms(phrase: str) -> Column:
    """The places of a phrase as terms of their own, told from words by a blank in front."""
    return F.transform(phrase_places(F.col("found"), phrase), lambda at: F.struct(at.alias("at"), F.lit(f" {phrase}").alias("word")))


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _place(words: list[str], phrase: str) -> int:
    """Where a phrase stands in its notice."""
    part = phrase.split()
    return next(i for i in range(len(words)) if words[i : i + len(part)] == part)


def _index(spark: SparkSession, notices: Sequence[Notice], documents: int, holders: Mapping[str, int]) -> DataFrame:
    """Postings of each notice's rarest words, and of its phrases: at which place in which notice, and what they weigh.

    ``holders`` is the number of documents that have a word.
    """
    postings = []
    for number, notice in enumerate(notices):
        words = _words(notice.text)
        weights = {word: math.log((documents + 1) / (holders.get(word, 0) + 1)) + 1 for word in words if word not in COMMON and not word.isdigit()}
        rare = sorted(weights, key=lambda word: (-weights[word], word))[:RARE]
        total = sum(weights[word] for word in rare)
        for word in rare:
            # A word that comes twice is looked up by its first place.
            postings.append({"term": word, "notice": number, "ahead": words.index(word), "share": weights[word] / total, "phrase": 0})
        for phrase in notice.phrases:
            postings.append({"term": f" {phrase}", "notice": number, "ahead": _place(words, phrase), "share": 0.0, "phrase": 1})
    kind = "array<struct<term: string, notice: int, ahead: int, share: double, phrase: int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(postings)), kind)))


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str], notices: Sequence[Notice] = NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Label texts by the licences that they state.

    ``phrases`` maps phrases such as ``mit license`` to labels, which hold
    wherever the phrase stands. Beyond these, each notice is looked up by its
    words that the fewest documents have. Words that agree on where the notice
    begins, and have most of its words' weight, make it likely; all its phrases
    must then stand at their places in it.

    Returns one row per input row: the key, ``n_words``, ``n_base`` (places of
    all phrases), ``first_word`` and ``last_word`` (where the first and the last
    of them begin, in words from 0; else null), ``base_labels`` and ``labels``
    (by phrases, and by notices too: distinct, sorted, joined by commas; else
    empty) and ``score`` (the share of a notice's weight that is in place, of
    the surest one; 0 if there is none).

    A null text counts as empty. Rows that repeat a key are scanned like any
    other, and so are those without a key. An empty table gives an empty result.
    """
    known = {word for notice in notices for word in _words(notice.text) if word not in COMMON and not word.isdigit()}
    known |= {word for phrase in (*phrases, *(p for notice in notices for p in notice.phrases)) for word in phrase.split()}
    words = docs.select(F.col(key).alias("doc_key"), lower_words(F.col(text)).alias("words"))
    rows = staged(
        words.select(
            "doc_key",
            F.size("words").cast("long").alias("n_words"),
            F.array_compact(F.transform(
                "words", lambda word, at: F.when(word.isin(sorted(known)), F.struct(at.alias("at"), word.alias("word")))
            )).alias("found"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "licence-words",
    )
    stated = rows.where(F.size("found") > 0)
    seen = stated.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count().collect()
    index = _index(docs.sparkSession, notices, rows.count(), {row["word"]: row["count"] for row in seen})

    verified = sorted({phrase for notice in notices for phrase in notice.phrases})
    terms = stated.select("row", F.inline(F.concat("found", *[_as_terms(phrase) for phrase in verified])))
    demanded = F.create_map(*[F.lit(v) for i, notice in enumerate(notices) for v in (i, len(notice.phrases))])
    labels = F.create_map(*[F.lit(v) for i, notice in enumerate(notices) for v in (i, notice.label)])
    likely = (
        terms.join(F.broadcast(index), F.col("word") == F.col("term"))
        .groupBy("row", "notice", (F.col("at") - F.col("ahead")).alias("begin"))
        .agg(F.sum("share").alias("share"), F.sum("phrase").alias("phrases"))
        .where((F.col("share") >= IN_PLACE) & (F.col("phrases") == demanded[F.col("notice")]))
        .groupBy("row").agg(F.collect_set(labels[F.col("notice")]).alias("more"), F.max("share").alias("score"))
    )

    places = {phrase: phrase_places(F.col("found"), phrase) for phrase in phrases}
    base = rows.select("row", "doc_key", "n_words", *[places[phrase].alias(f"phrase_{i}") for i, phrase in enumerate(phrases)])
    every = [F.col(f"phrase_{i}") for i in range(len(phrases))]
    own = F.array_compact(F.array(*[F.when(F.size(at) > 0, F.lit(label)) for at, label in zip(every, phrases.values())]))
    found = base.join(likely, "row", "left").withColumns({"places": F.concat(*every), "own": F.array_distinct(own)})
    return found.select(
        F.col("doc_key").alias(key),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.sort_array("own"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("own", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
