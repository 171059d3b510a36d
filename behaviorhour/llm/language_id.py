"""Language identification with rank-order n-gram profiles."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from behaviorhour.llm.staging import unused_name

UNKNOWN = "und"
#: Bits of one letter in an n-gram's code; a code holds up to three letters.
LETTER_BITS = 21
#: N-grams of one language that are gathered before equal ones are merged.
GATHERED = 1 << 21


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)), np.uint32, sys.maxunicode + 1)


def ngrams(text: str) -> np.ndarray:
    """Codes of all runs of one to three letters in the lower-cased text.

    A word's neighbours count as a blank letter, so runs of two and three also
    tell how words begin and end. No run crosses from one word to the next.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[points].astype(np.int64)
    letters = letters[np.concatenate(([True], (letters[1:] | letters[:-1]) != 0))]
    if len(letters) < 3:
        return np.empty(0, np.int64)
    pairs = letters[:-1] << LETTER_BITS | letters[1:]
    triples = pairs[:-1] << LETTER_BITS | letters[2:]
    return np.concatenate((letters[letters > 0], pairs, triples[letters[1:-1] > 0]))


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    fresh: dict[str, list[np.ndarray]] = {}
    waiting: Counter[str] = Counter()

    def settle(lang: str) -> None:
        del waiting[lang]
        codes, counts = np.unique(np.concatenate(fresh.pop(lang)), return_counts=True)
        old = totals.get(lang)
        totals[lang] = _merged([old[0], codes], [old[1], counts]) if old else (codes, counts)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = ngrams(text.as_py())
            fresh.setdefault(lang, []).append(found)
            waiting[lang] += len(found)
            if waiting[lang] > GATHERED:
                settle(lang)
    for lang in list(fresh):
        settle(lang)
    for lang, (codes, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts, pa.int64())],
            names=["lang", "code", "n"],
        )


@dataclass(frozen=True)
class Profiles:
    """The most frequent n-grams of each language, by rank."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1."""
        found = ngrams(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        found.sort()
        starts = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
        counts = np.diff(np.append(starts, len(found)))
        if len(starts) > self.size:
            least = np.partition(counts, -self.size)[-self.size]
            starts, counts = starts[counts >= least], counts[counts >= least]
        top = found[starts[np.argsort(-counts, kind="stable")[: self.size]]]
        place = np.minimum(np.searchsorted(self.codes, top), len(self.codes) - 1)
        known = self.codes[place] == top
        ranks = self.ranks[:, place[known]]
        out = np.where(ranks < self.size, np.abs(ranks - np.flatnonzero(known)), self.size).sum(axis=1)
        distance = (out + self.size * int((~known).sum())) / (self.size * len(top))
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best])


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = 300) -> Profiles:
    """Learn each language's ``size`` most frequent n-grams from all labelled rows.

    Rows without a language or text are left out. N-grams with equal counts
    rank by code. Only the profiles themselves, ``size`` rows for each
    language, reach the driver.
    """
    counts = (
        docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_count, "lang string, code long, n long")
        .groupBy("lang", "code").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).collect()
    languages = sorted({row.lang for row in rows})
    codes = np.unique(np.array([row.code for row in rows], np.int64))
    ranks = np.full((len(languages), len(codes)), size, np.int64)
    for row in rows:
        ranks[languages.index(row.lang), np.searchsorted(codes, row.code)] = row.place - 1
    return Profiles(languages, codes, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the rows of ``docs``.

    A document's n-grams are ranked by frequency, its ``profiles.size`` most
    frequent ones are compared with each profile, and the language with the
    smallest sum of rank differences wins. An n-gram that a profile lacks
    costs ``profiles.size``. The score is 1 for equal rankings and 0 for
    nothing in common. On a tie, the language that sorts first wins.

    A null text and a text without letters get ``und`` and the score 0. The
    result has the input's columns; ``lang_pred`` and ``score`` replace
    columns of those names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        return pd.DataFrame([known.identify(t or "") for t in texts], columns=["lang_pred", "score"])

    found = unused_name(docs, "found")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    judged = docs.withColumn(found, nearest(F.coalesce(F.col(text), F.lit(""))))
    return judged.select(*kept, f"{found}.lang_pred", f"{found}.score")
