"""Removal of lines whose template recurs across documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.staging import staged, unused_name

#: Leading tokens that a line shares with its template, besides the number of tokens.
LEADING = 2
#: Fixed tokens that a template needs; a line with fewer is compared as a whole.
FIXED = 3
#: Parts of a line behind its leading tokens, of which one may vary.
SECTIONS = 3
#: Tokens behind the leading ones from which a line may vary; of shorter lines, only tokens with a digit may.
VARYING = 10
#: Tokens from which a line is long: two documents do not share one by chance.
LONG = 20
VARIABLE = b"*"
_WITH_DIGIT = re.compile(rb"[^\s\d]*\d\S*")


def whole(line: bytes) -> bytes:
    """Digest of all tokens of a line, digits included."""
    return xxhash.xxh3_128_digest(b" ".join([b"whole", *line.split()]))


def templates(line: bytes) -> list[bytes]:
    """Digests of the templates that a line belongs to, or none if it is blank.

    A line descends a tree of fixed depth: by its number of tokens, then by
    its first tokens. Tokens with a digit are variable. Within a leaf, lines
    are alike if all other tokens agree but for one of ``SECTIONS`` equal parts
    of the line. So each part in turn is left out, and lines that meet without it
    share at least two thirds of their tokens. Of shorter lines, no part may vary.
    If too few tokens are fixed, the template is the whole line, digits included.
    """
    tokens = _WITH_DIGIT.sub(VARIABLE, line).split()
    head, tail = tokens[:LEADING], tokens[LEADING:]
    if len(tail) < VARYING:
        forms = [(b"all", tail)]
    else:
        cuts = [len(tail) * i // SECTIONS for i in range(SECTIONS + 1)]
        forms = [(b"without %d" % i, tail[: cuts[i]] + tail[cuts[i + 1] :]) for i in range(SECTIONS)]
    found = [
        xxhash.xxh3_128_digest(b" ".join([b"%d" % len(tokens), form, *head, *fixed]))
        for form, fixed in forms
        if sum(token != VARIABLE for token in (*head, *fixed)) >= FIXED
    ]
    return found or ([whole(line)] if tokens else [])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document and template, the numbers of the lines that belong to it.

    A long line also has its whole text as a template, marked as ``long_copy``.
    """
    for batch in batches:
        rows, digests, copies, numbers = [], [], [], []
        for row, text in enumerate(batch.column(2)):
            found: dict[bytes, list[int]] = {}
            long: dict[bytes, list[int]] = {}
            for number, line in enumerate(text.as_py().split(b"\n")):
                for digest in templates(line):
                    found.setdefault(digest, []).append(number)
                if len(line.split(None, LONG - 1)) == LONG:
                    long.setdefault(whole(line), []).append(number)
            rows += [row] * (len(found) + len(long))
            digests += [*found, *long]
            copies += [False] * len(found) + [True] * len(long)
            numbers += [*found.values(), *long.values()]
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(at),
                batch.column(1).take(at),
                pa.array(digests, pa.binary()),
                pa.array(copies, pa.bool_()),
                pa.array(numbers, pa.list_(pa.int32())),
            ],
            names=["doc_key", "text_hash", "template", "long_copy", "lines"],
        )


def drop_recurring_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 3, dropped: str | None = None
) -> DataFrame:
    """Drop lines whose template occurs in at least ``documents`` documents.

    Long lines that are the same, word for word, go from the second document on.
    The document with the smallest key keeps its lines, so that no passage
    vanishes altogether; all others lose theirs. A document keeps its other
    lines as they are, in order, even if none is left. Returns the input's
    rows and columns with the shortened text, and with ``dropped`` a column of
    that name with the number of lines taken out.

    Blank lines always stay. A null or empty text stays as it is. Rows that repeat a key count as
    documents of their own. A null key sorts before all others. An empty
    table gives an empty result.
    """
    mark, gone = unused_name(docs, "text_hash"), unused_name(docs, "gone")
    hashed = F.xxhash64(F.col(text))
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("doc_key"), hashed.alias("text_hash"), F.col(text).cast("binary").alias("text")
    )
    kind = rows.schema["doc_key"].dataType.simpleString()
    parsed = staged(
        rows.mapInArrow(_parse, f"doc_key {kind}, text_hash long, template binary, long_copy boolean, lines array<int>"),
        "templates",
    )
    recurring = (
        parsed.groupBy("template", "long_copy")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_key", "text_hash")).alias("home"))
        .where((F.col("n") >= documents) | (F.col("long_copy") & (F.col("n") >= 2)))
        .drop("long_copy")
    )
    lost = (
        parsed.join(recurring, "template")
        .where(~F.struct("doc_key", "text_hash").eqNullSafe(F.col("home")))
        .groupBy("doc_key", "text_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))
        .select(F.col("doc_key").alias("lost_key"), F.col("text_hash").alias(mark), F.col("lines").alias(gone))
    )
    found = docs.withColumn(mark, hashed).alias("docs").join(
        lost.alias("lost"),
        F.col(f"docs.{key}").eqNullSafe(F.col("lost.lost_key")) & (F.col(f"docs.{mark}") == F.col(f"lost.{mark}")),
        "left",
    )
    lines = F.split(F.col(f"docs.{text}"), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(f"lost.{gone}"))
    shortened = F.when(F.col(f"lost.{gone}").isNull(), F.col(f"docs.{text}")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    )
    columns = [shortened.alias(c) if c == text else F.col(f"docs.`{c}`") for c in docs.columns]
    if dropped:
        columns.append(F.coalesce(F.size(f"lost.{gone}"), F.lit(0)).alias(dropped))
    return found.select(*columns)
