"""Language-model scores from a Brown class bigram model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.staging import staged

#: Most frequent words whose counts and classes every task knows; those of others are joined.
KNOWN_WORDS = 200_000
#: Most frequent words that shape the classes; all others then join the class whose company they keep.
OWN_TYPES = 14_000
#: Most frequent endings; they stand for other words until those have classes, and for unseen words.
ENDINGS = 2_000
ENDING_BYTES = 3
#: Gatherings of class contexts from the corpus, each followed by SWEEPS of exchanges.
ROUNDS = 3
SWEEPS = 4
#: Weight of the class model against single-word frequencies.
CLASS_WEIGHT = 0.9
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 400_000
#: Occurrences of words without a type of their own that a task holds before it passes their company on.
HELD = 100_000
#: Marks a token whose word is looked up by a join; classes lie below it.
JOINED = 128
#: Tokens that are looked at together.
SLICE = 1 << 19

END = 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def passed_on() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )
        counts.clear()
        return found

    for batch in batches:
        for text in batch.column(0):
            counts.update(text.as_py().lower().split())
            if len(counts) > COUNTED:
                yield passed_on()
    yield passed_on()


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the training words.

    A type is the end of a text, a frequent word, an ending that other words
    share, or the rest. ``sizes`` and ``kinds`` are the training tokens and
    distinct words of each type.
    """

    places: dict[bytes, int]
    counts: np.ndarray
    endings: dict[bytes, int]
    own: int
    sizes: np.ndarray
    kinds: np.ndarray
    tokens: int
    distinct: int

    def type_of(self, word: bytes) -> int:
        place = self.places.get(word, self.own)
        return place + 1 if place < self.own else self.endings.get(word[-ENDING_BYTES:], len(self.sizes) - 1)

    def types_of(self) -> np.ndarray:
        """Types by code: those of the known words, then all types."""
        return np.concatenate(([self.type_of(word) for word in self.places], np.arange(len(self.sizes)))).astype(np.int64)


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Collect the bounded part of the word counts: frequent words and endings."""
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    words = top.column("word").to_pylist()
    own = min(OWN_TYPES, len(words))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own_words = counts.sparkSession.createDataFrame([(bytearray(w),) for w in words[:own]], "word binary")
    ending = F.expr(f"right(hex(word), {2 * ENDING_BYTES})")
    groups = (
        counts.join(F.broadcast(own_words), "word", "left_anti")
        .groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
        .orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    )
    frequent = top.column("n").to_numpy().astype(np.int64)
    sizes = np.concatenate(([texts], frequent[:own], [g.n for g in groups], [0])).astype(np.int64)
    kinds = np.concatenate((np.ones(own + 1), [g.words for g in groups], [0])).astype(np.int64)
    tokens, distinct = totals[0] + texts, totals[1] + (texts > 0)
    sizes[-1] = tokens - sizes.sum()
    kinds[-1] = max(0, distinct - kinds.sum())
    return Vocabulary(
        places={word: i for i, word in enumerate(words)},
        counts=frequent,
        endings={bytes.fromhex(g.ending): own + 1 + i for i, g in enumerate(groups)},
        own=own,
        sizes=sizes,
        kinds=kinds,
        tokens=tokens,
        distinct=distinct,
    )


def _encode(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Turn texts into codes, with the figures of known words and a list of the others.

    The code of a known word is its place; that of others is their type, counted on from there.
    """
    known: Vocabulary = shared.value
    places, size = known.places, len(known.places)
    logs = np.append(np.log10(known.counts + 1.0), 0.0)
    end_log = float(np.log10(known.sizes[END] + 1.0))
    for batch in batches:
        rows = []
        for text in batch.column(2):
            words = text.as_py().lower().split()
            codes = np.fromiter(map(places.get, words, repeat(size)), np.int64, len(words))
            found = float(logs[codes].sum())
            missing = np.flatnonzero(codes == size)
            rare = [words[i] for i in missing]
            codes[missing] = [size + known.type_of(word) for word in rare]
            rows.append((
                len(words) + 1,
                len(words) - len(rare) + int(known.sizes[END] > 0),
                found + end_log,
                np.append(codes, size + END).astype(np.uint32).tobytes(),
                rare,
            ))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
            names=["doc_key", "held_out", "n_tokens", "n_known", "logs", "codes", "rare"],
        )


def _contexts(batches: Iterator[pa.RecordBatch], shared, groups: int) -> Iterator[pa.RecordBatch]:
    """Count, for each type, the classes before it (even rows) and behind it (odd rows)."""
    types_of, classes = shared.value
    cells = np.zeros(2 * len(classes) * groups, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            text = types_of[np.frombuffer(b"".join(batch.column(0)[at : at + 256].to_pylist()), np.uint32)]
            for low in range(0, len(text), SLICE):
                # A text starts behind the end of another.
                types = np.concatenate(([text[low - 1] if low else END], text[low : low + SLICE])).astype(np.int64)
                before, behind = types[:-1], types[1:]
                places = np.concatenate((2 * behind * groups + classes[before], (2 * before + 1) * groups + classes[behind]))
                distinct, counts = np.unique(places, return_counts=True)
                cells[distinct] += counts
    used = np.flatnonzero(cells)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], names=["cell", "n"])


def _gather(texts: DataFrame, types_of: np.ndarray, classes: np.ndarray, groups: int) -> np.ndarray:
    """Contexts of all types over the whole training corpus: [type, before or behind, class]."""
    shared = texts.sparkSession.sparkContext.broadcast((types_of, classes))
    found = (
        texts.mapInArrow(lambda batches: _contexts(batches, shared, groups), "cell long, n long")
        .groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    cells = np.zeros(2 * len(classes) * groups)
    cells[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return cells.reshape(len(classes), 2, groups)


def _entropy(counts: np.ndarray) -> np.ndarray:
    """``n log n``, and 0 for 0."""
    return counts * np.log(np.maximum(counts, 1))


def gains(company: np.ndarray, totals: np.ndarray, own: int) -> np.ndarray:
    """By how much the log likelihood of the class bigrams grows if a type moves from its class to each other.

    ``company`` has the type's neighbours by side and class, ``totals`` those
    of all classes. The likelihood is the sum of ``n log n`` over pairs of
    neighbouring classes, less twice that over classes.
    """
    used = np.flatnonzero(company)
    n, sizes = company.sum() / 2, totals.sum(axis=1) / 2
    near = company[used]
    around = totals[:, used]
    joining = (_entropy(around + near) - _entropy(around)).sum(axis=1) - 2 * (_entropy(sizes + n) - _entropy(sizes))
    left = around[own] - near
    leaving = (_entropy(left) - _entropy(around[own])).sum() - 2 * (_entropy(sizes[own] - n) - _entropy(sizes[own]))
    found = joining + leaving
    found[own] = 0
    return found


def exchange(contexts: np.ndarray, sizes: np.ndarray, classes: np.ndarray, groups: int) -> np.ndarray:
    """Move types between classes as long as that makes the class bigrams of the corpus more likely.

    Types take turns, the most frequent first. Each goes to the class where the
    likelihood grows most, or stays if it grows nowhere. Neighbours count by
    their classes at the time the contexts were gathered. Class 0 holds the
    end of a text alone.
    """
    company = contexts.reshape(len(classes), -1)
    classes = classes.copy()
    order = np.argsort(-sizes[1:], kind="stable") + 1
    order = order[company[order].any(axis=1)]
    totals = np.zeros((groups, company.shape[1]))
    np.add.at(totals, classes, company)
    for _ in range(SWEEPS):
        moved = 0
        for kind in order:
            own = classes[kind]
            gain = gains(company[kind], totals, own)
            best = int(gain[1:].argmax()) + 1
            if gain[best] > 1e-9 * sizes[kind]:
                totals[own] -= company[kind]
                totals[best] += company[kind]
                classes[kind] = best
                moved += 1
        if not moved:
            break
    return classes


def learn_classes(texts: DataFrame, known: Vocabulary, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster all types; return their classes and the company that each class keeps."""
    n = len(known.sizes)
    # First, the most frequent types stand for the company that others keep.
    leading = np.argsort(-known.sizes[1:], kind="stable")[: groups - 2] + 1
    classes = np.full(n, groups - 1)
    classes[END] = 0
    classes[leading] = np.arange(1, len(leading) + 1)
    types_of = known.types_of()
    for _ in range(ROUNDS):
        classes = exchange(_gather(texts, types_of, classes, groups), known.sizes, classes, groups)
    company = np.zeros((groups, 2 * groups))
    np.add.at(company, classes, _gather(texts, types_of, classes, groups).reshape(n, -1))
    return classes, company


def _company(batches: Iterator[pa.RecordBatch], vocabulary, shared, groups: int) -> Iterator[pa.RecordBatch]:
    """For each word without a type of its own, the classes around it, as count * 2 * groups + class.

    Classes behind the word are counted on from those before it. A word comes
    again with each part of the corpus that a task passes on.
    """
    known: Vocabulary = vocabulary.value
    classes = shared.value
    size, width = len(known.places), 2 * groups
    names = pa.array(list(known.places)[known.own :], pa.binary())
    cells: list[np.ndarray] = []
    rare: dict[bytes, list[int]] = {}
    held = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        distinct, counts = np.unique(np.concatenate([*cells, np.zeros(0, np.int64)]), return_counts=True)
        words, begin = np.unique(distinct // width, return_index=True)
        ends = pa.array(np.append(begin, len(distinct)), pa.int32())
        company = pa.ListArray.from_arrays(ends, pa.array(counts * width + distinct % width, pa.int64()))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(words, pa.int64())), company], names=["word", "company"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(rare), pa.binary()), pa.array(list(rare.values()), pa.list_(pa.int64()))], names=["word", "company"]
        )
        rare.clear()
        cells.clear()

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            codes = np.frombuffer(b"".join(batch.column(0)[at : at + 256].to_pylist()), np.uint32)
            around = classes[codes]
            places = np.flatnonzero((codes >= known.own) & (codes != size + END))
            # A text starts behind the end of another.
            before, behind = np.where(places > 0, around[places - 1], classes[size + END]), groups + around[places + 1]
            seen = codes[places] < size
            rows = (codes[places[seen]].astype(np.int64) - known.own) * width
            cells += [rows + before[seen], rows + behind[seen]]
            words = (word for row in batch.column(1)[at : at + 256].to_pylist() for word in row)
            for word, left, right in zip(words, (width + before[~seen]).tolist(), (width + behind[~seen]).tolist()):
                rare.setdefault(word, []).extend((left, right))
            held += len(places)
            if held > HELD:
                yield from passed_on()
                held = 0
    yield from passed_on()


def _assign(batches: Iterator[pa.RecordBatch], vocabulary, shared) -> Iterator[pa.RecordBatch]:
    """Give each word the class that keeps the most similar company; all rows of a word follow each other."""
    places, likely = vocabulary.value.places, shared.value
    width = likely.shape[1]

    def chosen(words: list[bytes], company: np.ndarray) -> pa.RecordBatch:
        nearest = (company @ likely[1:].T).argmax(axis=1) + 1
        counts = company[:, : width // 2].sum(axis=1).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([places.get(w, -1) for w in words], pa.int32()), pa.array(nearest, pa.int32()), pa.array(counts)],
            names=["word", "place", "class", "n"],
        )

    last, held = None, np.zeros(width)
    for batch in batches:
        if not batch.num_rows:
            continue
        words, lists = batch.column(0).to_pylist(), batch.column(1)
        begins = [i for i, word in enumerate(words) if not i or word != words[i - 1]]
        group = np.zeros(len(words), np.int64)
        group[begins[1:]] = 1
        packed = lists.flatten().to_numpy()
        rows = np.repeat(np.cumsum(group), lists.value_lengths().to_numpy())
        company = np.bincount(rows * width + packed % width, packed // width, len(begins) * width).reshape(-1, width)
        if last == words[0]:
            company[0] += held
        elif last is not None:
            yield chosen([last], held[None])
        yield chosen([words[i] for i in begins[:-1]], company[:-1])
        last, held = words[-1], company[-1]
    if last is not None:
        yield chosen([last], held[None])


def assign_words(texts: DataFrame, vocabulary, classes: np.ndarray, company: np.ndarray) -> DataFrame:
    """The class and count of every training word without a type of its own, by the company it keeps."""
    context, known = texts.sparkSession.sparkContext, vocabulary.value
    groups = len(company)
    around = context.broadcast(classes[known.types_of()])
    smooth = company + 0.1
    likely = context.broadcast(np.log(smooth) - np.log(smooth.sum(axis=1, keepdims=True)))
    # A word's counts are added up row by row, so no row grows with the corpus.
    found = (
        texts.mapInArrow(lambda batches: _company(batches, vocabulary, around, groups), "word binary, company array<long>")
        .repartition("word").sortWithinPartitions("word")
    )
    return staged(
        found.mapInArrow(lambda batches: _assign(batches, vocabulary, likely), "word binary, place int, class int, n long"),
        "word-classes",
    )


def _sketch(batches: Iterator[pa.RecordBatch], shared, size: int) -> Iterator[pa.RecordBatch]:
    """Turn codes into classes of one byte each; those of words that are looked up by a join are marked."""
    classes = shared.value
    for batch in batches:
        found = []
        for codes in batch.column("codes"):
            at = np.frombuffer(codes.as_py(), np.uint32)
            marked = classes[at] + JOINED * ((at >= size) & (at != size + END))
            found.append(marked.astype(np.uint8).tobytes())
        yield batch.drop_columns(["codes"]).append_column("classes", pa.array(found, pa.binary()))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the classes that the join found in their places; an unseen word keeps that of its ending."""
    for batch in batches:
        settled = []
        for classes, found in zip(batch.column("classes"), batch.column("found")):
            row = np.frombuffer(classes.as_py(), np.uint8) % JOINED
            if found.is_valid:
                places = np.flatnonzero(np.frombuffer(classes.as_py(), np.uint8) >= JOINED)
                own = np.array([-1 if c is None else c for c in found.as_py()])
                row[places] = np.where(own < 0, row[places], own)
            settled.append(row.tobytes())
        yield batch.drop_columns(["classes", "found"]).append_column("classes", pa.array(settled, pa.binary()))


def _follow(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Count how often each class follows each other."""
    pairs = np.zeros(groups * groups, np.int64)
    for batch in batches:
        for text in batch.column(0):
            classes = np.frombuffer(text.as_py(), np.uint8).astype(np.int64)
            pairs += np.bincount(np.concatenate(([END], classes[:-1])) * groups + classes, minlength=groups * groups)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), pa.array(pairs)], names=["cell", "n"])


def learn_transitions(texts: DataFrame, groups: int) -> np.ndarray:
    """Chances of each class behind each other."""
    found = texts.mapInArrow(lambda batches: _follow(batches, groups), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    pairs = np.zeros(groups * groups)
    for cell, n in found.collect():
        pairs[cell] = n
    pairs = pairs.reshape(groups, groups)
    overall = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * groups)
    followers = (pairs > 0).sum(axis=1, keepdims=True) + 1.0
    return (pairs + followers * overall) / (pairs.sum(axis=1, keepdims=True) + followers)


def _score(batches: Iterator[pa.RecordBatch], chances: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add up the log chances of a text's classes; ``logs`` has the words' own part."""
    for batch in batches:
        scores = []
        for text, logs in zip(batch.column("classes"), batch.column("logs").to_pylist()):
            classes = np.frombuffer(text.as_py(), np.uint8)
            scores.append(logs + float(chances[np.concatenate(([END], classes[:-1])), classes].sum()))
        yield batch.drop_columns(["classes"]).append_column("score", pa.array(scores, pa.float64()))


def score_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out", classes: int = 64
) -> DataFrame:
    """Score whole texts with a class bigram model learnt from those not held out.

    A-Z are lower-cased; tokens are runs of other characters than ASCII white
    space, then one end. The exchange algorithm groups frequent words into
    ``classes``; every other training word joins the class whose members have
    the most similar neighbours to its own.
    A token's probability is that of its class behind the class before it,
    times that of the word within its class, mixed with its plain frequency.

    Returns one row per input row: the key, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by add-one word frequencies), ``score`` (log10
    probability by the model) and ``perplexity`` (of a token, by the model).

    The counts and classes of all training words take part: those of the most
    frequent ``KNOWN_WORDS`` are known to every task, the others are joined by word.

    A null text counts as empty: its only token is the end. A null
    ``held_out`` means false. Rows with null or repeated keys are scored like
    any other. Without training texts, all tokens are unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("doc_key"),
        F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    kind = rows.schema["doc_key"].dataType.simpleString()
    training = rows.where("NOT held_out")
    counts = staged(
        training.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    known = learn_vocabulary(counts, training.count())
    vocabulary = spark.sparkContext.broadcast(known)
    encoded = staged(
        rows.mapInArrow(
            lambda batches: _encode(batches, vocabulary),
            f"doc_key {kind}, held_out boolean, n_tokens long, n_known long, logs double, codes binary, rare array<binary>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "encoded-texts",
    )
    texts = encoded.where("NOT held_out").select("codes", "rare")
    groups = max(2, min(classes, JOINED, len(known.sizes)))
    types, company = learn_classes(texts.select("codes"), known, groups)
    words = assign_words(texts, vocabulary, types, company)

    class_of = types[known.types_of()]
    joined = words.where("place >= 0").select("place", "class").toArrow()
    class_of[joined.column("place").to_numpy()] = joined.column("class").to_numpy()
    size = len(known.places)
    count_of = np.append(known.counts, known.sizes[END])
    # Each class leaves room for one unseen word.
    sizes = np.bincount(class_of[: size + 1], count_of + 1, groups) + 1
    others = words.where("place < 0").select("word", "class", "n")
    for row in others.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        sizes[row["class"]] += row.n

    rare = (
        encoded.select("row", F.posexplode("rare").alias("at", "word")).join(others, "word", "left")
        .groupBy("row").agg(
            F.sort_array(F.collect_list(F.struct("at", "class")))["class"].alias("found"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"),
            F.count("n").alias("rare_known"),
        )
    )
    shared = spark.sparkContext.broadcast(class_of)
    figures = f"doc_key {kind}, held_out boolean, n_tokens long, n_known long, logs double"
    sketched = encoded.select("doc_key", "held_out", "n_tokens", "n_known", "logs", "row", "codes").mapInArrow(
        lambda batches: _sketch(batches, shared, size), f"{figures}, row long, classes binary"
    )
    classed = sketched.join(rare, "row", "left").select(
        "doc_key", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))).alias("logs"),
        "classes", "found",
    )
    whole = staged(classed.mapInArrow(_settle, f"{figures}, classes binary"), "classed-texts")
    followed = learn_transitions(whole.where("NOT held_out").select("classes"), groups)
    total = known.tokens + known.distinct + 1
    chances = np.log10(CLASS_WEIGHT * followed / sizes + (1 - CLASS_WEIGHT) / total)
    scored = whole.mapInArrow(lambda batches: _score(batches, chances), f"{figures}, score double")
    return scored.select(
        F.col("doc_key").alias(key),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
