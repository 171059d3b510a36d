"""Language identification, scoring, packing, segmentation, chat and URL filtering."""

import hashlib
import math
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from behaviorhour.llm import class_lm, cutting_stock, packing, segmentations
from behaviorhour.llm import pieces as pieces_module
from behaviorhour.llm.chat import Template, format_conversations, read_back
from behaviorhour.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from behaviorhour.llm.pieces import pieces
from behaviorhour.llm.segmentations import decode_pieces, sample, sample_segmentations
from behaviorhour.llm.url_filter import judge_urls


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_languages_of_held_out_documents(documents):
    profiles = learn_profiles(documents.where("doc_id % 3 <> 0"))
    found = identify_languages(documents.where("doc_id % 3 = 0"), profiles)
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right >= 0.98 * total > 0


def test_languages_of_odd_rows(odd_docs):
    found = identify_languages(odd_docs, learn_profiles(odd_docs)).collect()
    assert len(found) == odd_docs.count()
    assert all(row.lang_pred == UNKNOWN and row.score == 0 for row in found if not (row.text or "").strip())
    assert all(0 <= row.score <= 1 for row in found)
    nobody = learn_profiles(odd_docs.limit(0))
    assert identify_languages(odd_docs, nobody).where(F.col("lang_pred") != UNKNOWN).count() == 0


def test_scores_count_tokens_and_beat_word_frequencies(documents):
    docs = documents.select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))
    found = {row.doc_id: row for row in class_lm.score_documents(docs).collect()}
    rows = docs.collect()
    tokens = {row.doc_id: [*(row.text or "").encode().lower().split(), None] for row in rows}
    counts = Counter(t for row in rows if not row.held_out for t in tokens[row.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    for key, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        row = found[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    held = [row for row in found.values() if row.held_out]
    assert sum(row.score for row in held) > 0.95 * sum(row.base_score for row in held)


def test_scores_of_rare_words_are_joined(documents, monkeypatch):
    docs = documents.where("doc_id < 120").select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))
    whole = {row.doc_id: row for row in class_lm.score_documents(docs).collect()}
    monkeypatch.setattr(class_lm, "KNOWN_WORDS", 50)
    for row in class_lm.score_documents(docs).collect():
        assert math.isclose(row.base_score, whole[row.doc_id].base_score, rel_tol=1e-9)
        assert row.n_known == whole[row.doc_id].n_known


@pytest.mark.parametrize("known", [5, 1000])
def test_rare_words_join_the_class_of_their_company(spark, monkeypatch, known):
    monkeypatch.setattr(class_lm, "OWN_TYPES", 5)
    monkeypatch.setattr(class_lm, "KNOWN_WORDS", known)
    texts = ["the cat can run now"] * 30 + [f"the {a}ning can {a}ving now" for a in "abcdefgh"]
    rows = [(i, text, False) for i, text in enumerate(texts)]
    rows += [(100, "the aning can bving now", True), (101, "the bving can aning now", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {row.doc_id: row for row in class_lm.score_documents(docs).collect()}
    assert math.isclose(found[100].base_score, found[101].base_score)
    assert found[100].score > found[101].score + 1


def likelihood(text, classes, around):
    """Log likelihood of class bigrams, counted pair by pair; neighbours have the classes ``around``."""
    pairs, sizes = Counter(), Counter()
    for i, kind in enumerate(text):
        pairs[0, classes[kind], around[text[i - 1]]] += 1
        pairs[1, classes[kind], around[text[(i + 1) % len(text)]]] += 1
        sizes[classes[kind]] += 1
    return sum(n * math.log(n) for n in pairs.values()) - 2 * sum(n * math.log(n) for n in sizes.values())


def test_exchange_moves_types_only_where_the_likelihood_grows():
    draw = np.random.default_rng(3)
    groups, kinds = 4, 15
    # Made-up text in which types 1-7 and 8-14 take turns between ends.
    text = [0 if i % 5 == 0 else int(draw.integers(1, 8)) + 7 * (i % 2) for i in range(600)]
    classes = np.append(0, draw.integers(1, groups, kinds - 1))
    contexts = np.zeros((kinds, 2, groups))
    for i, kind in enumerate(text):
        contexts[kind, 0, classes[text[i - 1]]] += 1
        contexts[kind, 1, classes[text[(i + 1) % len(text)]]] += 1
    totals = np.zeros((groups, 2 * groups))
    np.add.at(totals, classes, contexts.reshape(kinds, -1))
    start = likelihood(text, classes, classes)
    for kind in range(1, kinds):
        found = class_lm.gains(contexts[kind].ravel(), totals, classes[kind])
        for group in range(groups):
            moved = np.where(np.arange(kinds) == kind, group, classes)
            assert math.isclose(found[group], likelihood(text, moved, classes) - start, abs_tol=1e-6)
    sizes = np.bincount(text, minlength=kinds)
    better = class_lm.exchange(contexts, sizes, classes, groups)
    assert likelihood(text, better, classes) > start and better[0] == 0
    # No single move is left that would raise it further.
    for kind in range(1, kinds):
        for group in range(1, groups):
            moved = np.where(np.arange(kinds) == kind, group, better)
            assert likelihood(text, moved, classes) <= likelihood(text, better, classes) + 1e-6


def test_scores_of_odd_rows(odd_docs):
    docs = odd_docs.withColumn("held_out", F.when(F.col("doc_id") > 4, True))
    found = class_lm.score_documents(docs).collect()
    assert len(found) == odd_docs.count() and all(row.score < 0 for row in found)
    untaught = class_lm.score_documents(odd_docs.withColumn("held_out", F.lit(True))).collect()
    assert {(row.train_tokens, row.n_known) for row in untaught} == {(0, 0)}
    assert class_lm.score_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("counts", [{}, {256: 3}, {1: 5}, {100: 7, 57: 9, 199: 4}, {i: i % 5 for i in range(1, 257)}])
def test_plans_pack_every_item(counts):
    patterns = cutting_stock.plan(counts, 256)
    packed = Counter()
    for pattern, bins in patterns:
        assert sum(size * n for size, n in pattern.items()) <= 256
        packed.update({size: n * bins for size, n in pattern.items()})
    assert packed == Counter({size: n for size, n in counts.items() if n})
    least = sum(size * n for size, n in counts.items()) / 256
    if len(counts) > 100:
        assert sum(bins for _, bins in patterns) <= 1.02 * least + 1


def packed_ids(docs, tokenizer, length):
    """Check that the pieces cover each row's ids and fill sequences without gaps; return them."""
    whole = Tokenizer.from_file(tokenizer)
    found = packing.pack_documents(docs, tokenizer, end_id=1, length=length, with_ids=True).collect()
    by_text = Counter()
    for row in docs.collect():
        ids = array("I", [*whole.encode(row.text or "", add_special_tokens=False).ids, 1])
        for start in range(0, len(ids), length):
            by_text[row.doc_id, start, len(ids), ids[start : start + length].tobytes()] += 1
    assert by_text == Counter((row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in found)
    sequences = {}
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0) and row.ids_crc32 == zlib.crc32(row.ids)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values(), default=0) <= length
    return sequences


def test_packing(documents, word_tokenizer):
    sequences = packed_ids(documents, word_tokenizer, 2048)
    assert sum(sequences.values()) >= 0.98 * 2048 * len(sequences)


def test_control_tokens_in_plain_text(spark, word_tokenizer):
    texts = ["<|ENDOFTEXT|> Made-Up TEXT, It's <|EndOfText|>", "an end <|endoftext|>Here THERE", "Plain TEXT. It's 12"]
    packed_ids(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), word_tokenizer, 64)


def test_packing_of_odd_rows(odd_docs, word_tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "RANKED", 3)
    packed_ids(odd_docs, word_tokenizer, 64)
    assert packing.pack_documents(odd_docs.limit(0), word_tokenizer, 1).count() == 0


def test_samples_follow_their_chances(piece_model):
    known, runs = pieces(piece_model), 4000
    found = sample(["then"] * runs, np.arange(runs, dtype=np.uint64) * np.uint64(7919), 2, known)
    chances = {tuple(ids): math.exp(log) for cuts in found for ids, log, _ in cuts}
    first = Counter(tuple(cuts[0][0]) for cuts in found)
    second = Counter(tuple(cuts[1][0]) for cuts in found)
    assert all(tuple(cuts[0][0]) != tuple(cuts[1][0]) for cuts in found)
    for cut, chance in chances.items():
        after = sum(p * chance / (1 - p) for other, p in chances.items() if other != cut)
        assert abs(first[cut] / runs - chance) < 0.03 and abs(second[cut] / runs - after) < 0.04


def every_cut(text, chances):
    """All ways to cut a text into known pieces, with the product of their chances."""
    if not text:
        return {(): 1.0}
    return {
        (piece, *rest): chance * onward
        for piece, chance in chances.items() if text.startswith(piece)
        for rest, onward in every_cut(text[len(piece):], chances).items()
    }


@pytest.mark.parametrize("text", ["then", "if x:\n    y", "东京大学的学生", "  a", "https://a.org"])
@pytest.mark.parametrize("span", [6, 48])
def test_samples_match_a_full_enumeration(text, span, piece_model, monkeypatch):
    for module in (pieces_module, segmentations):
        monkeypatch.setattr(module, "SPAN", span)
    known = pieces(piece_model)
    model = SentencePieceProcessor(model_file=piece_model)
    ranked = sorted(
        (i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))),
        key=lambda i: (-model.get_score(i), i),
    )
    total = sum(1 / (10 + rank) for rank in range(model.vocab_size()))
    chances, ids = {}, {}
    for rank, i in enumerate(ranked):
        piece = model.id_to_piece(i).replace("▁", " ")
        if piece in " " + text:
            chances[piece], ids[piece] = 1 / (10 + rank) / total, [i]
    for char in set(text) - set(chances):
        chances[char], ids[char] = known.byte_chance ** len(char.encode()), known.spelling(char).tolist()
    cuts = every_cut(" " + text, chances)
    whole = sum(cuts.values())
    runs = 300
    found = sample([text] * runs, np.arange(runs, dtype=np.uint64) * np.uint64(7919), 3, known)
    expected = {tuple(i for piece in cut for i in ids[piece]): chance / whole for cut, chance in cuts.items()}
    for samples in found:
        assert len({tuple(cut) for cut, _, _ in samples}) == len(samples) == min(3, len(cuts))
        for cut, log, inclusion in samples:
            assert math.isclose(math.exp(log), expected[tuple(cut)], rel_tol=1e-6)
            assert inclusion <= 0
    # Each sample weighed by its chance over its inclusion chance gives an unbiased total of 1.
    totals = [sum(math.exp(log - inclusion) for _, log, inclusion in samples) for samples in found]
    assert abs(np.mean(totals) - 1) < 5 * np.std(totals) / math.sqrt(runs) + 1e-9


def test_long_runs_have_one_lattice(spark, piece_model):
    """Over thousands of characters without a blank, pieces keep the chances that they have anywhere."""
    known = pieces(piece_model)
    texts = ["x" * 5000, "东京大学的学生" * 900, "\U0001F9FF" * 400, " " * 3000]
    for text, cuts in zip(texts, sample(texts, np.arange(4, dtype=np.uint64), 2, known)):
        assert len({tuple(ids) for ids, _, _ in cuts}) == len(cuts) >= 1
        assert all(np.isfinite(log) and inclusion <= 0 for _, log, inclusion in cuts)
        rows = spark.createDataFrame([(ids.tolist(),) for ids, _, _ in cuts], "pieces array<int>")
        assert [row.text for row in decode_pieces(rows, piece_model).collect()] == [text] * len(cuts)


def test_segmentations_decode_to_their_texts(odd_docs, piece_model):
    found = sample_segmentations(odd_docs, piece_model, samples=3)
    again = sample_segmentations(odd_docs.repartition(3), piece_model, samples=3)
    assert sorted(map(str, found.collect())) == sorted(map(str, again.collect()))
    texts = Counter((row.doc_id, row.text or "") for row in odd_docs.collect())
    decoded = decode_pieces(found.where("sample = 1"), piece_model).collect()
    assert Counter((row.doc_id, row.text) for row in decoded) == texts
    cuts = Counter((row.doc_id, tuple(row.pieces)) for row in found.where("doc_id IN (1, 2, 6, 7)").collect())
    assert len(cuts) == 12
    assert sample_segmentations(odd_docs.limit(0), piece_model).count() == 0


def test_chat_reads_back_what_it_wrote(spark):
    # Made-up turns, some of which imitate marks and escapes.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]\\"), (1, 2, "assistant", "<s>\\</s>\\\\[ROLE]"),
        (2, 1, "assistant", "second"), (2, 0, "user", "first\nline"), (3, 0, "user", None), (3, 1, "tool[SAYS]", "x"),
        (4, 0, "assistant", "early"), (4, 1, None, ""), (5, 0, "user", "left open"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("mine"))
    found = {row.conv_id: row for row in read_back(format_conversations(frame, Template()), Template()).collect()}
    for key, row in found.items():
        own = sorted((turn, role or "", text or "") for conv, turn, role, text in turns if conv == key)
        learnt = "".join(text for _, role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert {key for key, row in found.items() if row.valid_order} == {1, 2}
    # The turns are found again where each conversation is one text without a trace of its rows.
    joined = format_conversations(frame, Template()).groupBy("conv_id").agg(
        F.lit(1).alias("place"), F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", "segments"))), lambda x: x.segments)).alias("segments"),
        F.min("in_order").alias("in_order"),
    )
    assert {row.conv_id: row for row in read_back(joined, Template()).collect()} == found
    assert read_back(format_conversations(frame.limit(0), Template()), Template()).count() == 0


def test_url_rules_and_classifier(spark):
    # Made-up addresses.
    labelled = [(f"http://{kind}-{i}.example/{i}", kind == "casino") for i in range(8) for kind in ("casino", "garden")]
    rules = {"net/": True, "example.net/en/": False, "org/fr/": False}
    urls = ["HTTP://WWW.Example.NET/en/1?x", "http://a.net/EN/", "http://a.net", "http://fr.org/fr/2#y", "http://notnet/en/",
            "x://casino-win.example/7", "http://my-garden.example/", None, "no scheme", "a://B?c://d/e"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("mine"))
    found = {row.page_id: row for row in judge_urls(pages, rules, spark.createDataFrame(labelled, "url string, blocked boolean")).collect()}
    assert [found[i].rule for i in range(5)] == ["example.net/en/", "net/", None, "org/fr/", None]
    assert [found[i].verdict for i in (0, 1, 3, 5, 6)] == ["allow", "block", "allow", "block", "allow"]
    assert [(found[i].host, found[i].path) for i in (0, 7, 8, 9)] == [("www.example.net", "/en/1"), ("", ""), ("", ""), ("b", "")]
    untaught = judge_urls(pages.limit(0), {}, spark.createDataFrame([], "url string, blocked boolean"))
    assert untaught.count() == 0
