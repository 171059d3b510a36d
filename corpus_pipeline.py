"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, written as Parquet
and read again, so a stage never depends on how the one before was computed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behaviorhour.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from behaviorhour.llm.line_templates import drop_recurring_lines
from behaviorhour.llm.packing import pack_documents
from behaviorhour.llm.simhash import simhash_groups
from behaviorhour.llm.staging import unused_name
from behaviorhour.workspace import fresh_dir

#: A text less like every known language than this is in none of them.
LEAST_LIKENESS = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages of the labelled ones.

    If no document has a language label, nothing can be told and all stay.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs
    renamed = {c: unused_name(docs, f"own_{c}") for c in docs.columns if c.lower() in ("lang_pred", "score")}
    judged = identify_languages(docs.withColumnsRenamed(renamed), profiles)
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LIKENESS))
    return kept.drop("lang_pred", "score").withColumnsRenamed({new: old for old, new in renamed.items()}).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that recur across documents out of all documents but one."""
    return drop_recurring_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids are those of documents: rows that repeat an id stay or go together, and rows without one stay.
    """
    groups = simhash_groups(docs, shingle=3, distance=2)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the tokens of all documents to training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
