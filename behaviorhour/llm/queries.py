"""Ready-made jobs that apply each operator to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from behaviorhour.llm import class_lm, exact_dedup, language_id, license_scan, line_templates, packing, segmentations, simhash, vector_dedup

#: Phrases that state a licence wherever they stand.
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """Whether a document is kept from learning: fold 2 of its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def identify_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from profiles of three quarters of the labelled documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", _held_out(4).alias("held_out"))
    profiles = language_id.learn_profiles(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def group_documents_by_simhash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word SimHash fingerprints differ in at most two bits."""
    return simhash.simhash_groups(_table(spark, sf_dir, "documents"))


def find_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, tell which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens, each document closed by the id 1."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer, end_id=1)


def drop_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the lines whose template recurs across documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, dropped="dropped_lines")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a class bigram model learnt from six sevenths of them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", _held_out(7).alias("held_out"))
    return class_lm.score_documents(docs)


def link_near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings of equal label with a cosine of at least 0.93."""
    return vector_dedup.near_vectors(_table(spark, sf_dir, "embeddings"))


def sample_text_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two distinct sampled ways to cut each document into SentencePiece pieces, with the digest of the text read back from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segmentations.sample_segmentations(_table(spark, sf_dir, "documents"), model)
    restored = segmentations.decode_pieces(found.withColumn("ids", F.col("pieces")), model, "ids")
    return restored.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def scan_document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label all documents by the licences that they state."""
    return license_scan.scan_licenses(_table(spark, sf_dir, "documents"), LICENSE_PHRASES)
