"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.jobs import read_table
from transitlake.llm.licences import NAMES, find_licences
from transitlake.llm.near_duplicates import near_duplicates
from transitlake.llm.nearest import nearest_neighbours
from transitlake.llm.packing import pack_documents
from transitlake.llm.personal_data import CHECKED, find_personal_data, fit_selection
from transitlake.llm.phrases import collocations
from transitlake.llm.piece_sampling import sample_pieces
from transitlake.llm.quality_rules import judge_quality, language_references
from transitlake.llm.repeated_passages import remove_repeated_passages
from transitlake.llm.token_counts import count_tokens
from transitlake.llm.toxicity import fit_toxicity, held_out, score_toxicity


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, similarity=0.8)


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing every passage of 20 or more words seen before leaves of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    done = remove_repeated_passages(docs, window=20)
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it goes beyond 1024 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), budget=1024)


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1024, with as few sequences as possible."""
    return pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), capacity=1024)


def sample_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A varied SentencePiece segmentation of each document, checked to decode to its text."""
    return sample_pieces(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"), dropout=0.1)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of a held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the fixed rules and resemble the prose of their language."""
    docs = read_table(spark, data_dir, "documents")
    judged = judge_quality(docs, language_references(docs))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance", "common_distance",
    )


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_selection(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in CHECKED),
        F.sha2(listed(of(*CHECKED)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company best."""
    return collocations(read_table(spark, data_dir, "documents"), least=30, covered=80, top=2000)


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, where it names the common ones, and how strict they are."""
    found = find_licences(read_table(spark, data_dir, "documents"))
    named = F.filter("notices", lambda n: n["phrase"].isin(*NAMES))
    places = F.transform("named", lambda n: n["word"])
    labels = F.flatten(F.transform("expressions", lambda e: e["labels"]))

    def listed(values: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(values)), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(F.transform("named", lambda n: n["label"])).alias("base_labels"),
        listed(F.concat(F.transform("notices", lambda n: n["label"]), labels)).alias("labels"),
        F.col("grade").alias("score"),
    )
