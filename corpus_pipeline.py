"""Prepare a document collection for training, one stored stage after another.

Toxic documents go, one document of each group of near duplicates stays, passages that
occurred before are cut, personal data is replaced by its kind, and what is left is packed
into token sequences.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.jobs import read_table
from transitlake.llm.near_duplicates import near_duplicates
from transitlake.llm.packing import pack_documents
from transitlake.llm.personal_data import find_personal_data, fit_selection, redacted
from transitlake.llm.repeated_passages import remove_repeated_passages
from transitlake.llm.storage import keep_matching, stored
from transitlake.llm.toxicity import fit_toxicity, score_toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOXIC = 0.7  # documents with this score or more go
SHINGLE, SIMILARITY = 5, 0.8
PASSAGE = 50  # words that must repeat in a row to be cut
SEQUENCE = 1024


def _without_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``ids``; documents without one stay."""
    return keep_matching(docs, stored(ids.where("doc_id IS NOT NULL").select("doc_id"), "dropped"), "doc_id", inside=False)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The columns of documents with a new text; ``n_chars`` follows where the text changed."""
    docs = docs.withColumn("_new", text)
    n_chars = F.when(F.col("_new").eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(F.length("_new"))
    n_chars = n_chars.cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", n_chars).withColumn("text", F.col("_new")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model of the ``labels`` table finds toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _without_documents(docs, score_toxicity(docs, model).where(F.col("score") >= TOXIC)).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return _without_documents(docs, near_duplicates(docs, SHINGLE, SIMILARITY).where(~F.col("kept"))).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occurred before; a text without any stays as it is, white space included."""
    done = remove_repeated_passages(docs.select(*COLUMNS), PASSAGE)
    return _with_text(done, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = find_personal_data(docs.select(*COLUMNS), fit_selection(docs))
    return _with_text(found, redacted(F.col("text"), F.col("spans")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), SEQUENCE)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the stored result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
