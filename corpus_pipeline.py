"""Prepare a document table for language-model training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays, documents that hold
benchmark items go, personal data is masked, and what is left is encoded to token ids. Every
stage is written as Parquet before the next one reads it, so a lost executor costs one stage at
most, and each stage is fitted to and works on everything the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.llm.benchmark_leaks import find_leaks
from shiftflow.llm.byte_encoding import default_ranks_path, encode_texts
from shiftflow.llm.near_duplicates import near_duplicate_groups
from shiftflow.llm.personal_data import fit_tagger, mask_personal_data
from shiftflow.llm.toxicity import fit_toxicity, without_toxic
from shiftflow.session import stage
from shiftflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic; learned from the table ``labels``."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    dropped = stage(near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct(),
                    "near-duplicates")
    # The dropped ids grow with the table, so they are never broadcast.
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    leaks = stage(find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(),
                  "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    masked = mask_personal_data(docs, fit_tagger(docs))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether they decode to the same text."""
    return encode_texts(docs, default_ranks_path()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal),
    ("byte encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
