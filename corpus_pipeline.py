"""The corpus pipeline: from raw documents to packed training sequences in five stages.

Every stage reads what the one before it wrote. All but the last keep the columns of the
documents; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm import language_id, line_dedup, near_dedup, packing, substring_dedup
from fleetsync.session import work_folder


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, which also fills a missing ``lang``.

    Null texts and texts without a letter go. Without any labels, all others stay as they are.
    """
    samples = language_id.sample_text(docs)
    if not samples:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = language_id.identify_languages(docs, samples, F.struct("*").alias("row")).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*[(F.coalesce("row.lang", "lang_pred") if c == "lang" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each line stays where it or a near copy of it stands first."""
    return line_dedup.without_duplicate_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; documents without an id stay."""
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 20 words or more stay where they stand first; texts without any keep their form."""
    found = substring_dedup.without_repeats(docs, substring_dedup.WINDOW_WORDS, F.struct("*").alias("row"))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    return found.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, in sequences of one length."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack_documents(docs, path)


STAGES = [
    ("language_id", keep_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder of tables, writing each result to the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
