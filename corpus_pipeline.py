"""Preparation of a training corpus: from raw documents to packed sequences.

    run(spark, data_dir)

keeps documents of good quality, one of each group of near-duplicates, and each
repeated passage once, and packs what remains.  Every stage works on the whole
output of the one before, which is written to the shared folder in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.operators.graph import stored
from eventrisk.llm.near_text import drop_near_duplicates
from eventrisk.llm.packing import pack_texts
from eventrisk.llm.quality import rate_texts
from eventrisk.llm.repeats import drop_repeats
from eventrisk.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept; null and empty texts go."""
    return rate_texts(docs).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; null and empty texts stay."""
    return drop_near_duplicates(docs)


def keep_first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with no words left go, null and empty ones too."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    cut = drop_repeats(docs.select("doc_id", "text", row.alias("row"))).where("n_words > n_removed")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences; a null text counts as empty."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", keep_first_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
