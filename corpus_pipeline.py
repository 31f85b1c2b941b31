"""From raw documents to packed training sequences.

Each stage works on everything that the one before it kept:

1. toxicity: documents that the toxicity model rejects go;
2. exact duplicates: of equal texts the row with the smallest id stays;
3. near duplicates: of each group of similar documents the smallest id stays;
4. secrets: passwords, keys and random-looking strings are blanked out;
5. packing: documents are tokenised and packed into sequences.

All stages but the last return the columns of ``documents``. Every stage's result
is written as Parquet before the next one reads it.

Defined cases: null and empty texts are never toxic, and all of them are exact copies of
each other, so one row of them stays; a missing id orders after all others; columns beside
id and text may have any name and pass through; an empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm import exact_dedup, packing, secrets, shingle_join, toxicity
from stagewise.llm.common import read, saved


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = read(spark, folder, "labels").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shingle_join.drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    clean = secrets.redact(docs, secrets.fit(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_duplicates", remove_exact_copies),
    ("near_duplicates", remove_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the ``documents`` table below ``folder``; the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
