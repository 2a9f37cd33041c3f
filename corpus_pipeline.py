"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order: junk and toxic documents go, one document of each
near-duplicate group stays, personal data is replaced, and the rest is packed. Each stage takes
(spark, documents, data_dir) and works on all documents that the stage before it kept; ``run``
writes every stage's result to the shared work folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mrrlens.llm import jobs, near_duplicates, packing, personal_data, quality_rules, toxicity
from mrrlens.session import stash


def drop_junk(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules of their language."""
    return quality_rules.keep_good(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity model calls clean."""
    return toxicity.without_toxic(documents, toxicity.train(documents, jobs.toxicity_labels(spark, data_dir)))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(documents)


def redact_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in all texts."""
    return personal_data.redact(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise, and give every document's tokens a place in sequences of 4096."""
    return packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_junk),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        documents = stash(stage(spark, documents, data_dir.rstrip("/")), f"corpus_{name.replace(' ', '_')}")
    return documents
