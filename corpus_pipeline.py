"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. All but the last return the
columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.decontamination import without_benchmark_text
from salesmart.llm.language import in_known_language
from salesmart.llm.near_duplicates import keep_one_per_group
from salesmart.llm.packing import pack_documents
from salesmart.llm.personal_data import redact_documents
from salesmart.llm.tables import read_table
from salesmart.sources.storage import materialize


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return in_known_language(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
