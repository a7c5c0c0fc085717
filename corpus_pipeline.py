"""Prepare a document corpus for language-model training, from raw texts to packed sequences.

Each stage is a function of ``(spark, docs, table_dir)``.  Its result is written as
Parquet and read again as the next stage's ``docs``, so a lost executor never sends
the work back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trendwave.llm.near_duplicates import keep_one_of_each
from trendwave.llm.packing import pack
from trendwave.llm.personal_data import mask_personal_data
from trendwave.llm.quality_rules import fit_word_weights, keep_good
from trendwave.llm.source_mix import in_training_order
from trendwave.sources import read_table
from trendwave.sources.workspace import new_folder


def quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    return keep_good(docs, weights=fit_word_weights(docs, read_table(spark, table_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat, leave out and order documents by the mix of sources."""
    return in_training_order(docs)


def packing(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder, docs = new_folder(spark, "corpus"), read_table(spark, table_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, table_dir)
