"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents its predecessor kept and the folder of
source tables. A stage's result is written and read again before the next starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shipsight.llm import exact_dedup, mixing, packing, quality_classifier, similarity_join
from shipsight.llm.common import stored
from shipsight.llm.queries import word_tokenizer_file


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good_documents(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles stays."""
    return similarity_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.apply_mix(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document placed in training sequences."""
    return packing.pack_documents(docs, word_tokenizer_file())


STAGES = [
    ("quality classifier", drop_poor_text),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
