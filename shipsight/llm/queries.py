"""Corpus jobs over a folder of tables: each takes a session and the folder, and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsight.llm import (
    exact_dedup,
    fill_in_middle,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    similarity_join,
    source_divergence,
    token_counts,
    token_files,
)
from shipsight.sources.storage import new_run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_tokenizer_file() -> str:
    """The vocabulary used for packing and token files, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer_file() -> str:
    """The vocabulary used for counting tokens, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal document that stays in its place."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(_documents(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in training sequences of 4,096 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), word_tokenizer_file())


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus written as token files, and each document's place in them read back."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, data_dir), path, word_tokenizer_file(), end_id=2)
    return token_files.with_starts(token_files.token_file_index(spark, path))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality_rules.judge_quality(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near duplicates: four-word shingles, 85% alike."""
    return similarity_join.near_duplicates(_documents(spark, data_dir), similarity_join.Similarity(width=4, percent=85))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether the classifier keeps it."""
    return quality_classifier.classify_quality(_documents(spark, data_dir))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred before."""
    return line_dedup.remove_repeated_lines(_documents(spark, data_dir))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return license_scan.scan_licenses(_documents(spark, data_dir))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every source's words differ from its language, and by which terms."""
    return source_divergence.source_divergence(_documents(spark, data_dir))


def fill_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, as checksums of the output and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_documents(spark, data_dir))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return cut.withColumns(
        {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored, 256)}
    ).drop("output")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, from a cache that starts empty."""
    cache = new_run_dir(spark, "token_count_cache")
    return token_counts.count_tokens(_documents(spark, data_dir), byte_tokenizer_file(), cache)
