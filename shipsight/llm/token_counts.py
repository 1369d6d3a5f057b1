"""Token counts with a digest cache.

A text's count depends only on its content and on the tokenizer, so counts are kept
in a table under two digests: that of the content and that of the tokenizer file. A
run looks its texts up there, encodes one copy of each distinct text that is
missing, and appends what it learned.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsight.llm.common import join_groups, stored
from shipsight.llm.word_tokens import REMEMBERED, text_slices
from shipsight.session import ship_package
from shipsight.sources.storage import is_folder

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"

#: How byte-level BPE cuts a text before encoding; each match is encoded on its own.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenCounter:
    """Counts tokens as a tokenizers file gives them, encoding each distinct piece of text once."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(tokenizer_file, encoding="utf-8") as file:
            definition = json.load(file)
        cut = definition.get("pre_tokenizer") or {}
        self._by_pieces = (
            not definition.get("normalizer")
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space", True)
        )
        self._added = [token["content"] for token in definition.get("added_tokens", [])]
        self._cut = regex.compile(_PIECES).findall
        self._known: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """Tokens of a whole text. Texts that hold one of the tokenizer's added tokens are encoded in one go."""
        if not self._by_pieces or any(token in text for token in self._added):
            return self._encode([text])[0]
        pieces = self._cut(text)
        known = self._known
        new = list({piece for piece in pieces if piece not in known})
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set(pieces))
        known.update(zip(new, self._encode(new)))
        return sum(map(known.__getitem__, pieces))


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: str) -> TokenCounter:
    """One counter per worker process and file, with the pieces it has seen."""
    return TokenCounter(tokenizer_file)


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of a tokenizer file: counts made with another version never match it."""
    with open(tokenizer_file, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(content, n_tokens) known for one tokenizer version; runs side by side may have stored a text twice."""
    if not is_folder(spark, cache):
        return spark.createDataFrame([], CACHE_SCHEMA).drop("tokenizer")
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _content() -> Column:
    """Digest of a text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _encode_texts(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file)
        for batch in text_slices(batches, "text"):
            counts = [counter.count(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(encode, "content binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text, with no special tokens added.

    Returns one row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit
    (more than ``limit`` tokens). ``cache`` is the folder of known counts; it is made
    if missing and only ever appended to. NULL text counts as empty and has no
    tokens. Rows that share a doc_id, or have none, each get their own text's count.
    An empty table gives an empty result; other columns are ignored.

    Only digests are grouped and joined. Texts move once, and only those to encode.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = tokenizer_version(tokenizer_file)
    docs = docs.select("doc_id", "text")
    index = docs.select(
        "doc_id", _content().alias("content"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    index = stored(index, "text_digests")
    groups = index.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.count("*").alias("copies")
    )
    groups = stored(groups, "distinct_texts")

    missing = groups.join(cached_counts(spark, cache, version), "content", "left_anti")
    missing = missing.select(F.col("content").alias("wanted"), F.col("doc_id").alias("holder"))
    texts = docs.withColumn("content", _content()).join(
        missing, F.col("content").eqNullSafe(F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi"
    )
    learned = _encode_texts(texts, tokenizer_file).dropDuplicates(["content"])
    learned.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    known = groups.join(cached_counts(spark, cache, version), "content")
    known = stored(known, "text_token_counts")
    single = known.where("copies = 1").select("doc_id", "n_bytes", "n_tokens")
    repeated = known.where("copies > 1").select("content", "n_tokens")
    copies = join_groups(index, repeated, "content", "doc_id").where("n_tokens is not null")
    counted = single.unionByName(copies.select("doc_id", "n_bytes", "n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
