"""Token ids of a corpus as Parquet files that can be read selectively.

A row is a document: doc_id, n_tokens and the ids as a list column. Ids are
dictionary-encoded, or delta-encoded where a dictionary grows too large. Row
groups and pages have set sizes, and rows lie in ascending doc_id order, so the
page index lets a reader fetch a range of documents, or the token counts alone,
without touching other ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipsight.llm.common import stored
from shipsight.llm.word_tokens import text_slices, with_end, word_tokenizer
from shipsight.session import ship_package

_LAYOUT = {
    "parquet.writer.version": "v2",  # delta encoding for integers outside a dictionary
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "snappy",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the files, ascending by doc_id.

    NULL text is empty and gives the end id alone. Rows with a NULL doc_id come
    first; rows that share a doc_id are written as separate documents, ordered by
    text. An empty table gives files without rows; other columns are ignored.
    Texts are sorted before they are encoded, so only text is shuffled.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in text_slices(batches, "text"):
            starts, ids = with_end(*tokenizer.encode(batch["text"]), end_id)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(starts)), lists], ["doc_id", "n_tokens", "ids"]
            )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    tokens = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>"
    )
    tokens.write.mode("errorifexists").options(**_LAYOUT).parquet(path)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document its file, its length and the checksum of its ids.

    Returns doc_id, file, n_tokens, ids_crc32 (unsigned, over little-endian
    unsigned 32-bit ids).
    """
    ship_package(spark)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            offsets = lists.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:])]
            lengths = pa.array(np.diff(offsets).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["file"], lengths, pa.array(sums, pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"],
            )

    read = spark.read.parquet(path).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))
    return read.mapInArrow(checksums, "doc_id long, file string, n_tokens long, ids_crc32 long")


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``, the tokens of all documents before each, to what token_file_index read.

    Offsets come from a sum per file first, so no task sees more than one file's documents.
    """
    documents = stored(documents, "token_file_index")
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.col("first_id").asc_nulls_first(), "file")
    files = documents.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("tokens"))
    files = files.withColumn("before", F.sum("tokens").over(in_order) - F.col("tokens")).select("file", "before")
    within = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32")
    so_far = F.sum("n_tokens").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return (
        documents.withColumn("_until", so_far)
        .join(files, "file")
        .select("doc_id", (F.col("before") + F.col("_until") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
    )
