"""An exactly-once table sink for ``foreachBatch``.

Each micro-batch is written to its own folder, ``batch_id=<n>/attempt=<uuid>``.
Spark replays a batch with the same id and the same rows after a failure, so a
batch whose folder already holds a completed attempt is skipped; an attempt
that died half-way has no ``_SUCCESS`` marker and is ignored by readers. The
table is the union of the first completed attempt of every batch. Nothing is
ever overwritten or deleted, so a restart can never lose committed rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folders of merged rows are named by the last batch that they cover.
_BASE = "base_upto="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _completed_attempts(spark: SparkSession, batch_dir: str) -> list[str]:
    fs, hpath = _fs(spark, batch_dir)
    if not fs.exists(hpath):
        return []
    done = []
    for status in fs.listStatus(hpath):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith("attempt="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                done.append(path.toString())
    return sorted(done)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to the table unless that batch is already committed."""
    batch_dir = f"{table_dir}/batch_id={batch_id}"
    if _completed_attempts(df.sparkSession, batch_dir):
        return
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    tagged.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def committed_paths(
    spark: SparkSession, table_dir: str, after: int = -1, prefix: str = "batch_id="
) -> list[tuple[int, str]]:
    """``(batch_id, path)`` of the first completed attempt of every committed batch later than ``after``."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and int(name[len(prefix) :]) > after:
            attempts = _completed_attempts(spark, status.getPath().toString())
            if attempts:
                out.append((int(name[len(prefix) :]), attempts[0]))
    return sorted(out)


def _read(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All committed rows, with the ``batch_id`` that wrote them, in one scan."""
    return _read(spark, [path for _, path in committed_paths(spark, table_dir)], schema)


def read_batch(spark: SparkSession, table_dir: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one batch wrote; none if it isn't committed."""
    return _read(spark, _completed_attempts(spark, f"{table_dir}/batch_id={batch_id}")[:1], schema).drop("batch_id")


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``keys``: of all rows written, the greatest by ``newest``.

    Batches are appended as they come. ``compact`` merges them into a new base that
    holds each key once, so readers take the last base and the few batches after
    it. Earlier bases and batches stay on disk; a retention job may remove those
    that a newer base covers.
    """

    folder: str
    schema: T.StructType
    keys: tuple[str, ...]
    newest: tuple[str, ...]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.folder, batch_id)

    def _state(self, spark: SparkSession) -> tuple[int, DataFrame, int]:
        """The last batch that a base covers, the table's rows, and the last batch of all."""
        bases = committed_paths(spark, self.folder, prefix=_BASE)
        covered, base = bases[-1] if bases else (-1, None)
        later = committed_paths(spark, self.folder, after=covered)
        rows = _read(spark, ([base] if base else []) + [path for _, path in later], self.schema)
        if not later:
            return covered, rows, covered
        others = [c for c in rows.columns if c not in self.keys and c not in self.newest]
        # A batch holds a key about once, so merging before the shuffle would only sort every file as a whole.
        by_key = rows.repartition(*self.keys).groupBy(*self.keys)
        kept = by_key.agg(F.max(F.struct(*self.newest, *others)).alias("_row"))
        merged = kept.select(*[c if c in self.keys else F.col(f"_row.{c}").alias(c) for c in rows.columns])
        return covered, merged, later[-1][0]

    def compact(self, spark: SparkSession) -> None:
        """Write a base that covers all committed batches, unless there is one."""
        covered, rows, last = self._state(spark)
        if last > covered:
            rows.write.mode("errorifexists").parquet(f"{self.folder}/{_BASE}{last}/attempt={uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._state(spark)[1].drop("batch_id")

