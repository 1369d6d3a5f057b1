"""Where jobs write: snapshots, cleaned tables, reports and stream checkpoints.

Everything goes below the shared folder the cluster names in
``spark.checkpoint.dir``, so written tables and streaming state survive the loss
of an executor (or of the machine that started the job). Only a local-mode
session without that setting gets a fresh folder of its own under the system
temporary directory; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions that lack one."""
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        # The setting itself is fixed once the session starts; the context's
        # checkpoint folder can still be set, and is read back above.
        value = tempfile.mkdtemp(prefix="shipsight-")
        spark.sparkContext.setCheckpointDir(value)
    return value


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path unique to one run of a job, below the shared folder (not created yet)."""
    return os.path.join(shared_dir(spark), "shipsight", job, uuid.uuid4().hex)


class SnapshotExists(FileExistsError):
    """The snapshot folder already holds data."""


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, in whatever store it lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def save_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new snapshot folder and return the rows read back from it.

    An existing folder is never overwritten: the write is refused before any
    file is touched. Reading back cuts the lineage, so later steps start from
    the stored files rather than recomputing the plan.
    """
    spark = df.sparkSession
    if _path_exists(spark, path):
        raise SnapshotExists(f"snapshot folder already exists: {path}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_snapshots(
    tables: Mapping[str, tuple[Callable[[], DataFrame], str]], concurrency: int = 4
) -> dict[str, DataFrame]:
    """Write independent snapshots as concurrent Spark jobs; return each read back, by name.

    ``tables`` maps a name to a function building the DataFrame and the folder it
    goes to. Small jobs (per-route or per-warehouse reports) use few tasks each;
    running up to ``concurrency`` of them at once lets the scheduler fill the
    cores one job leaves idle. A failed write fails the whole call.
    """

    def write(item: tuple[str, tuple[Callable[[], DataFrame], str]]) -> tuple[str, DataFrame]:
        name, (build, path) = item
        return name, save_snapshot(build(), path)

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        return dict(pool.map(write, tables.items()))
