"""Pieces that several corpus operators share: word rules, stored intermediate tables, joins to skewed groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsight.sources.storage import new_run_dir, save_snapshot

#: A word is a run of anything but ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it read back.

    Later steps start from the files, so they neither recompute the plan nor
    depend on the executors that ran it.
    """
    return save_snapshot(df, new_run_dir(df.sparkSession, job))


def count_words(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def join_groups(rows: DataFrame, groups: DataFrame, key: str, salt_from: str, salts: int = 16) -> DataFrame:
    """Left-join ``rows`` to one row per repeated ``key``, in ``salts`` parts per key.

    A key that holds a third of all rows is spread over ``salts`` partitions;
    ``groups`` must be small next to ``rows``, since it is repeated that often.
    NULL keys match nothing.
    """
    salted = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(F.lit("salt"), salt_from), F.lit(salts)).cast("int"))
    return spread.join(salted, [key, "_salt"], "left").drop("_salt")


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id is among ``ids``; a NULL id matches NULL."""
    wanted = ids.select(F.col("doc_id").alias("_wanted_id"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_wanted_id"]), "left_semi")
