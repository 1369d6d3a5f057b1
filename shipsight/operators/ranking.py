"""Ranking within groups without one task per group.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sends every row of a group to
one task, and the feeds are skewed: one warehouse handles a fifth of all orders.
A rank only depends on how many rows of the group have a greater value, so it is
computed on the small table of counts per ``(g, v)`` and joined back to the rows
on both keys. The join back keeps the rows where they are (the counts table is
broadcast by adaptive execution when it is small, and a skewed join partition is
split when it is not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    group: str,
    value: str,
    out: str,
    descending: bool = True,
) -> DataFrame:
    """Add ``out`` = 1 + rows of the same ``group`` with a strictly better ``value``.

    Ties share a rank and leave gaps, as ``rank()`` does. NULL groups form one
    group; NULL values rank after all others and share one rank.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    before = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        F.col(group).alias("_g"),
        F.col(value).alias("_v"),
        (F.lit(1) + F.coalesce(F.sum("_rows").over(before), F.lit(0))).cast("int").alias(out),
    )
    joined = df.join(
        ranks,
        df[group].eqNullSafe(ranks["_g"]) & df[value].eqNullSafe(ranks["_v"]),
        "left",
    )
    return joined.drop("_g", "_v")
