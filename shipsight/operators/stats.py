"""Per-key partial sums of orders and scans, the building block of the reports.

Reports that join orders to routes or warehouses first reduce the orders to one
row per foreign key here. The aggregation combines map-side, so the metro routes
and the busiest warehouse are never shuffled row by row, and the join that
follows sees one row per key instead of every order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsight.functions.measures import (
    count_where,
    delay_days,
    is_exact_day,
    is_late,
    is_on_time,
    transit_days,
)


def order_stats(orders: DataFrame, key: str) -> DataFrame:
    """Per ``key`` (NULL is a group): order count, late, exact-day and on-time counts, delay and transit sums."""
    return orders.groupBy(key).agg(*order_stat_columns())


def order_stat_columns() -> list[Column]:
    delay = delay_days()
    transit = transit_days()
    return [
        F.count(F.lit(1)).alias("orders"),
        count_where(is_late()).alias("late"),
        count_where(is_exact_day()).alias("exact_day"),
        count_where(is_on_time()).alias("on_time"),
        F.sum(delay).alias("delay_sum"),
        F.count(delay).alias("delay_n"),
        F.sum(transit).alias("transit_sum"),
        F.count(transit).alias("transit_n"),
    ]


STAT_COLUMNS = ["orders", "late", "exact_day", "on_time", "delay_sum", "delay_n", "transit_sum", "transit_n"]


def merge_stats(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate partial stats to coarser keys (sums of sums)."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in STAT_COLUMNS])


def _scan_stat_columns() -> list[Column]:
    minutes = F.col("delay_minutes")
    return [
        F.count(F.lit(1)).alias("scans"),
        count_where(minutes > 0).alias("delayed_scans"),
        F.sum(minutes.cast("bigint")).alias("minutes_sum"),
        F.count(minutes).alias("minutes_n"),
    ]


SCAN_STAT_COLUMNS = ["scans", "delayed_scans", "minutes_sum", "minutes_n"]


def scans_by_order(scans: DataFrame) -> DataFrame:
    """Per order_id: its ``scan_stats`` and its latest scan as ``last`` (checkpoint_time, checkpoint).

    The functions below, and the reports built on them, take scans or this summary of
    them. A job that writes several reports stores it, so the scans are shuffled once.
    """
    last = F.max(F.struct("checkpoint_time", "checkpoint")).alias("last")
    return scans.groupBy("order_id").agg(*_scan_stat_columns(), last)


def _summarised(scans: DataFrame) -> bool:
    return "last" in scans.columns


def scan_stats(scans: DataFrame) -> DataFrame:
    """Per order_id: scans, delayed scans (delay_minutes > 0) and the sum and count of delay minutes."""
    if _summarised(scans):
        return scans.select("order_id", *SCAN_STAT_COLUMNS)
    return scans.groupBy("order_id").agg(*_scan_stat_columns())


def last_scans(scans: DataFrame) -> DataFrame:
    """Per order_id the latest scan, ``last``: greatest time (a NULL time loses), ties by checkpoint descending."""
    summary = scans if _summarised(scans) else scans_by_order(scans)
    return summary.select("order_id", "last")


def delayed_scan_counts(scans: DataFrame) -> DataFrame:
    """(order_id, delayed_scans) of the orders with at least one delayed scan."""
    if _summarised(scans):
        return scans.where(F.col("delayed_scans") > 0).select("order_id", "delayed_scans")
    delayed = scans.where(F.col("delay_minutes") > 0)
    return delayed.groupBy("order_id").agg(F.count(F.lit(1)).alias("delayed_scans"))
