"""Shared delivery measures, written once and used by every report.

All of them are plain column expressions over an orders frame whose three
dates are already DATE columns (see ``operators.orders.current_orders``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipsight.functions.text import normalize_status


def delay_days() -> Column:
    """Days between promised and actual delivery; negative when early, NULL if a date is missing."""
    return F.datediff(F.col("actual_delivery_date"), F.col("expected_delivery_date"))


def transit_days() -> Column:
    """Days from order to delivery."""
    return F.datediff(F.col("actual_delivery_date"), F.col("order_date"))


def is_late() -> Column:
    """Delivered after the promised date. NULL when the delay is unknown."""
    return delay_days() > 0


def is_exact_day() -> Column:
    """Delivered on the promised day exactly (an early order is neither late nor this)."""
    return delay_days() == 0


def is_on_time() -> Column:
    """Delivered no later than promised; early deliveries count."""
    return F.col("actual_delivery_date") <= F.col("expected_delivery_date")


def is_delivered() -> Column:
    return normalize_status(F.col("status")) == F.lit("delivered")


def is_closed() -> Column:
    """The status says that the order is finished or on its way back; a NULL status says neither."""
    closed = normalize_status(F.col("status")).isin("delivered", "returned", "cancelled", "rto initiated")
    return F.coalesce(closed, F.lit(False))


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (NULL gives 0)."""
    return F.when(predicate, 1).otherwise(0)


def count_where(predicate: Column) -> Column:
    """Aggregate: rows where the predicate holds; NULL counts as false, no rows give 0."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))
