"""Warehouse reports: processing time, scorecards, bottlenecks and on-time ranking.

``warehouses`` is the distinct warehouse register (one row per id). It has a
fixed size (a few dozen sites, independent of order volume), so it is broadcast
to the per-warehouse order stats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.rounding import exact_mean, percentage
from shipsight.operators.entities import ORDERS_CTE, WAREHOUSES_CTE
from shipsight.operators.stats import order_stats


def slowest_warehouses(warehouses: DataFrame, k: int = 3) -> DataFrame:
    """The k warehouses with the longest mean processing time, whole rows."""
    return warehouses.orderBy(
        F.col("average_processing_time_min").desc_nulls_last(), F.col("warehouse_id")
    ).limit(k)


def _warehouse_stats(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    stats = order_stats(orders.where(F.col("warehouse_id").isNotNull()), "warehouse_id")
    return stats.join(F.broadcast(warehouses), "warehouse_id")


def warehouse_scorecard(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per known warehouse with orders: orders, late, exact-day deliveries and late percentage (4 places)."""
    return _warehouse_stats(orders, warehouses).select(
        "warehouse_id",
        "warehouse_name",
        "city",
        F.col("orders").alias("total_orders"),
        F.col("late").alias("delayed_orders"),
        F.col("exact_day").alias("on_time_orders"),
        percentage(F.col("late"), F.col("orders"), 4).alias("delayed_pct"),
    )


def processing_time_mean(warehouses: DataFrame) -> DataFrame:
    """One row: mean processing time over warehouses, 2 places."""
    return warehouses.agg(
        exact_mean(F.col("average_processing_time_min"), 2, scale=2).alias("mean_processing_time")
    )


def bottleneck_warehouses(warehouses: DataFrame) -> DataFrame:
    """Warehouses whose processing time is strictly above the (rounded) mean over all of them."""
    mean = processing_time_mean(warehouses).select(
        F.col("mean_processing_time").cast("decimal(20,2)").alias("_m")
    )
    return (
        warehouses.crossJoin(F.broadcast(mean))
        .where(F.col("average_processing_time_min") > F.col("_m"))
        .drop("_m")
    )


def warehouse_on_time_rank(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Rank warehouses by the share of orders delivered on the exact promised day.

    The ranking window has no partition, but it runs after aggregation over at
    most one row per warehouse.
    """
    scored = _warehouse_stats(orders, warehouses).select(
        "warehouse_id",
        "warehouse_name",
        F.col("orders").alias("total_orders"),
        F.col("exact_day").alias("on_time_orders"),
        percentage(F.col("exact_day"), F.col("orders"), 4).alias("on_time_pct"),
    )
    return scored.withColumn(
        "ranking", F.rank().over(Window.orderBy(F.col("on_time_pct").desc_nulls_last())).cast("int")
    )


def warehouse_summary(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One row: bottleneck count, processing time range and exact-day on-time range."""
    bottlenecks = bottleneck_warehouses(warehouses).agg(F.count(F.lit(1)).alias("bottlenecks"))
    times = warehouses.agg(
        F.min("average_processing_time_min").cast("double").alias("min_processing_time"),
        F.max("average_processing_time_min").cast("double").alias("max_processing_time"),
    )
    ranks = warehouse_on_time_rank(orders, warehouses).agg(
        F.min("on_time_pct").alias("min_on_time_pct"),
        F.max("on_time_pct").alias("max_on_time_pct"),
    )
    return bottlenecks.crossJoin(times).crossJoin(ranks)


def warehouse_capacity_load(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per known warehouse and order day: orders dispatched against the site's capacity.

    ``load_pct`` is orders as a percentage of capacity (2 places; NULL without a
    capacity) and ``over_capacity`` marks the days above it. Orders without a
    parseable order date cannot be placed on a day and are left out (the
    quarantine lists them). Orders are counted per ``(warehouse, day)`` map-side
    before they meet the register, so the busiest site is never shuffled row by row.
    """
    daily = (
        orders.where(F.col("warehouse_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("warehouse_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    sites = warehouses.select("warehouse_id", "warehouse_name", "capacity")
    return daily.join(F.broadcast(sites), "warehouse_id").select(
        "warehouse_id",
        "warehouse_name",
        "order_date",
        "orders",
        "capacity",
        percentage(F.col("orders"), F.col("capacity")).alias("load_pct"),
        (F.col("orders") > F.col("capacity")).alias("over_capacity"),
    )


# Reference SQL (DuckDB over the raw tables) stating what each report returns.

_late = _q.late("o.delay_days")
_exact = "count_if(coalesce(o.delay_days = 0, false))"

SLOWEST_WAREHOUSES_SQL = _q.with_ctes(
    WAREHOUSES_CTE,
    body="SELECT * FROM wh ORDER BY average_processing_time_min DESC NULLS LAST, warehouse_id LIMIT 3",
)

WAREHOUSE_SCORECARD_SQL = _q.with_ctes(
    ORDERS_CTE,
    WAREHOUSES_CTE,
    body=f"""SELECT w.warehouse_id, w.warehouse_name, w.city, count(*) AS total_orders,
       CAST({_late} AS BIGINT) AS delayed_orders, CAST({_exact} AS BIGINT) AS on_time_orders,
       {_q.pct(_late, 'count(*)', 4)} AS delayed_pct
FROM od o JOIN wh w ON o.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_id, w.warehouse_name, w.city""",
)

_BOTTLENECKS = f"""bottlenecks AS (
  SELECT wh.* FROM wh,
       (SELECT {_q.mean('average_processing_time_min', 2, scale=2)} AS m FROM wh) mean_time
  WHERE wh.average_processing_time_min > mean_time.m
)"""

BOTTLENECK_WAREHOUSES_SQL = _q.with_ctes(WAREHOUSES_CTE, _BOTTLENECKS, body="SELECT * FROM bottlenecks")

_ON_TIME_RANK = f"""ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY on_time_pct DESC) AS INTEGER) AS ranking FROM (
    SELECT w.warehouse_id, w.warehouse_name, count(*) AS total_orders,
           CAST({_exact} AS BIGINT) AS on_time_orders, {_q.pct(_exact, 'count(*)', 4)} AS on_time_pct
    FROM od o JOIN wh w ON o.warehouse_id = w.warehouse_id
    GROUP BY w.warehouse_id, w.warehouse_name)
)"""

WAREHOUSE_ON_TIME_RANK_SQL = _q.with_ctes(ORDERS_CTE, WAREHOUSES_CTE, _ON_TIME_RANK, body="SELECT * FROM ranked")

WAREHOUSE_SUMMARY_SQL = _q.with_ctes(
    ORDERS_CTE,
    WAREHOUSES_CTE,
    _BOTTLENECKS,
    _ON_TIME_RANK,
    body="""SELECT (SELECT count(*) FROM bottlenecks) AS bottlenecks,
       (SELECT CAST(min(average_processing_time_min) AS DOUBLE) FROM wh) AS min_processing_time,
       (SELECT CAST(max(average_processing_time_min) AS DOUBLE) FROM wh) AS max_processing_time,
       (SELECT min(on_time_pct) FROM ranked) AS min_on_time_pct,
       (SELECT max(on_time_pct) FROM ranked) AS max_on_time_pct""",
)

WAREHOUSE_CAPACITY_LOAD_SQL = _q.with_ctes(
    ORDERS_CTE,
    WAREHOUSES_CTE,
    body=f"""SELECT w.warehouse_id, w.warehouse_name, o.order_date, count(*) AS orders, w.capacity,
       {_q.pct('count(*)', 'w.capacity')} AS load_pct, count(*) > w.capacity AS over_capacity
FROM od o JOIN wh w ON o.warehouse_id = w.warehouse_id
WHERE o.order_date IS NOT NULL
GROUP BY w.warehouse_id, w.warehouse_name, o.order_date, w.capacity""",
)
