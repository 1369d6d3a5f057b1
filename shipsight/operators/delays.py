"""Delivery delay reports over the current orders.

Every function takes the orders frame of ``entities.current_orders`` (one row
per order, dates parsed) and returns a lazily planned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import count_where, delay_days, flag, is_late
from shipsight.functions.rounding import exact_mean, percentage, rounded_ratio
from shipsight.operators.entities import ORDERS_CTE, ROUTE_DIM_CTE, WAREHOUSES_CTE
from shipsight.operators.ranking import rank_within
from shipsight.operators.stats import STAT_COLUMNS, order_stat_columns, order_stats

_LEVELS = {"region": "by_region", "warehouse_id": "by_warehouse", "month": "by_month"}


def order_delay(orders: DataFrame) -> DataFrame:
    """Every order's delay in days against the promised date, most delayed first.

    The order id is a secondary sort key so that range partitioning can split
    the many orders sharing one delay value across tasks.
    """
    return orders.select(
        "order_id",
        "order_date",
        "expected_delivery_date",
        "actual_delivery_date",
        delay_days().alias("delay_days"),
    ).orderBy(F.col("delay_days").desc_nulls_last(), F.col("order_id"))


def with_delay_columns(orders: DataFrame) -> DataFrame:
    """Add ``delay_days`` and ``is_late`` (1 if delivered after the promised date, else 0)."""
    return orders.select(
        "order_id",
        "route_id",
        "warehouse_id",
        "order_date",
        "expected_delivery_date",
        "actual_delivery_date",
        "order_value",
        "status",
        delay_days().alias("delay_days"),
        flag(is_late()).alias("is_late"),
    )


def late_orders_by_route(orders: DataFrame) -> DataFrame:
    """Late orders per route id as given on the orders (NULL is a group), zeros included."""
    return orders.groupBy("route_id").agg(count_where(is_late()).alias("delayed_orders"))


def late_order_total(orders: DataFrame) -> DataFrame:
    """One row: the number of late orders."""
    return orders.agg(count_where(is_late()).alias("delayed_orders"))


def orders_by_route(orders: DataFrame) -> DataFrame:
    """Orders per route id; the NULL group counts ``route_id`` values and so shows 0."""
    return orders.groupBy("route_id").agg(F.count("route_id").alias("total_orders"))


def late_order_share(orders: DataFrame) -> DataFrame:
    """One row: late orders as a fraction of all orders, 4 places."""
    return orders.agg(
        rounded_ratio(count_where(is_late()), F.count(F.lit(1)), 4).alias("late_share")
    )


def _route_delay_means(orders: DataFrame) -> DataFrame:
    stats = order_stats(orders, "route_id")
    return stats.select(
        "route_id",
        rounded_ratio(F.col("delay_sum"), F.col("delay_n"), 4).alias("avg_delay_days"),
        F.col("orders").alias("total_orders"),
        F.col("late").alias("delayed_orders"),
    )


def _top_by_delay(means: DataFrame, k: int) -> DataFrame:
    return means.orderBy(
        F.col("avg_delay_days").desc_nulls_last(), F.col("route_id").asc_nulls_last()
    ).limit(k)


def top_delayed_routes(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k route ids with the highest mean delay (4 places); early orders lower the mean."""
    return _top_by_delay(_route_delay_means(orders), k).select("route_id", "avg_delay_days")


def top_delayed_routes_detail(orders: DataFrame, routes: DataFrame, k: int = 10) -> DataFrame:
    """``top_delayed_routes`` with order and late counts and the route's endpoints and distance.

    Groups use the order's own route id, so an unknown route keeps its id with
    NULL details. Only the k winners meet the route table, as a broadcast of k rows.
    """
    top = _top_by_delay(_route_delay_means(orders), k)
    detail = routes.select("route_id", "start_location", "end_location", "distance_km")
    joined = F.broadcast(top).join(detail, "route_id", "left")
    return joined.select(
        "route_id",
        "avg_delay_days",
        "total_orders",
        "delayed_orders",
        "start_location",
        "end_location",
        F.col("distance_km").cast("double").alias("distance_km"),
    ).orderBy(F.col("avg_delay_days").desc_nulls_last(), F.col("route_id").asc_nulls_last())


def order_delay_rank(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Rank every order by delay (greatest first) within its warehouse, with the warehouse name.

    ``warehouses`` holds one row per warehouse and has a fixed, small size, so it
    is broadcast; the ranking itself is computed on counts (``rank_within``).
    """
    rows = orders.select("order_id", "route_id", "warehouse_id", delay_days().alias("delay_days"))
    ranked = rank_within(rows, "warehouse_id", "delay_days", "delay_rank")
    names = warehouses.select("warehouse_id", "warehouse_name")
    return ranked.join(F.broadcast(names), "warehouse_id", "left").select(
        "order_id", "route_id", "warehouse_id", "warehouse_name", "delay_days", "delay_rank"
    )


def warehouse_delay_ranks(orders: DataFrame) -> DataFrame:
    """Per order: warehouse id and delay rank, sorted by warehouse then rank.

    The order id is carried as a last sort key, so that the range partitioner
    can cut a warehouse's many equal ranks into several tasks, then dropped.
    """
    rows = orders.select("order_id", "warehouse_id", delay_days().alias("delay_days"))
    ranked = rank_within(rows, "warehouse_id", "delay_days", "delay_rank")
    return ranked.orderBy(
        F.col("warehouse_id").asc_nulls_first(), F.col("delay_rank"), F.col("order_id")
    ).select("warehouse_id", "delay_rank")


def orders_by_warehouse(orders: DataFrame) -> DataFrame:
    """Orders per warehouse id, NULL and unknown ids included."""
    return orders.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("total_orders"))


def monthly_delay_trend(orders: DataFrame) -> DataFrame:
    """Per month of the order date: orders, late orders, mean delay and late percentage."""
    stats = order_stats(orders.withColumn("month", F.trunc("order_date", "month")), "month")
    return stats.select(
        "month",
        F.col("orders").alias("total_orders"),
        F.col("late").alias("delayed_orders"),
        rounded_ratio(F.col("delay_sum"), F.col("delay_n"), 2).alias("avg_delay_days"),
        percentage(F.col("late"), F.col("orders")).alias("delayed_pct"),
    ).orderBy(F.col("month").asc_nulls_first())


def delay_subtotals(orders: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Delay at eight levels at once: by every combination of region, warehouse and month of the order date.

    ``by_region``, ``by_warehouse`` and ``by_month`` say by what a row's level groups,
    which tells a subtotal from orders that lack the value. Orders are summed per
    route, warehouse and month before they meet the routes and are summed up.
    """
    stats = orders.withColumn("month", F.trunc("order_date", "month")).groupBy("route_id", "warehouse_id", "month")
    regions = route_dim.select("route_id", F.col("start_location").alias("region"))
    placed = stats.agg(*order_stat_columns()).join(regions, "route_id", "left")
    levels = placed.cube("region", "warehouse_id", "month").agg(
        *[(1 - F.grouping(c)).cast("int").alias(name) for c, name in _LEVELS.items()], *[F.sum(c).alias(c) for c in STAT_COLUMNS]
    )
    return levels.select(
        *_LEVELS.values(),
        *_LEVELS,
        F.col("orders").alias("total_orders"),
        F.col("late").alias("delayed_orders"),
        rounded_ratio(F.col("delay_sum"), F.col("delay_n"), 2).alias("avg_delay_days"),
        percentage(F.col("late"), F.col("orders")).alias("delayed_pct"),
    )


def route_delay_by_weekday(orders: DataFrame) -> DataFrame:
    """Per route and ISO weekday of the order date (1 = Monday .. 7 = Sunday): delay and late share.

    Shows on which weekdays a route's deliveries slip, to time route changes.
    A NULL route or an unparseable order date forms its own group. One
    aggregation keyed by ``(route, weekday)``, combined map-side, so the metro
    routes cost no more in the shuffle than any other route.
    """
    weekday = (F.weekday("order_date") + F.lit(1)).alias("weekday")
    stats = orders.withColumn("weekday", weekday).groupBy("route_id", "weekday").agg(*order_stat_columns())
    return stats.select(
        "route_id",
        "weekday",
        F.col("orders").alias("total_orders"),
        F.col("late").alias("delayed_orders"),
        rounded_ratio(F.col("delay_sum"), F.col("delay_n"), 2).alias("avg_delay_days"),
        percentage(F.col("late"), F.col("orders")).alias("delayed_pct"),
    )


def approx_route_delay_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route id: exact count of orders with a delay, approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot route is
    summarised map-side; its rank error is at most count / ``accuracy``.
    """
    delay = delay_days()
    q = F.percentile_approx(delay, [0.5, 0.9], accuracy)
    return (
        orders.where(delay.isNotNull())
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("orders_with_delay"), q.alias("_q"))
        .select(
            "route_id",
            "orders_with_delay",
            F.col("_q")[0].cast("int").alias("p50_delay"),
            F.col("_q")[1].cast("int").alias("p90_delay"),
        )
    )


def mean_delay(orders: DataFrame, places: int = 2) -> DataFrame:
    """One row: the mean delay in days over orders with a known delay."""
    return orders.agg(exact_mean(delay_days(), places).alias("avg_delay_days"))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.

_late = _q.late()
_order_cols = "order_id, order_date, expected_delivery_date, actual_delivery_date"

ORDER_DELAY_SQL = _q.with_ctes(
    ORDERS_CTE,
    body=f"SELECT {_order_cols}, delay_days FROM od ORDER BY delay_days DESC NULLS LAST",
)

WITH_DELAY_COLUMNS_SQL = _q.with_ctes(
    ORDERS_CTE,
    body="""SELECT order_id, route_id, warehouse_id, order_date, expected_delivery_date,
       actual_delivery_date, order_value, status, delay_days,
       CASE WHEN delay_days > 0 THEN 1 ELSE 0 END AS is_late FROM od""",
)

LATE_ORDERS_BY_ROUTE_SQL = _q.with_ctes(
    ORDERS_CTE, body=f"SELECT route_id, CAST({_late} AS BIGINT) AS delayed_orders FROM od GROUP BY route_id"
)

LATE_ORDER_TOTAL_SQL = _q.with_ctes(ORDERS_CTE, body=f"SELECT CAST({_late} AS BIGINT) AS delayed_orders FROM od")

ORDERS_BY_ROUTE_SQL = _q.with_ctes(
    ORDERS_CTE, body="SELECT route_id, count(route_id) AS total_orders FROM od GROUP BY route_id"
)

LATE_ORDER_SHARE_SQL = _q.with_ctes(
    ORDERS_CTE, body=f"SELECT {_q.ratio(_late, 'count(*)', 4)} AS late_share FROM od"
)

_ROUTE_MEANS = f"""means AS (
  SELECT route_id, {_q.mean('delay_days', 4)} AS avg_delay_days, count(*) AS total_orders,
         CAST({_late} AS BIGINT) AS delayed_orders
  FROM od GROUP BY route_id
  ORDER BY avg_delay_days DESC NULLS LAST, route_id ASC NULLS LAST LIMIT 10
)"""

TOP_DELAYED_ROUTES_SQL = _q.with_ctes(
    ORDERS_CTE,
    _ROUTE_MEANS,
    body="SELECT route_id, avg_delay_days FROM means ORDER BY avg_delay_days DESC NULLS LAST, route_id ASC NULLS LAST",
)

TOP_DELAYED_ROUTES_DETAIL_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    _ROUTE_MEANS,
    body="""SELECT m.route_id, m.avg_delay_days, m.total_orders, m.delayed_orders,
       r.start_location, r.end_location, CAST(r.distance_km AS DOUBLE) AS distance_km
FROM means m LEFT JOIN route_dim r ON m.route_id = r.route_id
ORDER BY m.avg_delay_days DESC NULLS LAST, m.route_id ASC NULLS LAST""",
)

ORDER_DELAY_RANK_SQL = _q.with_ctes(
    ORDERS_CTE,
    WAREHOUSES_CTE,
    body="""SELECT o.order_id, o.route_id, o.warehouse_id, w.warehouse_name, o.delay_days,
       CAST(rank() OVER (PARTITION BY o.warehouse_id ORDER BY o.delay_days DESC NULLS LAST) AS INTEGER) AS delay_rank
FROM od o LEFT JOIN wh w ON o.warehouse_id = w.warehouse_id""",
)

WAREHOUSE_DELAY_RANKS_SQL = _q.with_ctes(
    ORDERS_CTE,
    body="""SELECT warehouse_id,
       CAST(rank() OVER (PARTITION BY warehouse_id ORDER BY delay_days DESC NULLS LAST) AS INTEGER) AS delay_rank
FROM od ORDER BY warehouse_id NULLS FIRST, delay_rank""",
)

ORDERS_BY_WAREHOUSE_SQL = _q.with_ctes(
    ORDERS_CTE, body="SELECT warehouse_id, count(*) AS total_orders FROM od GROUP BY warehouse_id"
)

MONTHLY_DELAY_TREND_SQL = _q.with_ctes(
    ORDERS_CTE,
    body=f"""SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS total_orders,
       CAST({_late} AS BIGINT) AS delayed_orders, {_q.mean('delay_days', 2)} AS avg_delay_days,
       {_q.pct(_late, 'count(*)')} AS delayed_pct
FROM od GROUP BY 1 ORDER BY 1 NULLS FIRST""",
)

ROUTE_DELAY_BY_WEEKDAY_SQL = _q.with_ctes(
    ORDERS_CTE,
    body=f"""SELECT route_id, CAST(isodow(order_date) AS INTEGER) AS weekday, count(*) AS total_orders,
       CAST({_late} AS BIGINT) AS delayed_orders, {_q.mean('delay_days', 2)} AS avg_delay_days,
       {_q.pct(_late, 'count(*)')} AS delayed_pct
FROM od GROUP BY 1, 2""",
)

DELAY_SUBTOTALS_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    """placed AS (SELECT r.start_location AS region, warehouse_id, CAST(date_trunc('month', order_date) AS DATE) AS month, delay_days
  FROM od LEFT JOIN route_dim r ON r.route_id = od.route_id)""",
    body=f"""SELECT CAST(1 - grouping(region) AS INTEGER) AS by_region, CAST(1 - grouping(warehouse_id) AS INTEGER) AS by_warehouse,
       CAST(1 - grouping(month) AS INTEGER) AS by_month, region, warehouse_id, month, count(*) AS total_orders,
       {_q.late()} AS delayed_orders, {_q.mean('delay_days', 2)} AS avg_delay_days, {_q.pct(_q.late(), 'count(*)')} AS delayed_pct
FROM placed GROUP BY CUBE (region, warehouse_id, month)""",
)
