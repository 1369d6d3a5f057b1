"""Delivery KPIs: regional delay, on-time rates of delivered orders, the dashboard and its targets.

"On time" here means delivered no later than promised (early deliveries count),
over orders whose status is delivered; the warehouse scorecard's exact-day rule
is a different measure and lives in ``warehouses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import count_where, delay_days, is_delivered, is_on_time
from shipsight.functions.rounding import exact_mean, percentage, rounded_ratio
from shipsight.operators.entities import AGENTS_CTE, ORDERS_CTE, ROUTE_DIM_CTE, WAREHOUSES_CTE
from shipsight.operators.stats import merge_stats, order_stats


def region_delay(orders: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Per region (route start place): orders, mean delay, late orders and late percentage."""
    stats = order_stats(orders.where(F.col("route_id").isNotNull()), "route_id")
    regions = route_dim.select("route_id", F.col("start_location").alias("region"))
    merged = merge_stats(stats.join(regions, "route_id"), "region")
    return merged.select(
        "region",
        F.col("orders").alias("total_orders"),
        rounded_ratio(F.col("delay_sum"), F.col("delay_n"), 2).alias("avg_delay_days"),
        F.col("late").alias("delayed_orders"),
        percentage(F.col("late"), F.col("orders")).alias("delayed_pct"),
    ).orderBy(F.col("avg_delay_days").desc_nulls_last(), F.col("region"))


def delivered_orders(orders: DataFrame) -> DataFrame:
    return orders.where(is_delivered())


def _on_time_columns():
    return [
        F.col("orders").alias("total_orders"),
        F.col("on_time").alias("on_time_orders"),
        percentage(F.col("on_time"), F.col("orders")).alias("on_time_pct"),
    ]


def on_time_overall(orders: DataFrame) -> DataFrame:
    """One row over delivered orders: count, on-time count and on-time percentage."""
    delivered = delivered_orders(orders)
    counted = delivered.agg(
        F.count(F.lit(1)).alias("orders"), count_where(is_on_time()).alias("on_time")
    )
    return counted.select(*_on_time_columns())


def on_time_by_warehouse(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """On-time percentage of delivered orders per warehouse name (shared names merge).

    Orders with a NULL or unknown warehouse form one group with a NULL name.
    """
    stats = order_stats(delivered_orders(orders), "warehouse_id")
    names = warehouses.select("warehouse_id", "warehouse_name")
    joined = stats.join(F.broadcast(names), "warehouse_id", "left")
    return merge_stats(joined, "warehouse_name").select("warehouse_name", *_on_time_columns())


def on_time_by_region(orders: DataFrame, route_dim: DataFrame) -> DataFrame:
    """On-time percentage of delivered orders per region, best first; unknown routes form a NULL region."""
    stats = order_stats(delivered_orders(orders), "route_id").withColumnRenamed("route_id", "_rid")
    regions = route_dim.select("route_id", F.col("start_location").alias("region"))
    joined = stats.join(regions, stats["_rid"] == regions["route_id"], "left")
    merged = merge_stats(joined, "region")
    return merged.select(
        "region",
        F.col("orders").alias("total_orders"),
        percentage(F.col("on_time"), F.col("orders")).alias("on_time_pct"),
    ).orderBy(F.col("on_time_pct").desc_nulls_last(), F.col("region"))


def order_indicators(orders: DataFrame) -> DataFrame:
    """One row of the dashboard's order indicators over delivered orders."""
    delivered = delivered_orders(orders)
    delay = delay_days()
    return delivered.agg(
        F.count(F.lit(1)).alias("total_orders"),
        percentage(count_where(is_on_time()), F.count(F.lit(1))).alias("on_time_pct"),
        exact_mean(delay, 2).alias("avg_delay_days"),
        F.sum("order_value").cast("decimal(28,2)").alias("total_order_value"),
    )


def kpi_dashboard(
    orders: DataFrame,
    warehouses: DataFrame,
    route_dim: DataFrame,
    agents: DataFrame,
) -> DataFrame:
    """One row, ten indicators: delivered orders, warehouses, routes and agents.

    Each part is a global aggregation that reduces to one row; the one-row parts
    are then cross-joined (broadcast nested loops over single rows).
    """
    order_part = order_indicators(orders)
    warehouse_part = warehouses.agg(
        F.count(F.lit(1)).alias("total_warehouses"),
        exact_mean(F.col("average_processing_time_min"), 2, scale=2).alias("avg_processing_time"),
    )
    route_part = route_dim.agg(
        F.count(F.lit(1)).alias("total_routes"),
        F.round(F.avg("traffic_delay_min"), 2).cast("double").alias("avg_traffic_delay"),
    )
    agent_part = agents.agg(
        F.count(F.lit(1)).alias("total_agents"),
        exact_mean(F.col("on_time_delivery_percentage"), 2, scale=2).alias("avg_agent_performance"),
    )
    return order_part.crossJoin(warehouse_part).crossJoin(route_part).crossJoin(agent_part)


DEFAULT_TARGETS = [
    # kpi, target, comparison that means "met"
    ("on_time_pct", 95.0, ">="),
    ("avg_delay_days", 1.0, "<"),
    ("avg_processing_time", 60.0, "<"),
    ("avg_traffic_delay", 10.0, "<"),
    ("high_delay_routes", 0.0, "="),
    ("underperforming_agents", 5.0, "<"),
]


def kpi_targets(
    dashboard: DataFrame,
    high_delay: DataFrame,
    underperforming: DataFrame,
    targets: list[tuple[str, float, str]] | None = None,
) -> DataFrame:
    """Compare headline indicators with targets: rows of ``kpi, value, target, met``.

    ``high_delay`` is ``high_delay_routes`` output (its known routes are counted)
    and ``underperforming`` is ``underperforming_agents`` output.
    """
    targets = targets or DEFAULT_TARGETS
    routes_count = high_delay.agg(F.count("route_id").cast("double").alias("high_delay_routes"))
    agents_count = underperforming.agg(
        F.count(F.lit(1)).cast("double").alias("underperforming_agents")
    )
    values = dashboard.select(
        F.col("on_time_pct").cast("double"),
        F.col("avg_delay_days").cast("double"),
        F.col("avg_processing_time").cast("double"),
        F.col("avg_traffic_delay").cast("double"),
    ).crossJoin(routes_count).crossJoin(agents_count)
    long = values.unpivot([], [t[0] for t in targets], "kpi", "value")
    spec = long.sparkSession.createDataFrame(targets, "kpi string, target double, rule string")
    joined = long.join(F.broadcast(spec), "kpi")
    value, target, rule = F.col("value"), F.col("target"), F.col("rule")
    met = (
        F.when(rule == ">=", value >= target)
        .when(rule == "<", value < target)
        .when(rule == "=", value == target)
        .when(rule == "<=", value <= target)
        .when(rule == ">", value > target)
    )
    return joined.select("kpi", "value", "target", F.when(value.isNotNull(), met).alias("met"))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.

_DELIVERED = "lower(trim(o.status)) = 'delivered'"
_on_time = "count_if(coalesce(o.actual_delivery_date <= o.expected_delivery_date, false))"
_late = _q.late("o.delay_days")

REGION_DELAY_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    body=f"""SELECT r.start_location AS region, count(*) AS total_orders,
       {_q.mean('o.delay_days', 2)} AS avg_delay_days, CAST({_late} AS BIGINT) AS delayed_orders,
       {_q.pct(_late, 'count(*)')} AS delayed_pct
FROM od o JOIN route_dim r ON o.route_id = r.route_id GROUP BY r.start_location
ORDER BY avg_delay_days DESC NULLS LAST""",
)

ON_TIME_OVERALL_SQL = _q.with_ctes(
    ORDERS_CTE,
    body=f"""SELECT count(*) AS total_orders, CAST({_on_time} AS BIGINT) AS on_time_orders,
       {_q.pct(_on_time, 'count(*)')} AS on_time_pct
FROM od o WHERE {_DELIVERED}""",
)

ON_TIME_BY_WAREHOUSE_SQL = _q.with_ctes(
    ORDERS_CTE,
    WAREHOUSES_CTE,
    body=f"""SELECT w.warehouse_name, count(*) AS total_orders, CAST({_on_time} AS BIGINT) AS on_time_orders,
       {_q.pct(_on_time, 'count(*)')} AS on_time_pct
FROM od o LEFT JOIN wh w ON o.warehouse_id = w.warehouse_id WHERE {_DELIVERED}
GROUP BY w.warehouse_name""",
)

ON_TIME_BY_REGION_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    body=f"""SELECT r.start_location AS region, count(*) AS total_orders, {_q.pct(_on_time, 'count(*)')} AS on_time_pct
FROM od o LEFT JOIN route_dim r ON o.route_id = r.route_id WHERE {_DELIVERED}
GROUP BY r.start_location ORDER BY on_time_pct DESC NULLS LAST""",
)

_DASHBOARD = f"""dashboard AS (
  SELECT * FROM
    (SELECT count(*) AS total_orders, {_q.pct(_on_time, 'count(*)')} AS on_time_pct,
            {_q.mean('o.delay_days', 2)} AS avg_delay_days,
            CAST(sum(o.order_value) AS DECIMAL(28,2)) AS total_order_value
     FROM od o WHERE {_DELIVERED}),
    (SELECT count(*) AS total_warehouses,
            {_q.mean('average_processing_time_min', 2, scale=2)} AS avg_processing_time FROM wh),
    (SELECT count(*) AS total_routes,
            round(avg(CAST(traffic_sum AS DOUBLE) / nullif(traffic_n, 0)), 2) AS avg_traffic_delay
     FROM route_dim),
    (SELECT count(*) AS total_agents,
            {_q.mean('on_time_delivery_percentage', 2, scale=2)} AS avg_agent_performance FROM ag)
)"""

KPI_DASHBOARD_SQL = _q.with_ctes(
    ORDERS_CTE, WAREHOUSES_CTE, ROUTE_DIM_CTE, AGENTS_CTE, _DASHBOARD, body="SELECT * FROM dashboard"
)

KPI_TARGETS_SQL = _q.with_ctes(
    ORDERS_CTE,
    WAREHOUSES_CTE,
    ROUTE_DIM_CTE,
    AGENTS_CTE,
    _DASHBOARD,
    f"""high AS (
  SELECT count(r.route_id) AS n FROM od o LEFT JOIN route_dim r ON o.route_id = r.route_id
  GROUP BY r.route_id HAVING {_q.pct(_late, 'count(*)')} > 20
)""",
    """vals AS (
  SELECT 'on_time_pct' AS kpi, CAST(on_time_pct AS DOUBLE) AS value, 95.0 AS target FROM dashboard
  UNION ALL SELECT 'avg_delay_days', avg_delay_days, 1.0 FROM dashboard
  UNION ALL SELECT 'avg_processing_time', avg_processing_time, 60.0 FROM dashboard
  UNION ALL SELECT 'avg_traffic_delay', avg_traffic_delay, 10.0 FROM dashboard
  UNION ALL SELECT 'high_delay_routes', (SELECT CAST(count(*) AS DOUBLE) FROM high WHERE n > 0), 0.0
  UNION ALL SELECT 'underperforming_agents',
        (SELECT CAST(count(*) AS DOUBLE) FROM ag WHERE on_time_delivery_percentage < 80), 5.0
)""",
    body="""SELECT kpi, value, CAST(target AS DOUBLE) AS target,
       CASE kpi WHEN 'on_time_pct' THEN value >= target WHEN 'high_delay_routes' THEN value = target
                ELSE value < target END AS met
FROM vals""",
)
