"""What late deliveries have in common: weak points of routes, warehouses, agents and tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import count_where, delay_days, is_late
from shipsight.functions.rounding import exact_mean, percentage, rounded_ratio
from shipsight.operators.entities import (
    AGENTS_CTE,
    ASSIGNED_CTE,
    ORDERS_CTE,
    WAREHOUSES_CTE,
    latest_versions,
    route_dimension,
)
from shipsight.operators.stats import delayed_scan_counts

FACTORS = ["inefficient_route", "heavy_traffic", "slow_warehouse", "weak_agent", "delayed_scan"]


def late_delivery_drivers(
    orders: DataFrame,
    assignments: DataFrame,
    route_rows: DataFrame,
    warehouses: DataFrame,
    agents: DataFrame,
    events: DataFrame,
    min_efficiency: float = 0.5,
    max_traffic_min: float = 10,
    min_on_time_pct: float = 80,
) -> DataFrame:
    """Late percentage of the orders that each weak point touches, and of all others.

    The factors are a route below ``min_efficiency`` km a minute, a mean traffic
    delay above ``max_traffic_min``, processing slower than the mean warehouse's, an
    agent whose stored on-time percentage is below ``min_on_time_pct``, and any delayed
    scan. Orders with missing data are not touched. Only orders with a known delay
    count. They are reduced to counts per route, warehouse and agent before these
    tables are joined, so busy ones do not skew the joins.
    """
    carrier = latest_versions(assignments, version="assigned_at").select("order_id", "agent_id")
    delayed = delayed_scan_counts(events).select("order_id", F.lit(True).alias("delayed_scan"))
    known = orders.where(delay_days().isNotNull()).select("order_id", "route_id", "warehouse_id", is_late().alias("late"))
    counts = (
        known.join(carrier, "order_id", "left")
        .join(delayed, "order_id", "left")
        .groupBy("route_id", "warehouse_id", "agent_id", "delayed_scan")
        .agg(F.count(F.lit(1)).alias("orders"), count_where(F.col("late")).alias("late"))
    )

    efficiency = F.when(
        F.col("average_travel_time_min") > 0,
        rounded_ratio(F.col("distance_km"), F.col("average_travel_time_min"), 2, num_scale=2, den_scale=2),
    )
    slow_roads = route_rows.groupBy("route_id").agg(F.max(efficiency < min_efficiency).alias("inefficient_route"))
    traffic = route_dimension(route_rows).select(
        "route_id", (F.col("traffic_sum") > F.col("traffic_readings") * max_traffic_min).alias("heavy_traffic")
    )
    pace = F.col("average_processing_time_min")
    mean_pace = warehouses.agg(exact_mean(pace, 2, scale=2).alias("_mean"))
    slow_sites = warehouses.crossJoin(F.broadcast(mean_pace)).select(
        "warehouse_id", (pace.cast("double") > F.col("_mean")).alias("slow_warehouse")
    )
    weak = agents.select("agent_id", (F.col("on_time_delivery_percentage") < min_on_time_pct).alias("weak_agent"))

    touched = (
        counts.join(slow_roads, "route_id", "left")
        .join(traffic, "route_id", "left")
        .join(slow_sites, "warehouse_id", "left")
        .join(weak, "agent_id", "left")
    )
    sums = [F.sum(F.when(F.col(f), F.col(c)).otherwise(0)).alias(f"{f}_{c}") for f in FACTORS for c in ("orders", "late")]
    totals = touched.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("late"), F.lit(0)).alias("late"), *sums
    )
    factor = [
        F.struct(
            F.lit(f).alias("factor"),
            F.coalesce(f"{f}_orders", F.lit(0)).alias("exposed_orders"),
            F.coalesce(f"{f}_late", F.lit(0)).alias("late_orders"),
        )
        for f in FACTORS
    ]
    return totals.select("orders", "late", F.inline(F.array(*factor))).select(
        "factor",
        "exposed_orders",
        "late_orders",
        percentage(F.col("late_orders"), F.col("exposed_orders")).alias("late_pct"),
        percentage(F.col("late") - F.col("late_orders"), F.col("orders") - F.col("exposed_orders")).alias("other_late_pct"),
    )


# Reference SQL (DuckDB over the raw tables) stating what the report returns.

LATE_DELIVERY_DRIVERS_SQL = _q.with_ctes(
    ORDERS_CTE,
    WAREHOUSES_CTE,
    AGENTS_CTE,
    ASSIGNED_CTE,
    f"""touched AS (SELECT o.order_id, o.delay_days > 0 AS late, unnest([
    {{'factor': 'inefficient_route', 'hit': o.route_id IN (SELECT route_id FROM routes WHERE average_travel_time_min > 0
        AND {_q.ratio('distance_km', 'average_travel_time_min', 2, num_scale=2, den_scale=2)} < 0.5 AND route_id IS NOT NULL)}},
    {{'factor': 'heavy_traffic', 'hit': o.route_id IN (SELECT route_id FROM (SELECT DISTINCT * FROM routes)
        WHERE route_id IS NOT NULL GROUP BY route_id HAVING sum(traffic_delay_min) > 10 * count(traffic_delay_min))}},
    {{'factor': 'slow_warehouse', 'hit': o.warehouse_id IN (SELECT warehouse_id FROM wh WHERE warehouse_id IS NOT NULL
        AND average_processing_time_min > (SELECT {_q.mean('average_processing_time_min', 2, scale=2)} FROM wh))}},
    {{'factor': 'weak_agent', 'hit': s.agent_id IN (SELECT agent_id FROM ag WHERE on_time_delivery_percentage < 80)}},
    {{'factor': 'delayed_scan', 'hit': o.order_id IN (SELECT order_id FROM shipment_events WHERE delay_minutes > 0)}}
  ], recursive := true)
  FROM od o LEFT JOIN assigned s ON s.order_id = o.order_id WHERE o.delay_days IS NOT NULL)""",
    "counted AS (SELECT factor, coalesce(hit, false) AS hit, late FROM touched)",
    body=f"""SELECT factor, count_if(hit) AS exposed_orders, count_if(hit AND late) AS late_orders,
       {_q.pct('count_if(hit AND late)', 'count_if(hit)')} AS late_pct,
       {_q.pct('count_if(NOT hit AND late)', 'count_if(NOT hit)')} AS other_late_pct
FROM counted GROUP BY factor""",
)
