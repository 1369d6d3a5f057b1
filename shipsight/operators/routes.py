"""Route reports: delivery times, traffic, efficiency and optimisation candidates.

``routes`` arguments named ``route_dim`` are the one-row-per-route table of
``entities.route_dimension``; ``routes`` is the raw survey feed. Reports that
combine orders and routes reduce the orders to one row per route id first
(``stats.order_stats``), then join, so the join never sees the skew of the
order feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.rounding import exact_mean, percentage, rounded_ratio
from shipsight.operators.entities import ORDERS_CTE, ROUTE_DIM_CTE
from shipsight.operators.stats import merge_stats, order_stats


def efficiency_ratio(distance: str = "distance_km", time: str = "average_travel_time_min") -> Column:
    """Kilometres per minute of travel, 2 places; NULL when the time is 0 or NULL."""
    return rounded_ratio(F.col(distance), F.col(time), 2, num_scale=2, den_scale=2)


def traffic_mean(places: int) -> Column:
    """A route's mean traffic reading from ``route_dimension``'s exact parts."""
    return rounded_ratio(F.col("traffic_sum"), F.col("traffic_readings"), places, num_scale=2)


def locations() -> Column:
    """``start->end``; NULL when either end is NULL."""
    return F.concat(F.col("start_location"), F.lit("->"), F.col("end_location"))


def route_delivery_time(orders: DataFrame) -> DataFrame:
    """Mean days from order to delivery per route id as given on the orders, slowest first."""
    stats = order_stats(orders, "route_id")
    return stats.select(
        "route_id",
        rounded_ratio(F.col("transit_sum"), F.col("transit_n"), 2).alias("avg_delivery_days"),
    ).orderBy(F.col("avg_delivery_days").desc_nulls_last(), F.col("route_id"))


def _routes_with_stats(route_dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Every route with its orders' stats; idle routes get zero counts, unknown routes' orders drop."""
    stats = order_stats(orders.where(F.col("route_id").isNotNull()), "route_id")
    joined = route_dim.join(stats, "route_id", "left")
    return joined.fillna(0, subset=["orders", "late", "exact_day", "on_time", "delay_n", "transit_n"])


def route_delivery_time_detail(route_dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Every route: endpoints, distance, order count and mean transit days, slowest first."""
    joined = _routes_with_stats(route_dim, orders)
    return joined.select(
        "route_id",
        "start_location",
        "end_location",
        F.col("distance_km").cast("double").alias("distance_km"),
        F.col("orders").alias("total_orders"),
        rounded_ratio(F.col("transit_sum"), F.col("transit_n"), 2).alias("avg_delivery_days"),
    ).orderBy(F.col("avg_delivery_days").desc_nulls_last(), F.col("route_id"))


def route_traffic_delay(routes: DataFrame) -> DataFrame:
    """Mean traffic reading per route id over all its rows (repeats count), highest first."""
    return (
        routes.groupBy("route_id")
        .agg(exact_mean(F.col("traffic_delay_min"), 2, scale=2).alias("avg_traffic_delay"))
        .orderBy(F.col("avg_traffic_delay").desc_nulls_last(), F.col("route_id"))
    )


def route_efficiency(routes: DataFrame) -> DataFrame:
    """Distance per minute of travel for every route row, most efficient first."""
    return routes.select("route_id", efficiency_ratio().alias("efficiency_ratio")).orderBy(
        F.col("efficiency_ratio").desc_nulls_last(), F.col("route_id")
    )


def route_efficiency_detail(routes: DataFrame) -> DataFrame:
    """Distinct (route, distance, travel time) with their efficiency, most efficient first."""
    pairs = routes.select("route_id", "distance_km", "average_travel_time_min").distinct()
    return pairs.select(
        "route_id",
        F.col("distance_km").cast("double").alias("distance_km"),
        F.col("average_travel_time_min").cast("double").alias("average_travel_time_min"),
        efficiency_ratio().alias("efficiency_ratio"),
    ).orderBy(F.col("efficiency_ratio").desc_nulls_last(), F.col("route_id"))


def least_efficient_routes(route_dim: DataFrame, k: int = 3) -> DataFrame:
    """The k least efficient routes with all their columns; no usable travel time comes first."""
    return (
        route_dim.select(
            "route_id",
            "start_location",
            "end_location",
            F.col("distance_km").cast("double").alias("distance_km"),
            F.col("average_travel_time_min").cast("double").alias("average_travel_time_min"),
            F.col("traffic_delay_min").cast("double").alias("traffic_delay_min"),
            efficiency_ratio().alias("efficiency_ratio"),
        )
        .orderBy(F.col("efficiency_ratio").asc_nulls_first(), F.col("route_id"))
        .limit(k)
    )


def _route_groups(orders: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Order stats grouped by the joined route: known routes keep their row, all orders
    with a NULL or unknown route id merge into one group whose route columns are NULL."""
    stats = order_stats(orders, "route_id").withColumnRenamed("route_id", "order_route_id")
    dim = route_dim.select(
        "route_id",
        "start_location",
        "end_location",
        "distance_km",
        "average_travel_time_min",
        "traffic_sum",
        "traffic_readings",
    )
    joined = stats.join(dim, stats["order_route_id"] == dim["route_id"], "left").drop("order_route_id")
    return merge_stats(joined, *dim.columns)


def _delay_share_columns() -> list[Column]:
    return [
        "route_id",
        locations().alias("locations"),
        F.col("orders").alias("total_orders"),
        F.col("late").alias("delayed_orders"),
        percentage(F.col("late"), F.col("orders")).alias("delayed_pct"),
    ]


def high_delay_routes(orders: DataFrame, route_dim: DataFrame, min_pct: float = 20) -> DataFrame:
    """Routes where more than ``min_pct`` percent of orders are late (compared after rounding)."""
    groups = _route_groups(orders, route_dim).select(*_delay_share_columns())
    return groups.where(F.col("delayed_pct") > F.lit(min_pct)).orderBy(
        F.col("delayed_pct").desc(), F.col("route_id").asc_nulls_last()
    )


def route_optimization_candidates(
    orders: DataFrame,
    route_dim: DataFrame,
    min_pct: float = 20,
    max_eff: float = 0.5,
) -> DataFrame:
    """Routes to optimise: late share above ``min_pct`` or efficiency below ``max_eff``.

    Adds the efficiency ratio and the route's mean traffic delay to the columns
    of ``high_delay_routes``; both thresholds see rounded values.
    """
    groups = _route_groups(orders, route_dim).select(
        *_delay_share_columns(),
        efficiency_ratio().alias("efficiency_ratio"),
        traffic_mean(2).alias("avg_traffic_delay"),
    )
    keep = (F.col("delayed_pct") > F.lit(min_pct)) | (F.col("efficiency_ratio") < F.lit(max_eff))
    return groups.where(keep).orderBy(F.col("delayed_pct").desc(), F.col("route_id").asc_nulls_last())


def route_efficiency_summary(routes: DataFrame, below: float = 1.0) -> DataFrame:
    """One row over every route row's efficiency: mean, best, worst, and how many fall below."""
    ratios = routes.select(efficiency_ratio().alias("r"))
    cents = F.round(F.col("r") * 100).cast("bigint")
    return ratios.agg(
        rounded_ratio(F.sum(cents), F.count(cents) * F.lit(100), 2).alias("avg_ratio"),
        F.max("r").alias("best_ratio"),
        F.min("r").alias("worst_ratio"),
        F.count_if(F.col("r") < F.lit(below)).alias("routes_below"),
    )


def intra_vs_inter_city_delay(orders: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Orders and mean delay of intra-city routes (start equals end exactly) against the rest."""
    stats = order_stats(orders.where(F.col("route_id").isNotNull()), "route_id")
    dim = route_dim.select(
        "route_id", (F.col("start_location") == F.col("end_location")).alias("is_intra_city")
    )
    merged = merge_stats(stats.join(dim, "route_id"), "is_intra_city")
    return merged.select(
        "is_intra_city",
        F.col("orders").alias("total_orders"),
        rounded_ratio(F.col("delay_sum"), F.col("delay_n"), 2).alias("avg_delay_days"),
    )


def route_traffic_and_volume(route_dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Every route with its order count and mean traffic delay (4 places), highest delay first."""
    joined = _routes_with_stats(route_dim, orders)
    return joined.select(
        "route_id",
        F.col("orders").alias("total_orders"),
        traffic_mean(4).alias("avg_traffic_delay"),
    ).orderBy(F.col("avg_traffic_delay").desc_nulls_last(), F.col("route_id"))



# Reference SQL (DuckDB over the raw tables) stating what each report returns.

_late = _q.late("o.delay_days")
_eff = _q.ratio("{t}distance_km", "{t}average_travel_time_min", 2, num_scale=2, den_scale=2)

ROUTE_DELIVERY_TIME_SQL = _q.with_ctes(
    ORDERS_CTE,
    body=f"""SELECT route_id, {_q.mean('transit_days', 2)} AS avg_delivery_days
FROM od GROUP BY route_id ORDER BY avg_delivery_days DESC NULLS LAST""",
)

ROUTE_DELIVERY_TIME_DETAIL_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    body=f"""SELECT r.route_id, r.start_location, r.end_location, CAST(r.distance_km AS DOUBLE) AS distance_km,
       count(o.order_id) AS total_orders, {_q.mean('o.transit_days', 2)} AS avg_delivery_days
FROM route_dim r LEFT JOIN od o ON o.route_id = r.route_id
GROUP BY r.route_id, r.start_location, r.end_location, r.distance_km
ORDER BY avg_delivery_days DESC NULLS LAST""",
)

ROUTE_TRAFFIC_DELAY_SQL = f"""SELECT route_id, {_q.mean('traffic_delay_min', 2, scale=2)} AS avg_traffic_delay
FROM routes GROUP BY route_id ORDER BY avg_traffic_delay DESC NULLS LAST"""

ROUTE_EFFICIENCY_SQL = f"""SELECT route_id, {_eff.format(t='')} AS efficiency_ratio
FROM routes ORDER BY efficiency_ratio DESC NULLS LAST"""

ROUTE_EFFICIENCY_DETAIL_SQL = f"""SELECT route_id, CAST(distance_km AS DOUBLE) AS distance_km,
       CAST(average_travel_time_min AS DOUBLE) AS average_travel_time_min, {_eff.format(t='')} AS efficiency_ratio
FROM (SELECT DISTINCT route_id, distance_km, average_travel_time_min FROM routes)
ORDER BY efficiency_ratio DESC NULLS LAST"""

LEAST_EFFICIENT_ROUTES_SQL = _q.with_ctes(
    ROUTE_DIM_CTE,
    body=f"""SELECT route_id, start_location, end_location, CAST(distance_km AS DOUBLE) AS distance_km,
       CAST(average_travel_time_min AS DOUBLE) AS average_travel_time_min,
       CAST(traffic_sum AS DOUBLE) / nullif(traffic_n, 0) AS traffic_delay_min,
       {_eff.format(t='')} AS efficiency_ratio
FROM route_dim ORDER BY efficiency_ratio ASC NULLS FIRST, route_id LIMIT 3""",
)

_GROUPS = f"""groups AS (
  SELECT r.route_id, r.start_location || '->' || r.end_location AS locations,
         count(*) AS total_orders, CAST({_late} AS BIGINT) AS delayed_orders,
         {_q.pct(_late, 'count(*)')} AS delayed_pct,
         {_eff.format(t='r.')} AS efficiency_ratio,
         {_q.ratio('r.traffic_sum', 'r.traffic_n', 2, num_scale=2)} AS avg_traffic_delay
  FROM od o LEFT JOIN route_dim r ON o.route_id = r.route_id
  GROUP BY r.route_id, r.start_location, r.end_location, r.distance_km, r.average_travel_time_min,
           r.traffic_sum, r.traffic_n
)"""

HIGH_DELAY_ROUTES_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    _GROUPS,
    body="""SELECT route_id, locations, total_orders, delayed_orders, delayed_pct FROM groups
WHERE delayed_pct > 20 ORDER BY delayed_pct DESC""",
)

ROUTE_OPTIMIZATION_CANDIDATES_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    _GROUPS,
    body="""SELECT * FROM groups WHERE delayed_pct > 20 OR efficiency_ratio < 0.5
ORDER BY delayed_pct DESC""",
)

ROUTE_EFFICIENCY_SUMMARY_SQL = f"""WITH e AS (SELECT {_eff.format(t='')} AS r FROM routes)
SELECT {_q.ratio('sum(CAST(round(r * 100) AS BIGINT))', 'count(r) * 100', 2)} AS avg_ratio,
       max(r) AS best_ratio, min(r) AS worst_ratio, count_if(r < 1.0) AS routes_below FROM e"""

INTRA_VS_INTER_CITY_DELAY_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    body=f"""SELECT r.start_location = r.end_location AS is_intra_city, count(*) AS total_orders,
       {_q.mean('o.delay_days', 2)} AS avg_delay_days
FROM od o JOIN route_dim r ON o.route_id = r.route_id GROUP BY 1""",
)

ROUTE_TRAFFIC_AND_VOLUME_SQL = _q.with_ctes(
    ORDERS_CTE,
    ROUTE_DIM_CTE,
    body=f"""SELECT r.route_id, count(o.order_id) AS total_orders,
       {_q.ratio('r.traffic_sum', 'r.traffic_n', 4, num_scale=2)} AS avg_traffic_delay
FROM route_dim r LEFT JOIN od o ON o.route_id = r.route_id
GROUP BY r.route_id, r.traffic_sum, r.traffic_n ORDER BY avg_traffic_delay DESC NULLS LAST""",
)
