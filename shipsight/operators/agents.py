"""Delivery agent reports over the distinct agent roster (one row per agent id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import count_where, is_delivered, is_on_time
from shipsight.functions.rounding import exact_mean, percentage, rounded_ratio
from shipsight.operators.entities import AGENTS_CTE, ASSIGNED_CTE, ORDERS_CTE, latest_versions
from shipsight.operators.ranking import rank_within
from shipsight.operators.stats import order_stats


def agent_rank_by_route(agents: DataFrame) -> DataFrame:
    """Rank agents by stored on-time percentage within their route (NULL route is a group)."""
    rows = agents.select("agent_id", "agent_name", "route_id", "on_time_delivery_percentage")
    return rank_within(rows, "route_id", "on_time_delivery_percentage", "ranking")


def underperforming_agents(agents: DataFrame, max_pct: float = 80) -> DataFrame:
    """Agents whose stored on-time percentage is strictly below ``max_pct``, best first."""
    return agents.where(F.col("on_time_delivery_percentage") < F.lit(max_pct)).orderBy(
        F.col("on_time_delivery_percentage").desc(), F.col("agent_id")
    )


def _speed_means(agents: DataFrame, k: int, top_places: int, bottom_places: int) -> DataFrame:
    speed = F.col("avg_speed_kmph")
    top = agents.orderBy(speed.desc_nulls_last(), F.col("agent_id")).limit(k)
    bottom = agents.orderBy(speed.asc_nulls_first(), F.col("agent_id")).limit(k)
    return top.agg(exact_mean(speed, top_places, scale=2).alias("avg_top_speed")).crossJoin(
        bottom.agg(exact_mean(speed, bottom_places, scale=2).alias("avg_bottom_speed"))
    )


def agent_speed_extremes(agents: DataFrame, k: int = 5) -> DataFrame:
    """Mean speed of the k fastest agents (4 places) and of the k slowest (2 places).

    A NULL speed takes a slowest slot but is not averaged; the sets may overlap.
    """
    return _speed_means(agents, k, 4, 2)


def agent_speed_gap(agents: DataFrame, k: int = 5) -> DataFrame:
    """Both means to 2 places and the gap as a percentage of the fast mean."""
    means = _speed_means(agents, k, 2, 2)
    top = F.round(F.col("avg_top_speed") * 100).cast("bigint")
    bottom = F.round(F.col("avg_bottom_speed") * 100).cast("bigint")
    return means.withColumn("gap_pct", rounded_ratio((top - bottom) * F.lit(100), top, 2))


def agent_route_coverage(route_ids: DataFrame, agents: DataFrame) -> DataFrame:
    """Per route: agents serving it and their mean stored on-time percentage; idle routes show 0."""
    pct = F.col("on_time_delivery_percentage")
    per_route = (
        agents.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("agents"),
            F.sum(pct).alias("_pct_sum"),
            F.count(pct).alias("_pct_n"),
        )
    )
    joined = route_ids.select("route_id").join(per_route, "route_id", "left")
    return joined.select(
        "route_id",
        F.coalesce(F.col("agents"), F.lit(0)).alias("agents"),
        rounded_ratio(F.col("_pct_sum"), F.col("_pct_n"), 2, num_scale=2).alias("avg_on_time_pct"),
    )


def agent_route_late_share(agents: DataFrame, orders: DataFrame) -> DataFrame:
    """Each agent's stored on-time percentage beside the observed late share of their route."""
    stats = order_stats(orders.where(F.col("route_id").isNotNull()), "route_id").select(
        "route_id", "orders", "late"
    )
    joined = agents.join(stats, "route_id", "left")
    route_orders = F.coalesce(F.col("orders"), F.lit(0))
    return joined.select(
        "agent_id",
        "route_id",
        "on_time_delivery_percentage",
        route_orders.alias("route_orders"),
        percentage(F.col("late"), route_orders).alias("route_late_pct"),
    )


def agent_on_time_observed(agents: DataFrame, orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each agent's on-time percentage over the orders they delivered, beside the stored one.

    The agent of an order's latest assignment delivered it. Agents who delivered
    nothing stay, with NULL percentages; deliveries by unknown agents are left out.
    """
    carrier = latest_versions(assignments, version="assigned_at").select("order_id", "agent_id")
    delivered = orders.where(is_delivered()).select("order_id", is_on_time().alias("on_time"))
    observed = delivered.join(carrier, "order_id").where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("_delivered"), count_where(F.col("on_time")).alias("_on_time")
    )
    joined = agents.join(observed, "agent_id", "left").select(
        "agent_id",
        "agent_name",
        "on_time_delivery_percentage",
        F.coalesce("_delivered", F.lit(0)).alias("delivered_orders"),
        F.coalesce("_on_time", F.lit(0)).alias("on_time_orders"),
    )
    pct = percentage(F.col("on_time_orders"), F.col("delivered_orders"))
    gap = F.col("observed_pct").cast("decimal(5,2)") - F.col("on_time_delivery_percentage")
    return joined.withColumn("observed_pct", pct).withColumn("pct_gap", gap.cast("double"))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.

AGENT_RANK_BY_ROUTE_SQL = _q.with_ctes(
    AGENTS_CTE,
    body="""SELECT agent_id, agent_name, route_id, on_time_delivery_percentage,
       CAST(rank() OVER (PARTITION BY route_id ORDER BY on_time_delivery_percentage DESC NULLS LAST) AS INTEGER) AS ranking
FROM ag""",
)

UNDERPERFORMING_AGENTS_SQL = _q.with_ctes(
    AGENTS_CTE,
    body="SELECT * FROM ag WHERE on_time_delivery_percentage < 80 ORDER BY on_time_delivery_percentage DESC",
)


def _speed_sql(top_places: int) -> str:
    return _q.with_ctes(
        AGENTS_CTE,
        "top_k AS (SELECT avg_speed_kmph AS s FROM ag ORDER BY s DESC NULLS LAST LIMIT 5)",
        "bottom_k AS (SELECT avg_speed_kmph AS s FROM ag ORDER BY s ASC NULLS FIRST LIMIT 5)",
        f"means AS (SELECT (SELECT {_q.mean('s', top_places, scale=2)} FROM top_k) AS avg_top_speed, "
        f"(SELECT {_q.mean('s', 2, scale=2)} FROM bottom_k) AS avg_bottom_speed)",
        body="SELECT * FROM means",
    )


AGENT_SPEED_EXTREMES_SQL = _speed_sql(4)

_top_c = "CAST(round(avg_top_speed * 100) AS BIGINT)"
_bottom_c = "CAST(round(avg_bottom_speed * 100) AS BIGINT)"
AGENT_SPEED_GAP_SQL = _speed_sql(2).replace(
    "SELECT * FROM means",
    f"SELECT avg_top_speed, avg_bottom_speed, {_q.ratio(f'100 * ({_top_c} - {_bottom_c})', _top_c, 2)} AS gap_pct FROM means",
)

AGENT_ROUTE_COVERAGE_SQL = _q.with_ctes(
    AGENTS_CTE,
    body=f"""SELECT r.route_id, count(a.agent_id) AS agents,
       {_q.ratio('sum(a.on_time_delivery_percentage)', 'count(a.on_time_delivery_percentage)', 2, num_scale=2)} AS avg_on_time_pct
FROM (SELECT DISTINCT route_id FROM routes WHERE route_id IS NOT NULL) r
LEFT JOIN ag a ON a.route_id = r.route_id GROUP BY r.route_id""",
)

AGENT_ROUTE_LATE_SHARE_SQL = _q.with_ctes(
    ORDERS_CTE,
    AGENTS_CTE,
    f"per_route AS (SELECT route_id, count(*) AS n, {_q.late()} AS late FROM od WHERE route_id IS NOT NULL GROUP BY route_id)",
    body=f"""SELECT a.agent_id, a.route_id, a.on_time_delivery_percentage, coalesce(p.n, 0) AS route_orders,
       {_q.pct('p.late', 'coalesce(p.n, 0)')} AS route_late_pct
FROM ag a LEFT JOIN per_route p ON a.route_id = p.route_id""",
)

AGENT_ON_TIME_OBSERVED_SQL = _q.with_ctes(
    ORDERS_CTE,
    AGENTS_CTE,
    ASSIGNED_CTE,
    """done AS (SELECT s.agent_id, count(*) AS n, count_if(coalesce(o.delay_days <= 0, false)) AS on_time
  FROM od o JOIN assigned s USING (order_id) WHERE lower(trim(o.status)) = 'delivered' GROUP BY s.agent_id)""",
    f"""observed AS (SELECT ag.agent_id, agent_name, on_time_delivery_percentage, coalesce(n, 0) AS delivered_orders,
  coalesce(on_time, 0) AS on_time_orders, {_q.pct('on_time', 'n')} AS observed_pct
  FROM ag LEFT JOIN done ON ag.agent_id = done.agent_id)""",
    body="""SELECT *, CAST(CAST(observed_pct AS DECIMAL(7,2)) - on_time_delivery_percentage AS DOUBLE) AS pct_gap
FROM observed""",
)
