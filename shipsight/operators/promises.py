"""Delivery promises and the on-time target: what could be promised, what must improve, and how figures were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import count_where, is_delivered, is_on_time, transit_days
from shipsight.functions.rounding import percentage, rounded_ratio
from shipsight.operators.entities import ORDERS_CTE, parse_order_dates


def delivery_promise_days(orders: DataFrame, kept_percent: int = 95) -> DataFrame:
    """Per route, the fewest days that ``kept_percent`` of delivered orders took at most, beside today's promise.

    Orders are counted per route and number of days first, so the quantile is exact
    and the busiest route is no larger than others.
    """
    promised = F.datediff("expected_delivery_date", "order_date")
    used = orders.where(is_delivered() & (transit_days() >= 0) & (promised >= 0))
    counts = used.groupBy("route_id", transit_days().alias("days")).agg(
        F.count("*").alias("orders"), F.sum(promised).alias("promised"), count_where(is_on_time()).alias("kept")
    )
    route = Window.partitionBy("route_id")
    enough = F.sum("orders").over(route.orderBy("days")) * 100 >= F.sum("orders").over(route) * kept_percent
    per_route = counts.withColumn("enough", enough).groupBy("route_id").agg(
        *[F.sum(c).alias(c) for c in ("orders", "promised", "kept")], F.min(F.when(F.col("enough"), F.col("days"))).alias("needed_days")
    )
    return per_route.select(
        "route_id",
        "orders",
        rounded_ratio(F.col("promised"), F.col("orders"), 2).alias("promised_days"),
        percentage(F.col("kept"), F.col("orders")).alias("kept_pct"),
        "needed_days",
    )


def on_time_target_plan(orders: DataFrame, target_percent: int = 95) -> DataFrame:
    """The routes whose late deliveries must be cured to reach the target, most missed orders first.

    ``pct_after`` is the overall on-time share once a route and all before it are
    cured. The list ends with the route that reaches the target, and is empty if it
    is met already. Running totals are taken over one row per route.
    """
    delivered = orders.where(is_delivered())
    per_route = delivered.groupBy("route_id").agg(
        F.count("*").alias("delivered_orders"), (F.count("*") - count_where(is_on_time())).alias("missed_orders")
    )
    whole = per_route.agg(F.sum("delivered_orders").alias("_all"), F.sum("missed_orders").alias("_missed"))
    late = per_route.where("route_id is not null and missed_orders > 0").crossJoin(F.broadcast(whole))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("missed_orders"), "route_id")
    cured = F.sum("missed_orders").over(order.rowsBetween(Window.unboundedPreceding, 0))
    planned = late.withColumns({"priority": F.row_number().over(order).cast("long"), "cured": cured})
    on_time = F.col("_all") - F.col("_missed") + F.col("cured")
    needed = (on_time - F.col("missed_orders")) * 100 < F.col("_all") * target_percent
    return planned.where(needed).select(
        "priority", "route_id", "delivered_orders", "missed_orders", percentage(on_time, F.col("_all")).alias("pct_after")
    ).orderBy("priority")


def on_time_revisions(shipments: DataFrame) -> DataFrame:
    """Each order month's on-time percentage as it was known at the start of every later month.

    Only what an order version changes is counted: it adds its order to the figures from
    the next month start on, and takes its predecessor's part away. Sums of these
    changes give every past state without going through the versions again.
    """
    on_time = F.coalesce(is_on_time(), F.lit(False))
    versions = parse_order_dates(shipments.where("order_id is not null")).select(
        "order_id",
        F.add_months(F.trunc(F.to_date("ingested_at"), "month"), 1).alias("as_of"),
        F.struct(
            "ingested_at",
            F.trunc("order_date", "month").alias("month"),
            F.coalesce(is_delivered(), F.lit(False)).cast("long").alias("delivered"),
            (is_delivered() & on_time).cast("long").alias("on_time"),
        ).alias("now"),
    )
    known = versions.groupBy("order_id", "as_of").agg(F.max("now").alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("as_of"))
    known = known.withColumn("before", before)

    def part(version: str, sign: int):
        counts = [(F.col(f"{version}.{c}") * sign).alias(c) for c in ("delivered", "on_time")]
        return F.struct(F.col(f"{version}.month").alias("month"), *counts)

    changes = known.select("as_of", F.inline(F.array(part("now", 1), part("before", -1)))).where("delivered is not null")
    changes = changes.groupBy("month", "as_of").agg(F.sum("delivered").alias("delivered"), F.sum("on_time").alias("on_time"))

    # A row per month and month start, of which there are few; those without changes repeat the last figures.
    span = known.agg(F.min("as_of").alias("first"), F.max("as_of").alias("last"))
    dates = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("as_of"))
    grid = changes.select("month").distinct().crossJoin(F.broadcast(dates)).withColumnsRenamed({"month": "_month", "as_of": "_as_of"})
    same = F.col("month").eqNullSafe(F.col("_month")) & (F.col("as_of") == F.col("_as_of"))
    month = Window.partitionBy("_month").orderBy("_as_of")
    sums = {c: F.coalesce(F.sum(c).over(month), F.lit(0)) for c in ("delivered", "on_time")}
    figures = grid.join(changes, same, "left").withColumns(sums).where("delivered > 0")
    delivered_before, on_time_before = F.lag("delivered").over(month), F.lag("on_time").over(month)
    moved = F.col("on_time") * delivered_before - on_time_before * F.col("delivered")
    return figures.select(
        F.col("_month").alias("month"),
        F.col("_as_of").alias("as_of"),
        F.col("delivered").alias("delivered_orders"),
        F.col("on_time").alias("on_time_orders"),
        percentage(F.col("on_time"), F.col("delivered")).alias("on_time_pct"),
        percentage(moved, F.col("delivered") * delivered_before).alias("revision"),
    )


# Reference SQL (DuckDB over the raw tables).

_DELIVERED = "lower(trim(status)) = 'delivered'"
_ON_TIME = "coalesce(actual_delivery_date <= expected_delivery_date, false)"

DELIVERY_PROMISE_DAYS_SQL = _q.with_ctes(
    ORDERS_CTE,
    f"""used AS (SELECT route_id, transit_days, date_diff('day', order_date, expected_delivery_date) AS promised, {_ON_TIME} AS kept,
  row_number() OVER (PARTITION BY route_id ORDER BY transit_days) AS place, count(*) OVER (PARTITION BY route_id) AS n
  FROM od WHERE {_DELIVERED} AND transit_days >= 0 AND expected_delivery_date >= order_date)""",
    body=f"""SELECT route_id, count(*) AS orders, {_q.mean('promised', 2)} AS promised_days, {_q.pct('count_if(kept)', 'count(*)')} AS kept_pct,
       min(transit_days) FILTER (WHERE 100 * place >= 95 * n) AS needed_days FROM used GROUP BY route_id""",
)

ON_TIME_TARGET_PLAN_SQL = _q.with_ctes(
    ORDERS_CTE,
    f"done AS (SELECT route_id, {_ON_TIME} AS kept FROM od WHERE {_DELIVERED})",
    "per_route AS (SELECT route_id, count(*) AS n, count_if(NOT kept) AS missed FROM done GROUP BY route_id)",
    """planned AS (SELECT *, row_number() OVER o AS priority, sum(missed) OVER o AS cured FROM per_route
  WHERE route_id IS NOT NULL AND missed > 0 WINDOW o AS (ORDER BY missed DESC, route_id))""",
    "whole AS (SELECT count(*) AS total, count_if(kept) AS kept FROM done)",
    body=f"""SELECT priority, route_id, n AS delivered_orders, missed AS missed_orders, {_q.pct('kept + cured', 'total')} AS pct_after
FROM planned CROSS JOIN whole WHERE 100 * (kept + cured - missed) < 95 * total ORDER BY priority""",
)

ON_TIME_REVISIONS_SQL = _q.with_ctes(
    f"""versions AS (SELECT DISTINCT order_id, ingested_at, {_q.parse_date('order_date')} AS order_date, {_DELIVERED} AS done,
  coalesce({_q.parse_date('actual_delivery_date')} <= {_q.parse_date('expected_delivery_date')}, false) AS kept FROM shipments)""",
    """dates AS (SELECT CAST(d AS DATE) AS as_of FROM (SELECT unnest(generate_series(
  date_trunc('month', min(ingested_at)) + INTERVAL 1 MONTH, date_trunc('month', max(ingested_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS d FROM versions))""",
    """known AS (SELECT as_of, v.* FROM dates JOIN versions v ON v.ingested_at < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY ingested_at DESC) = 1)""",
    """figures AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, as_of, count(*) AS n, count_if(kept) AS k
  FROM known WHERE done GROUP BY ALL)""",
    "revised AS (SELECT *, lag(n) OVER m AS n0, lag(k) OVER m AS k0 FROM figures WINDOW m AS (PARTITION BY month ORDER BY as_of))",
    body=f"""SELECT month, as_of, n AS delivered_orders, k AS on_time_orders, {_q.pct('k', 'n')} AS on_time_pct,
       {_q.pct('k * n0 - k0 * n', 'n * n0')} AS revision FROM revised""",
)
