"""How long undelivered orders may still take, learned from delivered and unfinished orders alike.

Orders that are still open say that delivery takes at least their age. Leaving them
out would make the slow ones look rare, so the share undelivered after so many days
is estimated from both (the product-limit estimate), per warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import is_closed, is_delivered, transit_days
from shipsight.operators.entities import ORDERS_CTE


def order_ages(orders: DataFrame) -> DataFrame:
    """Delivered orders with the days they took, open ones with their days so far: order_id, warehouse_id, age, delivered.

    Today is the latest order date. Orders that are neither, or lack a date, are left out.
    """
    today = orders.agg(F.max("order_date").alias("_today"))
    arrived = F.coalesce(is_delivered() & (transit_days() >= 0), F.lit(False))
    waiting = F.col("actual_delivery_date").isNull() & F.col("order_date").isNotNull() & ~is_closed()
    age = F.when(arrived, transit_days()).otherwise(F.datediff("_today", "order_date"))
    aged = orders.crossJoin(F.broadcast(today)).where(arrived | waiting)
    return aged.select("order_id", "warehouse_id", age.alias("age"), arrived.alias("delivered"))


def undelivered_shares(ages: DataFrame) -> DataFrame:
    """Per warehouse a curve: the ages at which orders were delivered, and the share undelivered after each.

    Orders are counted per warehouse and age first, so a window sees a row per day.
    """
    counts = ages.groupBy("warehouse_id", "age").agg(
        F.count("*").alias("orders"), F.count_if("delivered").alias("arrived")
    )
    older = Window.partitionBy("warehouse_id").orderBy(F.desc("age"))
    younger = Window.partitionBy("warehouse_id").orderBy("age")
    stay = 1 - F.col("arrived") / F.sum("orders").over(older)
    factors = counts.withColumn("stay", stay).where("arrived > 0")
    share = F.exp(F.sum(F.when(F.col("stay") > 0, F.log("stay"))).over(younger))
    share = F.when(F.min("stay").over(younger) > 0, share).otherwise(0.0)
    points = factors.select("warehouse_id", F.struct("age", share.alias("share")).alias("point"))
    return points.groupBy("warehouse_id").agg(F.array_sort(F.collect_list("point")).alias("curve"))


def _share_at(curve: Column, age: Column) -> Column:
    reached = F.filter(curve, lambda point: point["age"] <= age)
    return F.coalesce(F.try_element_at(reached, F.lit(-1))["share"], F.lit(1.0))


def open_order_delivery_odds(orders: DataFrame, within: int = 7) -> DataFrame:
    """For every open order, how likely it arrives in ``within`` days, and in how many days half of such orders have.

    Returns order_id, warehouse_id, days_open, odds_7d, half_days; the last is NULL
    where fewer than half are known to arrive. All orders of one warehouse and age share
    their odds, which are worked out once: a row per warehouse and day.
    """
    ages = order_ages(orders)
    waiting = ages.where(~F.col("delivered"))
    curves = undelivered_shares(ages).withColumnRenamed("warehouse_id", "_site")
    groups = waiting.select("warehouse_id", "age").distinct()
    known = groups.join(F.broadcast(curves), F.col("warehouse_id").eqNullSafe(F.col("_site")), "left")
    curve = F.coalesce("curve", F.array().cast(curves.schema["curve"].dataType))
    now = _share_at(curve, F.col("age"))
    known = known.withColumns({"now": now, "later": _share_at(curve, F.col("age") + within), "curve": curve})
    halved = F.filter("curve", lambda p: (p["age"] > F.col("age")) & (F.round(p["share"] / F.col("now"), 9) <= 0.5))
    odds = known.select(
        F.col("warehouse_id").alias("_site"),
        F.col("age").alias("_age"),
        (1 - F.col("later") / F.col("now")).alias("odds_7d"),
        (F.try_element_at(halved, F.lit(1))["age"] - F.col("age")).alias("half_days"),
    )
    same = F.col("warehouse_id").eqNullSafe(F.col("_site")) & (F.col("age") == F.col("_age"))
    return waiting.join(F.broadcast(odds), same).select(
        "order_id", "warehouse_id", F.col("age").alias("days_open"), "odds_7d", "half_days"
    )


# Reference SQL (DuckDB over the raw tables).

_CLOSED = "coalesce(lower(trim(status)), '') IN ('delivered', 'returned', 'cancelled', 'rto initiated')"

OPEN_ORDER_DELIVERY_ODDS_SQL = _q.with_ctes(
    ORDERS_CTE,
    f"""aged AS (SELECT order_id, warehouse_id, true AS arrived, transit_days AS age FROM od
  WHERE lower(trim(status)) = 'delivered' AND transit_days >= 0
  UNION ALL SELECT order_id, warehouse_id, false, CAST(date_diff('day', order_date, (SELECT max(order_date) FROM od)) AS INTEGER)
  FROM od WHERE actual_delivery_date IS NULL AND order_date IS NOT NULL AND NOT {_CLOSED})""",
    "days AS (SELECT DISTINCT warehouse_id, d FROM aged, range((SELECT max(age) + 8 FROM aged)) r(d))",
    """factors AS (SELECT days.warehouse_id, d,
  1 - coalesce(count_if(arrived AND age = d) / nullif(count_if(age >= d), 0), 0) AS f
  FROM days JOIN aged ON aged.warehouse_id IS NOT DISTINCT FROM days.warehouse_id GROUP BY ALL)""",
    "curve AS (SELECT warehouse_id, d, product(f) OVER (PARTITION BY warehouse_id ORDER BY d) AS s FROM factors)",
    """odds AS (SELECT a.warehouse_id, a.d, 1 - max(b.s) FILTER (WHERE b.d = a.d + 7) / a.s AS odds_7d,
  CAST(min(b.d - a.d) FILTER (WHERE round(b.s / a.s, 9) <= 0.5) AS INTEGER) AS half_days
  FROM curve a JOIN curve b ON a.warehouse_id IS NOT DISTINCT FROM b.warehouse_id AND b.d > a.d WHERE a.s > 0 GROUP BY a.warehouse_id, a.d, a.s)""",
    body="""SELECT order_id, aged.warehouse_id, age AS days_open, odds_7d, half_days
FROM aged JOIN odds ON aged.warehouse_id IS NOT DISTINCT FROM odds.warehouse_id AND age = d WHERE NOT arrived""",
)
