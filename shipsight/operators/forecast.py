"""Expected daily orders per warehouse, for planning staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _forecast(daily: DataFrame, span: DataFrame, until: Column) -> DataFrame:
    """(warehouse_id, weekday, forecast_orders) from the orders dated up to ``until``.

    A warehouse's mean orders a day, times how busy that weekday is at all
    warehouses together: single warehouses are too small to show a week's pattern.
    """
    days = span.where(F.col("first_day") <= until).select(F.explode(F.sequence("first_day", until)).alias("order_day"))
    known = days.join(daily, "order_day", "left").withColumn("weekday", F.weekday("order_day"))
    by_weekday = known.groupBy("weekday").agg(
        F.sum("orders").alias("busy"), F.count_distinct("order_day").alias("weekday_days")
    )
    totals = known.agg(F.sum("orders").alias("all_orders"), F.count_distinct("order_day").alias("all_days"))
    factor = F.try_divide(F.col("busy") * F.col("all_days"), F.col("weekday_days") * F.col("all_orders"))
    week = by_weekday.crossJoin(totals).select("weekday", "all_days", F.coalesce(factor, F.lit(0.0)).alias("factor"))
    sites = known.where(F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(F.sum("orders").alias("own"))
    return sites.crossJoin(F.broadcast(week)).select(
        "warehouse_id", "weekday", (F.col("own") / F.col("all_days") * F.col("factor")).alias("forecast_orders")
    )


def warehouse_order_forecast(orders: DataFrame, warehouses: DataFrame, days: int = 28) -> DataFrame:
    """Forecast each warehouse's orders for the ``days`` after the last order, and for the last ``days``.

    The forecasts for past days are a check beside ``actual_orders``: they know only
    the orders from before those days. Orders are first counted per warehouse and
    day; all later steps read that small table.
    """
    daily = orders.where(F.col("order_date").isNotNull()).groupBy("warehouse_id", F.col("order_date").alias("order_day"))
    daily = daily.agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    span = daily.agg(F.min("order_day").alias("first_day"), F.max("order_day").alias("last_day")).where("last_day is not null")
    before = F.date_sub("last_day", days)
    past = _forecast(daily, span, before).withColumn("ahead", F.lit(False))
    future = _forecast(daily, span, F.col("last_day")).withColumn("ahead", F.lit(True))

    asked = span.select(
        "last_day", F.explode(F.sequence(F.date_add(before, 1), F.date_add("last_day", days))).alias("order_day")
    )
    sites = warehouses.where(F.col("warehouse_id").isNotNull()).select("warehouse_id").distinct()
    grid = sites.crossJoin(F.broadcast(asked)).withColumns(
        {"weekday": F.weekday("order_day"), "ahead": F.col("order_day") > F.col("last_day")}
    )
    joined = grid.join(past.unionByName(future), ["warehouse_id", "weekday", "ahead"], "left").join(
        daily, ["warehouse_id", "order_day"], "left"
    )
    return joined.select(
        "warehouse_id",
        "order_day",
        F.when(~F.col("ahead"), F.coalesce("orders", F.lit(0))).alias("actual_orders"),
        F.coalesce("forecast_orders", F.lit(0.0)).alias("forecast_orders"),
    )
