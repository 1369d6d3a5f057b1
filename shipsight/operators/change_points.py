"""When a route's delivery delay changed for good.

A route's orders are cut into periods of days such that delays stay close to their
period's mean, with a price on every further period so that chance doesn't pay for
one. Orders are summed per route and day first; the best cut is then searched among a route's days.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipsight.functions.measures import delay_days
from shipsight.functions.rounding import rounded_ratio

_PERIOD = "route_id long, period int, first_date date, last_date date, orders long, delay_sum long"


def best_cuts(orders: np.ndarray, delays: np.ndarray, squares: np.ndarray, least_orders: int) -> list[int]:
    """First days of the periods that cost least, given each day's orders, summed delays and summed squares.

    The search goes day by day: the best cut up to a day extends the best cut up to some earlier one.
    Days that leave too few orders before or after them can't start a period and are passed over.
    """
    n, s, q = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (orders, delays, squares))
    if n[-1] < 2 * least_orders:
        return [0]
    spread = q[-1] - s[-1] ** 2 / n[-1]
    price = 3 * spread / n[-1] * np.log(n[-1])
    close = 1e-9 * (1 + spread)  # costs this near count as equal, and fewer periods win
    possible = (n >= least_orders) & (n[-1] - n >= least_orders)
    possible[[0, -1]] = True
    days = np.flatnonzero(possible)
    n, s, q = n[days], s[days], q[days]
    cost, periods, start = np.full(len(n), -price), np.zeros(len(n), int), np.zeros(len(n), int)
    for day in range(1, len(n)):
        upto = min(day, np.searchsorted(n, n[day] - least_orders, side="right"))
        size = n[day] - n[:upto]
        total = cost[:upto] + price + q[day] - q[:upto] - (s[day] - s[:upto]) ** 2 / size
        near = np.flatnonzero(total <= total.min() + close)
        start[day] = near[np.argmin(periods[near])]
        cost[day], periods[day] = total[start[day]], periods[start[day]] + 1
    found, day = [], len(n) - 1
    while day:
        day = start[day]
        found.append(int(days[day]))
    return found[::-1]


def _periods(days: pa.Table, least_orders: int) -> pa.Table:
    days = days.sort_by("order_date")
    orders, delays, squares = (days[c].to_numpy() for c in ("orders", "delay_sum", "squares"))
    first = np.array(best_cuts(orders, delays, squares, least_orders))
    last = np.append(first[1:], len(orders)) - 1
    return pa.table(
        {
            "route_id": days["route_id"].take(first),
            "period": np.arange(1, len(first) + 1, dtype=np.int32),
            "first_date": days["order_date"].take(first),
            "last_date": days["order_date"].take(last),
            "orders": np.add.reduceat(orders, first),
            "delay_sum": np.add.reduceat(delays, first),
        }
    )


def route_delay_changes(orders: DataFrame, least_orders: int = 30) -> DataFrame:
    """Periods of steady delay per route, with the change of the mean from one to the next.

    Periods are whole order days with at least ``least_orders`` orders, unless the
    route has a single one. A route without a lasting change has one period. Orders
    without a route, an order date or a delay are left out. The busiest route brings as many
    rows to its task as any: one a day.
    """
    delay = delay_days().cast("long")
    known = orders.where(F.col("route_id").isNotNull() & F.col("order_date").isNotNull() & delay.isNotNull())
    days = known.groupBy("route_id", "order_date").agg(
        F.count("*").alias("orders"), F.sum(delay).alias("delay_sum"), F.sum(delay * delay).alias("squares")
    )

    def cut(route: pa.Table) -> pa.Table:
        return _periods(route, least_orders)

    # Most routes have few days: making data frames of them would take longer than the search.
    periods = days.groupBy("route_id").applyInArrow(cut, _PERIOD)
    route = Window.partitionBy("route_id").orderBy("period")
    before, total_before = F.lag("orders").over(route), F.lag("delay_sum").over(route)
    change = F.col("delay_sum") * before - total_before * F.col("orders")
    return periods.select(
        "route_id",
        "period",
        "first_date",
        "last_date",
        "orders",
        rounded_ratio(F.col("delay_sum"), F.col("orders"), 2).alias("mean_delay_days"),
        rounded_ratio(change, F.col("orders") * before, 2).alias("change_days"),
    )
