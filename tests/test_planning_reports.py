"""Route chains, order forecasts, waits between scans and observed agents on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shipsight.operators import agents, forecast, pathways, tracking
from shipsight.operators.entities import current_orders
from shipsight.schemas import DELIVERY_AGENTS, ORDER_ASSIGNMENTS, ROUTES, SHIPMENT_EVENTS, SHIPMENTS, WAREHOUSES

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def leg(route_id, start, end, minutes, traffic=None):
    traffic = None if traffic is None else Decimal(traffic)
    return (route_id, start, end, Decimal("10.00"), None if minutes is None else Decimal(minutes), traffic)


def test_quickest_chain_of_routes(spark):
    rows = [
        leg(1, "A", "D", "100.00"),
        leg(2, "a ", "B", "10.00", "5.01"),
        leg(2, "a ", "B", "10.00", "5.02"),  # second survey: the mean, 5.015, rounds up
        leg(3, "B", "C", "10.00", "-3.00"),  # a negative delay counts as none
        leg(4, "C", "D", "10.00"),
        leg(5, "D", "A", "1.00"),  # direction matters
        leg(6, "B", "D", "0.00"),  # no travel time: not a leg
        leg(7, "B", "b", "1.00"),  # one place
        leg(8, None, "D", "1.00"),
        leg(4, "C", "D", "10.00"),
    ]
    found = {r.route_id: r for r in pathways.alternative_pathways(spark.createDataFrame(rows, ROUTES)).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    assert found[1].path == "a->b->c->d"
    assert (found[1].best_min, found[1].saved_min) == (Decimal("35.02"), Decimal("64.98"))
    assert found[2].saved_min == 0 and found[2].path == "a->b"
    assert pathways.alternative_pathways(spark.createDataFrame([], ROUTES)).count() == 0


def test_waits_between_scans(spark):
    def scan(order_id, checkpoint, time):
        return (order_id, checkpoint, time, 0, None, T0)

    rows = [
        scan(1, "Hub", "2024-01-01 08:00:00"),
        scan(1, " hub", "2024-1-1 8:00:00"),  # the same scan, written otherwise
        scan(1, "Gate", "2024-01-01 08:30:00"),
        scan(1, "Hub", "2024-01-03 09:30:30"),  # days later
        scan(2, "Hub", "2024-01-01 23:59:00"),
        scan(2, "Gate", "2024-01-02 00:00:00"),
        scan(2, "Door", "2024-01-02 00:00:00"),  # a tie follows by name: door, then gate
        scan(3, "Hub", "n/a"),
    ]
    found = tracking.checkpoint_dwell_times(spark.createDataFrame(rows, SHIPMENT_EVENTS)).collect()
    assert [tuple(r) for r in found] == [
        ("gate", 2, 1, 2940.5, 2940.5),
        ("hub", 3, 2, 15.5, 30.0),
        ("door", 1, 1, 0.0, 0.0),
    ]


def _order(order_id, day, warehouse=1, actual="2024-01-05", status="Delivered"):
    return (order_id, 10, warehouse, str(day), "2024-01-05", actual, Decimal("1.00"), status, T0)


def test_forecast_follows_the_week_and_checks_without_later_orders(spark):
    first = dt.date(2024, 1, 1)  # a Monday
    days = [first + dt.timedelta(d) for d in range(84)]
    # Two orders on every weekday, none at weekends; ten a day in the last four weeks.
    rows = [
        _order(100 * i + n, day) for i, day in enumerate(days) for n in range(10 if i >= 56 else 2 if i % 7 < 5 else 0)
    ]
    sites = [(1, "Hub", None, None, 5), (2, "Idle", None, None, 5)]
    orders = current_orders(spark.createDataFrame(rows, SHIPMENTS))
    found = forecast.warehouse_order_forecast(orders, spark.createDataFrame(sites, WAREHOUSES)).collect()
    assert len(found) == 2 * 56
    for r in found:
        past = r.order_day <= days[-1]
        assert r.actual_orders == ((10 if r.warehouse_id == 1 else 0) if past else None)
        if r.warehouse_id == 2:
            assert r.forecast_orders == 0
        elif past:
            assert abs(r.forecast_orders - (2 if r.order_day.weekday() < 5 else 0)) < 1e-9
        else:
            assert r.forecast_orders > 3


def test_observed_share_of_the_agent_who_delivered(spark):
    orders = [
        _order(1, "2024-01-01"),
        _order(2, "2024-01-01", actual="2024-01-06"),
        _order(3, "2024-01-01", actual=None),  # delivered on an unknown day: not on time
        _order(4, "2024-01-01", status="Returned"),
        _order(5, "2024-01-01"),  # handed to nobody in the end
    ]
    handed = [(1, 8, T0), (1, 7, T0 + dt.timedelta(1)), (2, 7, T0), (3, 7, T0), (4, 7, T0), (5, 7, T0), (5, None, T0 + dt.timedelta(1)), (2, 7, T0)]
    crew = [(7, "Agent A", 10, None, Decimal("90.00")), (8, "Agent B", 10, None, None)]
    found = agents.agent_on_time_observed(
        spark.createDataFrame(crew, DELIVERY_AGENTS),
        current_orders(spark.createDataFrame(orders, SHIPMENTS)),
        spark.createDataFrame(handed, ORDER_ASSIGNMENTS),
    )
    assert {tuple(r)[0]: tuple(r)[3:] for r in found.collect()} == {7: (3, 1, 33.33, -56.67), 8: (0, 0, None, None)}


def test_latest_version_needs_no_sort(spark):
    orders = current_orders(spark.createDataFrame([_order(1, "2024-01-01")], SHIPMENTS), ["route_id"])
    plan = orders._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
