"""Reports that follow orders through time, on small rows made up for these tests and against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from decimal import Decimal

import numpy as np
import pytest

from reference import bag_difference, duckdb_result
from shipsight.operators import change_points, delay_summaries, delays, paths, survival, tracking
from shipsight.operators.asof import latest_before
from shipsight.operators.entities import current_orders, distinct_scans, route_dimension
from shipsight.plans import cleaning_job
from shipsight.schemas import ORDER_ASSIGNMENTS, RAW_TABLES, ROUTES, SHIPMENT_EVENTS, SHIPMENTS
from shipsight.sources.tables import RawTables

T0 = dt.datetime(2024, 1, 1)


def order(order_id, ordered="2024-01-01", promised="2024-01-05", arrived=None, status="Delivered", route=1, site=101):
    return (order_id, route, site, ordered, promised, arrived, Decimal("1.00"), status, T0)


def scan(order_id, checkpoint, time, minutes=0):
    return (order_id, checkpoint, time, minutes, None, T0)


def test_latest_change_before_each_row(spark):
    rnd = random.Random(2)
    at = lambda: T0 + dt.timedelta(hours=rnd.randint(0, 150))
    rows = [(rnd.choice([1, 2, 3]), at(), i) for i in range(400)]
    changes = [(rnd.choice([1, 1, 2]), at(), rnd.choice([None, 5, 6, 7])) for _ in range(40)]
    found = latest_before(
        spark.createDataFrame(rows, "id long, t timestamp_ntz, n int"), spark.createDataFrame(changes, "id long, t timestamp_ntz, v int"),
        "id", "t", "v",
    ).collect()
    expected = {}
    for key, time, n in rows:
        earlier = [(t, v is not None, v or 0) for k, t, v in changes if k == key and t <= time]
        expected[n] = max(earlier)[2] or None if earlier else None
    assert {r.n: r.v for r in found} == expected and len(found) == len(rows)


def test_scan_delays_go_to_whoever_held_the_order(spark):
    taken = [(1, 7, T0), (1, 8, T0 + dt.timedelta(days=2)), (1, None, T0 + dt.timedelta(days=4))]
    scans = [
        scan(1, "Hub", "2023-12-31 23:59:59", 9), scan(1, "Hub", "2024-01-01 00:00:00", 5), scan(1, "Gate", "2024-01-02 12:00:00", -3),
        scan(1, "Yard", "2024-1-3 0:00:00", 4), scan(1, "Yard", "2024-01-06 01:00:00", None), scan(2, "Hub", "2024-01-01 00:00:00", 2), scan(1, "Hub", "TBD", 99),
    ]
    found = tracking.agent_scan_delays(
        distinct_scans(spark.createDataFrame(scans * 2, SHIPMENT_EVENTS)), spark.createDataFrame(taken * 2, ORDER_ASSIGNMENTS)
    )
    assert {tuple(r) for r in found.collect()} == {(7, 2, 1, 5, 50.0), (8, 1, 1, 4, 100.0), (None, 3, 2, 11, 66.67)}


def test_parcels_lie_where_they_were_last_scanned(spark):
    scans = [
        scan(1, "Hub", "2024-01-01 08:10:00"), scan(1, " HUB", "2024-1-1 8:50:00"), scan(1, "Gate", "2024-01-01 10:00:00"),
        scan(2, "Hub", "2024-01-01 08:30:00"),  # delivered later that day: leaves at midnight
        scan(3, "Hub", "2024-01-03 09:00:00"),  # scanned after its delivery day: leaves at once
        scan(1, "Delivered - Door", "2024-01-02 11:00:00"),
    ]
    orders = [order(1), order(2, arrived="2024-01-01"), order(3, arrived="2024-01-02")]
    orders = current_orders(spark.createDataFrame(orders, SHIPMENTS))
    found = tracking.parcels_on_hand(spark.createDataFrame(scans, SHIPMENT_EVENTS), orders).collect()
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    assert {tuple(r) for r in found} == {
        ("hub", at(1, 8), 3, 1, 2), ("hub", at(1, 10), 0, 1, 1), ("hub", at(2, 0), 0, 1, 0), ("hub", at(3, 9), 1, 1, 0),
        ("gate", at(1, 10), 1, 0, 1), ("gate", at(2, 11), 0, 1, 0),
    }


def test_unfinished_orders_count_in_delivery_odds(spark):
    """Half of all orders take over 10 days, but most of those are still open, so a mean over delivered ones is far too short."""
    rnd = random.Random(8)
    days, rows, left = 60, [], []
    for i in range(3000):
        start, takes = rnd.randrange(days), 1 + int(rnd.expovariate(math.log(2) / 14))
        ordered = dt.date(2024, 1, 1) + dt.timedelta(days=start)
        done = start + takes < days
        rows.append(order(i, str(ordered), None, str(ordered + dt.timedelta(days=takes)) if done else None, "Delivered" if done else None))
        if not done:
            left.append((i, takes - (days - 1 - start)))
    found = {r.order_id: r for r in survival.open_order_delivery_odds(current_orders(spark.createDataFrame(rows, SHIPMENTS))).collect()}
    assert len(found) == len(left)
    known = [r for r in found.values() if r.half_days is not None and r.days_open < 30]
    assert 10 < np.mean([r.half_days for r in known]) < 18
    soon = np.mean([wait <= 7 for i, wait in left])
    assert abs(np.mean([r.odds_7d for r in found.values()]) - soon) < 0.08
    taken = [(dt.date.fromisoformat(r[5]) - dt.date.fromisoformat(r[3])).days for r in rows if r[5]]
    error = lambda guess: np.mean([abs(guess(i) - wait) for i, wait in left])
    middle = lambda i: 14 if found[i].half_days is None else found[i].half_days
    assert error(middle) < error(lambda i: max(0, np.mean(taken) - found[i].days_open))


def _cost(orders, sums, squares, starts):
    total = sum(squares) - sum(sums) ** 2 / sum(orders)
    price = 3 * total / sum(orders) * math.log(sum(orders))
    cost = price * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], len(orders)]):
        cost += sum(squares[a:b]) - sum(sums[a:b]) ** 2 / sum(orders[a:b])
    return cost


def test_cuts_cost_least_of_all(spark):
    rnd = random.Random(6)
    for _ in range(60):
        n = rnd.randint(1, 9)
        days = [[rnd.choice([0, 1]) + (3 if i >= n // 2 and rnd.random() < 0.8 else 0) for _ in range(rnd.randint(5, 40))] for i in range(n)]
        orders, sums, squares = ([f(d) for d in days] for f in (len, sum, lambda d: sum(x * x for x in d)))
        options = [[0]]
        for k in range(1, n):
            options += [[0, *c] for c in itertools.combinations(range(1, n), k)]
        allowed = [s for s in options if len(s) == 1 or all(sum(orders[a:b]) >= 30 for a, b in zip(s, [*s[1:], n]))]
        found = change_points.best_cuts(*map(np.array, (orders, sums, squares)), 30)
        assert found in allowed
        assert _cost(orders, sums, squares, found) == pytest.approx(min(_cost(orders, sums, squares, s) for s in allowed), abs=1e-6)


def test_a_lasting_change_is_found_and_chance_is_not(spark):
    day = lambda i: str(dt.date(2024, 1, 1) + dt.timedelta(days=i))
    rnd, rows = random.Random(1), []
    for i in range(1200):
        late = rnd.choice([0, 1, 2])
        rows.append(order(3 * i, day(i % 100), day(i % 100), day(i % 100 + late), route=1))
        rows.append(order(3 * i + 1, day(i % 100), day(i % 100), day(i % 100 + late + 2 * (i % 100 >= 60)), route=2))
        rows.append(order(3 * i + 2, day(i % 100), day(i % 100), day(i % 100 + 1), route=3))
    found = change_points.route_delay_changes(current_orders(spark.createDataFrame(rows, SHIPMENTS))).collect()
    assert [(r.route_id, r.period) for r in sorted(found)] == [(1, 1), (2, 1), (2, 2), (3, 1)]
    change = next(r for r in found if (r.route_id, r.period) == (2, 2))
    assert change.first_date == dt.date(2024, 3, 1) and 1.7 < change.change_days < 2.3


def test_periods_of_routes_with_few_or_incomplete_orders(spark):
    """Too few orders for two periods, days out of order, repeated orders, and orders without a route or a date."""
    days = ["2024-01-03", "2024-01-01", "2024-01-02"]
    rows = [order(i, days[i % 3], "2024-01-05", f"2024-01-{5 + i % 3:02d}", route=1) for i in range(59)]
    rows += [order(100, days[0], "2024-01-05", "2024-01-09", route=2), *rows[:5]]
    rows += [order(101, days[0], "2024-01-05", "2024-01-09", route=None), order(102, None, "2024-01-05", "2024-01-09", route=1), order(103, days[0], "2024-01-05", None, route=3)]
    found = change_points.route_delay_changes(current_orders(spark.createDataFrame(rows, SHIPMENTS)))
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, first, last, 59, 0.98, None), (2, 1, last, last, 1, 4.0, None)]
    assert "InPandas" not in found._jdf.queryExecution().optimizedPlan().toString()  # a data frame a route costs more than its search


def _files_opened(df):
    df.collect()
    metric = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numFiles")
    return metric.get().value()


def test_quantiles_from_summaries_are_close(spark, scratch):
    rnd = random.Random(9)
    day = lambda: f"2024-01-{rnd.randint(1, 31):02d} 08:00:00"
    rows = [(i, rnd.choice(["Hub - North", "Gate - NORTH ", "Depot"]), day(), int(rnd.expovariate(0.01)), None, T0) for i in range(30_000)]
    summaries = delay_summaries.daily_delay_summaries(distinct_scans(spark.createDataFrame(rows, SHIPMENT_EVENTS)))
    summaries.write.parquet(os.path.join(scratch, "daily"))
    stored = spark.read.parquet(os.path.join(scratch, "daily"))
    found = delay_summaries.rolling_scan_delay_quantiles(stored, 10).collect()
    assert len(found) == 2 * 31
    for r in found:
        first = r.day - dt.timedelta(days=9)
        inside = lambda time: first <= dt.date.fromisoformat(time[:10]) <= r.day
        known = np.sort([m for _, c, t, m, *_ in rows if m > 0 and ("epot" in c) == (r.place == "depot") and inside(t)])
        assert r.delayed_scans == len(known)
        for share, value in ((0.5, r.p50_min), (0.9, r.p90_min), (0.99, r.p99_min)):
            low, high = np.searchsorted(known, value, "left"), np.searchsorted(known, value, "right")
            assert low < high and low - 0.01 * len(known) - 1 <= share * len(known) <= high + 0.01 * len(known) + 1


def test_subtotals_tell_missing_values_from_totals(spark):
    leg = (1, "A", "B", Decimal("1.00"), Decimal("1.00"), None)
    orders = [order(1, arrived="2024-01-07"), order(2, ordered="n/a", route=9), order(3, site=None)]
    table = delays.delay_subtotals(current_orders(spark.createDataFrame(orders, SHIPMENTS)), route_dimension(spark.createDataFrame([leg], ROUTES)))
    found = {tuple(r)[:6]: (r.total_orders, r.delayed_orders) for r in table.collect()}
    january = dt.date(2024, 1, 1)
    assert found[0, 0, 0, None, None, None] == (3, 1)
    assert found[1, 0, 0, None, None, None] == (1, 0) and found[1, 0, 0, "A", None, None] == (2, 1)
    assert found[0, 1, 0, None, None, None] == (1, 0) and found[0, 0, 1, None, None, january] == (2, 1)
    for level in itertools.product((0, 1), repeat=3):
        assert sum(n for key, (n, _) in found.items() if key[:3] == level) == 3


def test_every_distinct_reading_of_a_route_is_kept(spark, scratch):
    readings = [(1, "A", "B", Decimal("1.00"), Decimal("1.00"), Decimal(x)) for x in ("1.00", "2.00", "2.00")]
    raw = {name: spark.createDataFrame([], schema) for name, schema in RAW_TABLES.items()}
    raw["routes"] = spark.createDataFrame(readings, ROUTES)
    cleaned = cleaning_job.clean_all(raw, scratch)
    report = {r.table_name: tuple(r)[1:] for r in cleaning_job.cleaning_report(raw, cleaned).collect()}
    assert report["routes"] == (3, 2, 0) and report["shipments"] == (0, 0, 0)
    assert cleaned.route_table.count() == 1


def test_long_paths_are_followed_in_rounds(spark, sf001, monkeypatch):
    monkeypatch.setattr(paths, "_STAGES_PER_ROUND", 2)
    found = paths.checkpoint_path_departures(RawTables(spark, sf001).shipment_events).collect()
    assert found and not bag_difference(found, duckdb_result(paths.CHECKPOINT_PATH_DEPARTURES_SQL, sf001)[1])


def test_first_rare_stage_is_reported(spark):
    usual = [scan(i, place, f"2024-01-0{day} 08:00:00") for i in range(60) for day, place in enumerate(["Hub - A", "HUB - B", "Gate - C"], 1)]
    lost = [scan(99, "Hub - A", "2024-01-01 08:00:00"), scan(99, "Yard", "2024-01-02 08:00:00"), scan(99, "Pier", "2024-01-02 08:00:00")]
    found = paths.checkpoint_path_departures(spark.createDataFrame(usual + lost, SHIPMENT_EVENTS)).collect()
    assert [tuple(r) for r in found] == [(99, 2, "hub", "pier", 1.64, "gate")]


def test_stage_lists_are_collected_once_and_scans_without_an_order_left_out(spark):
    scans = [scan(i, place, f"2024-01-0{day} 08:00:00") for i in range(30) for day, place in enumerate(["Hub", "Gate" if i else "Yard"], 1)]
    unknown = [scan(None, "Pier", "2024-01-01 08:00:00")]
    found = paths.checkpoint_path_departures(spark.createDataFrame(scans + scans[:3] + unknown, SHIPMENT_EVENTS))
    assert "collect_list" not in found._jdf.queryExecution().optimizedPlan().toString()  # the result starts from stored lists
    assert [tuple(r) for r in found.collect()] == [(0, 2, "hub", "yard", 3.33, "gate")]


def _reads(report, table):
    """How often the finished plan scans a table; a shuffle that is used again is printed without its scan."""
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("FileScan" in line and f"{table}.parquet" in line for line in plan.splitlines())


def test_scans_are_read_once_to_count_parcels_and_follow_paths(spark, sf001):
    raw = RawTables(spark, sf001)
    assert _reads(tracking.parcels_on_hand(raw.shipment_events, current_orders(raw.shipments)), "shipment_events") == 1
    assert _reads(paths.order_stages(raw.shipment_events), "shipment_events") == 1
