"""Steps that the reports of one run share are done once and change no report."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipsight.operators import alerts, cleaning, drivers, tracking
from shipsight.operators.entities import current_orders, distinct_scans, route_dimension
from shipsight.operators.stats import scan_stats, scans_by_order
from shipsight.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def feeds(spark):
    """Small feeds made up for these tests, with missing values, unreadable times, repeated rows and unknown orders."""
    rnd = random.Random(5)
    day = lambda n: (T0 + dt.timedelta(days=n)).strftime("%Y-%m-%d")
    orders, scans = [], []
    for n in range(80):
        start, late = rnd.randint(0, 40), rnd.randint(-2, 3)
        arrived = day(start + 5 + late) if n % 4 else None
        status = "Delivered" if arrived else rnd.choice(["In Transit", None])
        orders.append((n, rnd.choice([1, 2, 3, None]), rnd.choice([101, 102]), day(start), day(start + 5), arrived, Decimal(n), status, T0 + dt.timedelta(days=60)))
        for _ in range(rnd.randint(0, 6)):
            time = rnd.choice([f"{day(start + rnd.randint(0, 5))} 10:00:00", "pending", None])
            scans.append((n + 3, rnd.choice(["Hub", "Gate"]), time, rnd.choice([None, 0, 5, 9]), rnd.choice([None, "Rain"]), T0))
    rows = {
        "shipments": orders,
        "shipment_events": scans + scans[:20],
        "routes": [(r, "A", "B", Decimal(10 * r), Decimal(30), Decimal(6 * r)) for r in (1, 2, 3)],
        "warehouses": [(101, "North", "A", Decimal(20), 9), (102, "South", "B", Decimal(50), 9)],
        "delivery_agents": [(7, "Ann", 1, Decimal(30), Decimal(70)), (8, "Bo", 2, Decimal(40), Decimal(95))],
        "order_assignments": [(n, 7 + n % 2, T0) for n in range(70)],
    }
    return {name: spark.createDataFrame(found, TABLE_SCHEMAS[name]).coalesce(2) for name, found in rows.items()}


def test_reports_are_the_same_from_scans_and_from_their_summary(feeds):
    scans, orders = distinct_scans(feeds["shipment_events"]), current_orders(feeds["shipments"])
    reports = {
        "stats": scan_stats,
        "last": tracking.last_checkpoint,
        "known": lambda s: tracking.last_checkpoint_known_orders(s, orders),
        "repeated": lambda s: tracking.repeatedly_delayed_orders(s, more_than=1),
        "share": lambda s: tracking.delayed_checkpoint_share(orders, s),
        "routes": lambda s: tracking.route_checkpoint_delays(s, orders),
        "overdue": lambda s: tracking.overdue_orders(orders, s, feeds["shipments"]),
        "drivers": lambda s: drivers.late_delivery_drivers(
            orders, feeds["order_assignments"], feeds["routes"], feeds["warehouses"], feeds["delivery_agents"], s
        ),
    }
    summary = scans_by_order(scans)
    for name, report in reports.items():
        found, expected = report(summary), report(scans)
        assert found.columns == expected.columns, name
        assert _rows(found) == _rows(expected) != Counter(), name


def test_alert_features_are_computed_once(spark, feeds):
    seen = spark.sparkContext.accumulator(0)

    @F.udf(T.DecimalType(18, 2))
    def counted(value):
        seen.add(1)
        return value

    orders = current_orders(feeds["shipments"]).withColumn("order_value", counted("order_value"))
    scans = distinct_scans(feeds["shipment_events"])
    found = alerts.predictive_delay_alerts(orders, route_dimension(feeds["routes"]), feeds["warehouses"], scans)
    assert found.count() == 20
    assert seen.value == 80


def test_only_reasons_beyond_ascii_reach_python(spark):
    # Reasons with stray spaces and full-width letters, made up for this test.
    reasons = [None, " Traffic ", "none", "", "Ｔraffic", "Traffic\xa0", "\tRain", "café"]
    rows = [(n, "Hub", "2024-01-01 00:00:00", 5, reason) for n, reason in enumerate(reasons)]
    scans = spark.createDataFrame(rows, "order_id long, checkpoint string, checkpoint_time string, delay_minutes int, delay_reason string")
    found = cleaning.typed_stored_scans(scans)
    assert _rows(found) == _rows(cleaning.typed_scans(scans))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan[plan.index("ArrowEvalPython"):]


def test_waits_are_ranked_once_for_sorting(feeds):
    plan = tracking.checkpoint_dwell_times(distinct_scans(feeds["shipment_events"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("rangepartitioning") < plan.index("REPARTITION_BY_COL") < plan.index("Window")
