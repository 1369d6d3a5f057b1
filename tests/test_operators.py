"""Hand-built cases for the operators: repeats, NULL keys, unknown references, ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shipsight.operators import agents, cleaning, delays, kpis, routes, tracking, warehouses
from shipsight.operators.entities import current_orders, distinct_scans, latest_versions, route_dimension
from shipsight.operators.ranking import rank_within
from shipsight.schemas import DELIVERY_AGENTS, ROUTES, SHIPMENT_EVENTS, SHIPMENTS, WAREHOUSES

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def ship(order_id, route, wh, od, exp, act, value="10.00", status="Delivered", minutes=0):
    return (order_id, route, wh, od, exp, act, Decimal(value), status, T0 + dt.timedelta(minutes=minutes))


@pytest.fixture()
def shipments(spark):
    rows = [
        ship(1, 10, 101, "2024-01-01", "2024-01-05", "2024-01-07"),  # late by 2
        ship(1, 10, 101, "2024-01-01", "2024-01-05", "2024-01-05", minutes=5),  # newer version: on time
        ship(2, 10, 101, "2024-01-02", "2024-01-04", "2024-01-03"),  # early
        ship(3, 20, 102, "2024-1-3", "2024-01-06", "2024-01-09", status=" delivered "),  # late by 3
        ship(3, 20, 102, "2024-1-3", "2024-01-06", "2024-01-09", status=" delivered "),  # exact repeat
        ship(4, 99, 999, "2024-01-04", "2024-01-06", None, status="In Transit"),  # unknown route/warehouse
        ship(5, None, 102, "TBD", "2024-02-30", "2024-01-08"),  # bad dates
        ship(6, 20, 102, "2024-01-10", "2024-01-12", "2024-01-09"),  # delivered before ordered
        ship(None, 10, 101, "2024-01-01", "2024-01-02", "2024-01-02"),  # NULL key
    ]
    return spark.createDataFrame(rows, SHIPMENTS)


@pytest.fixture()
def route_rows(spark):
    rows = [
        (10, "Apur", "Bpur", Decimal("100.00"), Decimal("50.00"), Decimal("10.00")),
        (10, "Apur", "Bpur", Decimal("100.00"), Decimal("50.00"), None),
        (10, "Apur", "Bpur", Decimal("100.00"), Decimal("50.00"), Decimal("15.01")),
        (20, "Cpur", "Cpur", Decimal("30.00"), Decimal("0.00"), None),
        (20, "Cpur", "Cpur", Decimal("30.00"), Decimal("0.00"), None),
        (30, "Dpur", "Epur", Decimal("10.00"), Decimal("40.00"), Decimal("1.00")),
    ]
    return spark.createDataFrame(rows, ROUTES)


@pytest.fixture()
def sites(spark):
    rows = [
        (101, "Hub A", "Apur", Decimal("50.00"), 1000),
        (102, "Hub A", None, Decimal("70.00"), 2000),
        (103, "Hub C", "Cpur", None, 10),
    ]
    return spark.createDataFrame(rows, WAREHOUSES)


def test_latest_version_wins_and_null_keys_drop(shipments):
    got = {r.order_id: r for r in latest_versions(shipments).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1].actual_delivery_date == "2024-01-05"


def test_current_orders_parse_and_delay(shipments):
    rows = {r.order_id: r for r in delays.with_delay_columns(current_orders(shipments)).collect()}
    assert rows[1].delay_days == 0 and rows[1].is_late == 0
    assert rows[2].delay_days == -1
    assert rows[3].order_date == dt.date(2024, 1, 3) and rows[3].is_late == 1
    assert rows[4].delay_days is None and rows[4].is_late == 0
    assert rows[5].order_date is None and rows[5].expected_delivery_date is None


def test_parse_is_idempotent(shipments):
    once = cleaning.parse_order_dates(shipments)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        map(tuple, cleaning.parse_order_dates(once).collect()), key=str
    )


def test_drop_and_dedupe(shipments):
    dropped = cleaning.drop_duplicated_keys(shipments).collect()
    assert sorted((r.order_id is None, r.order_id or 0) for r in dropped) == [
        (False, 2), (False, 4), (False, 5), (False, 6), (True, 0)
    ]
    first = {r.order_id: r for r in cleaning.dedupe_keep_first(shipments).collect() if r.order_id}
    assert first[1].actual_delivery_date == "2024-01-07"


def test_duplicate_report_and_sentinel(spark, shipments):
    rows = {r.order_id: r.occurrences for r in cleaning.duplicate_report(shipments).collect()}
    assert rows == {"1": 2, "3": 2}
    unique = shipments.where("order_id = 2")
    assert [tuple(r) for r in cleaning.duplicate_report(unique).collect()] == [("no duplicate found", None)]


def test_impute_uses_the_same_route_only(route_rows):
    rows = cleaning.impute_traffic_delay(route_rows).collect()
    assert len(rows) == 6
    filled = sorted((r.route_id, r.traffic_delay_min) for r in rows if r.route_id == 10)
    assert filled == [(10, Decimal("10.00")), (10, Decimal("12.51")), (10, Decimal("15.01"))]
    assert all(r.traffic_delay_min is None for r in rows if r.route_id == 20)


def test_route_dimension_and_efficiency(route_rows):
    dim = {r.route_id: r for r in routes.least_efficient_routes(route_dimension(route_rows), k=3).collect()}
    assert list(dim) == [20, 30, 10]  # no usable time first, then ascending efficiency
    assert dim[20].efficiency_ratio is None and dim[30].efficiency_ratio == 0.25
    assert dim[10].traffic_delay_min == pytest.approx(12.505)


def test_unknown_routes_form_one_group(shipments, route_rows):
    orders = current_orders(shipments)
    got = {r.route_id: r for r in routes.high_delay_routes(orders, route_dimension(route_rows), 0).collect()}
    # Route 20 has orders 3 (late) and 6 (early); orders 4 (route 99) and 5 (NULL route) share the NULL group.
    assert got[20].total_orders == 2 and got[20].delayed_pct == 50.0
    assert got[20].locations == "Cpur->Cpur"
    assert None not in got  # the NULL group has no late order
    dim = route_dimension(route_rows)
    cand = {r.route_id: r for r in routes.route_optimization_candidates(orders, dim, min_pct=-1).collect()}
    assert cand[None].total_orders == 2 and cand[None].locations is None
    assert cand[20].efficiency_ratio is None and cand[10].avg_traffic_delay == 12.51


def test_on_time_rules_differ(shipments, sites):
    orders = current_orders(shipments)
    card = {r.warehouse_id: r for r in warehouses.warehouse_scorecard(orders, sites).collect()}
    assert card[101].on_time_orders == 1  # exact day only; order 2 is early
    overall = kpis.on_time_overall(orders).collect()[0]
    assert (overall.total_orders, overall.on_time_orders) == (5, 3)


def test_on_time_by_warehouse_merges_names(shipments, sites):
    rows = {r.warehouse_name: r for r in kpis.on_time_by_warehouse(current_orders(shipments), sites).collect()}
    assert rows["Hub A"].total_orders == 5


def test_bottlenecks(sites):
    got = [r.warehouse_id for r in warehouses.bottleneck_warehouses(sites).collect()]
    assert got == [102]


def test_rank_within_matches_window(spark):
    rows = [(g, v) for g in (1, 2, None) for v in (5, 5, 3, None, 7, 7, 7, 1)]
    df = spark.createDataFrame(rows, "g int, v int").withColumn("id", F.monotonically_increasing_id())
    want = df.withColumn(
        "r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()))
    )
    got = rank_within(df, "g", "v", "r")
    assert sorted(map(tuple, got.select("id", "r").collect())) == sorted(
        map(tuple, want.select("id", "r").collect())
    )


def test_scans_last_checkpoint_and_reasons(spark):
    # Made-up scans: a repeat, an unparseable time, a tie on time, reasons in several spellings.
    rows = [
        (1, "Hub - X", "2024-01-01 10:00:00", 5, "Traffic", T0),
        (1, "Hub - X", "2024-01-01 10:00:00", 5, "Traffic", T0 + dt.timedelta(days=3)),
        (1, "Out - Y", "2024-01-01 10:00:00", 0, "none", T0),
        (1, "Gate - Z", "n/a", 9, " traffic", T0),
        (2, "Hub - X", None, 0, None, T0),
        (2, "Hub - X", "2024-1-2 9:00:00", 3, "Ｔraffic", T0),
    ]
    scans = distinct_scans(spark.createDataFrame(rows, SHIPMENT_EVENTS))
    last = {r.order_id: (r.checkpoint, r.checkpoint_time) for r in tracking.last_checkpoint(scans).collect()}
    assert last[1] == ("Out - Y", dt.datetime(2024, 1, 1, 10, 0))
    assert last[2] == ("Hub - X", dt.datetime(2024, 1, 2, 9, 0))
    counts = [tuple(r) for r in tracking.delay_reason_counts(scans).collect()]
    assert counts == [("traffic", 3)]
    delayed = [tuple(r) for r in tracking.repeatedly_delayed_orders(scans, more_than=1).collect()]
    assert delayed == [(1, 2)]


def test_agents(spark):
    rows = [
        (1, "A", 10, Decimal("40.00"), Decimal("90.00")),
        (2, "B", 10, Decimal("30.00"), Decimal("90.00")),
        (3, "C", 10, None, Decimal("70.00")),
        (4, "D", None, Decimal("20.00"), None),
    ]
    crew = spark.createDataFrame(rows, DELIVERY_AGENTS)
    ranks = {r.agent_id: r.ranking for r in agents.agent_rank_by_route(crew).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3, 4: 1}
    ext = agents.agent_speed_extremes(crew, k=2).collect()[0]
    assert (ext.avg_top_speed, ext.avg_bottom_speed) == (35.0, 20.0)
    gap = agents.agent_speed_gap(crew, k=2).collect()[0]
    assert gap.gap_pct == 42.86


def test_evolve_columns_checks_names(shipments):
    out = cleaning.evolve_columns(shipments, add={"flag": "int"}, rename={"status": "state"}, drop=["ingested_at"])
    assert out.columns[-2:] == ["state", "flag"]
    with pytest.raises(ValueError):
        cleaning.evolve_columns(shipments, drop=["nope"])
    with pytest.raises(ValueError):
        cleaning.evolve_columns(shipments, rename={"status": "route_id"})
    with pytest.raises(ValueError):
        cleaning.evolve_columns(shipments, add={"status": "string"})


def test_quarantine_reasons(shipments):
    problems = sorted(
        (r.order_id or 0, r.problem) for r in cleaning.quarantined_shipments(shipments).collect()
    )
    assert problems == [(0, "null_key"), (5, "bad_date"), (6, "before_order")]


def test_results_survive_repartition(shipments, route_rows):
    orders = current_orders(shipments)
    a = routes.route_optimization_candidates(orders, route_dimension(route_rows), 0, 1).collect()
    b = routes.route_optimization_candidates(
        orders.repartition(7), route_dimension(route_rows.repartition(3)), 0, 1
    ).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_capacity_load_flags_days_over_capacity(spark):
    rows = [
        ship(1, 10, 103, "2024-01-01", "2024-01-02", "2024-01-02"),
        ship(2, 10, 103, "2024-1-1", "2024-01-02", None),  # same day, unpadded
        ship(3, 10, 103, "2024-01-02", "2024-01-03", None),
        ship(4, 10, 104, "2024-01-01", "2024-01-03", None),  # site without a capacity
        ship(5, 10, 103, "n/a", "2024-01-03", None),  # no day to place it on
        ship(6, 10, 999, "2024-01-01", "2024-01-03", None),  # unknown site
    ]
    sites = spark.createDataFrame(
        [(103, "Hub C", "Cpur", Decimal("5.00"), 1), (104, "Hub D", None, None, None)], WAREHOUSES
    )
    got = {
        (r.warehouse_id, r.order_date): (r.orders, r.load_pct, r.over_capacity)
        for r in warehouses.warehouse_capacity_load(
            current_orders(spark.createDataFrame(rows, SHIPMENTS)), sites
        ).collect()
    }
    assert got == {
        (103, dt.date(2024, 1, 1)): (2, 200.0, True),
        (103, dt.date(2024, 1, 2)): (1, 100.0, False),
        (104, dt.date(2024, 1, 1)): (1, None, None),
    }


def test_route_delay_by_weekday(shipments):
    got = {
        (r.route_id, r.weekday): (r.total_orders, r.delayed_orders, r.avg_delay_days, r.delayed_pct)
        for r in delays.route_delay_by_weekday(current_orders(shipments)).collect()
    }
    assert got[(10, 1)] == (1, 0, 0.0, 0.0)  # Monday, latest version on time
    assert got[(10, 2)] == (1, 0, -1.0, 0.0)  # Tuesday, early
    assert got[(20, 3)] == (2, 1, 0.0, 50.0)  # two Wednesdays: 3 days late and 3 early
    assert got[(99, 4)] == (1, 0, None, 0.0)  # Thursday, not delivered yet
    assert got[(None, None)] == (1, 0, None, 0.0)  # unparseable order date, no route
    assert sum(v[0] for v in got.values()) == 6
