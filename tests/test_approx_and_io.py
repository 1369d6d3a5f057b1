"""Approximate reports against exact brute force, the model on held-out orders,
and the declared-schema reader and snapshot writer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shipsight.functions.measures import delay_days
from shipsight.operators import alerts, cleaning, delays
from shipsight.operators.entities import current_orders, distinct_rows, distinct_scans, route_dimension
from shipsight.schemas import SHIPMENTS
from shipsight.sources.storage import SnapshotExists, save_snapshot
from shipsight.sources.tables import RawTables, SchemaMismatch, load_table


@pytest.fixture(scope="module")
def raw(spark, sf01):
    return RawTables(spark, sf01)


def test_approx_distinct_keys_within_two_percent(raw):
    approx = cleaning.approx_key_uniqueness(raw.shipments).collect()[0]
    exact = cleaning.key_uniqueness(raw.shipments).collect()[0]
    assert approx.row_count == exact.row_count
    assert abs(approx.distinct_keys - exact.distinct_keys) <= 0.02 * exact.distinct_keys


def test_approx_quantiles_are_actual_delays_near_the_rank(raw):
    orders = current_orders(raw.shipments)
    got = {r.route_id: r for r in delays.approx_route_delay_quantiles(orders).collect()}
    per_route = {}
    for r in orders.select("route_id", delay_days().alias("d")).where("d IS NOT NULL").collect():
        per_route.setdefault(r.route_id, []).append(r.d)
    assert set(got) == set(per_route)
    for route, values in per_route.items():
        values.sort()
        n = len(values)
        row = got[route]
        assert row.orders_with_delay == n
        for q, v in ((0.5, row.p50_delay), (0.9, row.p90_delay)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks, "the quantile is one of the group's delays"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_delay_model_beats_chance_on_held_out_orders(spark, raw):
    features = alerts.order_features(
        current_orders(raw.shipments, ["route_id", "warehouse_id", "order_value", "status"]),
        route_dimension(raw.routes),
        distinct_rows(raw.warehouses),
        distinct_scans(raw.shipment_events),
    ).checkpoint()
    assert alerts.held_out_auc(features) > 0.5


def test_declared_schema_is_enforced(spark, scratch):
    bad = os.path.join(scratch, "shipments.parquet")
    spark.createDataFrame([(1, "x")], "order_id bigint, route_id string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        load_table(spark, "shipments", bad)


def test_snapshot_refuses_to_overwrite(spark, raw, scratch):
    target = os.path.join(scratch, "snap")
    back = save_snapshot(raw.shipments, target)
    assert back.schema == SHIPMENTS or [f.dataType for f in back.schema] == [f.dataType for f in SHIPMENTS]
    assert back.count() == raw.shipments.count()
    with pytest.raises(SnapshotExists):
        save_snapshot(raw.shipments.limit(1), target)
    assert spark.read.parquet(target).count() == raw.shipments.count()


def test_cleaning_rerun_gives_the_same_table(spark, raw, scratch):
    first = save_snapshot(cleaning.clean_orders(raw.shipments), os.path.join(scratch, "a"))
    second = save_snapshot(cleaning.clean_orders(raw.shipments), os.path.join(scratch, "b"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.where(F.col("bad_dates") > 0).count() > 0
