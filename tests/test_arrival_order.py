"""Streams whose result depends on arrival order: the same rows however the stored feeds are split into files or periods."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from reference import bag_difference, duckdb_result
from shipsight.operators.asof import latest_before
from shipsight.plans import jobs
from shipsight.schemas import SHIPMENT_EVENTS, SHIPMENTS
from shipsight.sources.tables import RawTables
from shipsight.streaming import jobs as streaming
from shipsight.streaming import sink, stuck
from shipsight.streaming.replay import replay

T0 = dt.datetime(2024, 1, 1, 8)


def _late(feeds, folders):
    streaming.alert_late_deliveries(feeds["shipments"], folders)
    return streaming.read_alerts


def _hourly(feeds, folders):
    streaming.count_hourly_reasons(feeds["scans"], folders)
    return streaming.read_hourly_reasons


def _stuck(feeds, folders):
    stuck.alert_stuck_parcels(feeds["shipments"], feeds["scans"], folders)
    return stuck.read_stuck_alerts


@pytest.mark.parametrize(
    ("process", "names", "sql"),
    [
        (_late, ["shipments"], streaming.LATE_DELIVERY_ALERTS_STREAM_SQL),
        (_hourly, ["scans"], streaming.HOURLY_DELAY_REASONS_STREAM_SQL),
        (_stuck, ["shipments", "scans"], stuck.STUCK_PARCEL_ALERTS_STREAM_SQL),
    ],
)
def test_periods_and_restarts_do_not_change_the_result(spark, sf001, scratch, process, names, sql):
    raw = RawTables(spark, sf001)
    stored = {"shipments": raw.shipments, "scans": raw.shipment_events}
    feeds = {n: stored[n].orderBy(F.xxhash64("order_id", "ingested_at")) for n in names}  # files out of arrival order
    folders, periods = streaming.StreamFolders(os.path.join(scratch, "out")), []

    def step(new):
        periods.append(process(new, folders))

    rows = sum(df.count() for df in feeds.values())
    replay(feeds, os.path.join(scratch, "in"), step, rows_per_period=rows // 4 + 1)
    assert len(periods) == 4  # each a stop and a restart
    found = periods[0](spark, folders).collect()
    assert found and not bag_difference(found, duckdb_result(sql, sf001)[1])


def _run(spark, scratch, versions, scans):
    """Rows as (order_id, hours after T0, status or checkpoint)."""
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    orders = [(o, 1, 101, None, None, None, None, status, at(h)) for o, h, status in versions]
    seen = [(o, place, None, 0, None, at(h)) for o, h, place in scans]
    for name, rows, schema in (("shipments", orders, SHIPMENTS), ("shipment_events", seen, SHIPMENT_EVENTS)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = jobs.stuck_parcel_alerts_stream(spark, scratch).collect()
    return {r.order_id: (r.last_checkpoint, (r.last_arrival - T0).total_seconds() / 3600) for r in found}


def test_orders_are_stuck_when_open_and_unseen_for_three_days(spark, scratch):
    versions = [
        (1, 0, "In Transit"), (2, 0, " DELIVERED"), (3, 0, "In Transit"), (3, 72, "Returned"),
        (4, 0, "In Transit"), (4, 72.5, "Delivered"), (5, 0, None), (6, 0, "RTO Initiated"), (6, 1, "In Transit"), (99, 300, "In Transit"),
    ]
    scans = [
        (1, 0, "Hub"), (1, 72, "Gate"), (1, 144.001, "Depot"),  # the second wait is just in time, the third isn't
        (2, 0, "Hub"), (3, 0, "Hub"), (4, 0, "Hub"),
        (5, 0, "Hub"), (5, 0, "Yard"), (6, 0, "Hub"),
        (7, 10, "Hub"),  # no order row: open
        (8, 228, "Hub"),  # its deadline is the newest row's time, not before it
        (9, 227.9, "Hub"),
    ]
    assert _run(spark, scratch, versions, scans) == {
        1: ("Gate", 72), 4: ("Hub", 0), 5: ("Yard", 0), 6: ("Hub", 0), 7: ("Hub", 10), 9: ("Hub", 227.9)
    }


def test_the_first_row_after_a_deadline_sets_off_its_alert(spark, scratch):
    microsecond = 1e-6 / 3600
    assert _run(spark, scratch, [(99, 72 + microsecond, "In Transit")], [(1, 0, "Hub"), (2, microsecond, "Hub")]) == {1: ("Hub", 0)}


def test_no_rows_give_no_alerts(spark, scratch):
    assert _run(spark, scratch, [], []) == {}


def test_waits_with_repeated_scans_and_without_order_or_checkpoint(spark):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    rows = [(1, at(0), "Hub"), (1, at(0), "Hub"), (1, at(0.1), None), (1, at(80), "Gate"), (None, at(1), "Yard"), (None, at(2), "Dock")]
    scans = spark.createDataFrame(rows, "order_id long, ingested_at timestamp_ntz, checkpoint string")
    found = {(r.order_id, r.last_checkpoint, r.last_arrival, r.passed) for r in stuck.unfollowed_scans(scans, at(100), 72).collect()}
    assert found == {(1, None, at(0.1), True), (1, "Gate", at(80), False), (None, "Dock", at(2), True)}


def test_stored_rows_are_not_sorted_before_they_are_dealt_out(spark, scratch):
    """Sorting a stored file as a whole needs memory for all its rows; after the shuffle a task has only its share."""
    row = "order_id long, ingested_at timestamp_ntz, "
    scans = spark.createDataFrame([(1, T0, "Hub")], row + "checkpoint string")
    changes = spark.createDataFrame([(1, T0, True)], row + "closed boolean")
    table = sink.KeyedTable(scratch, changes.schema, ("order_id",), ("ingested_at",))
    table.write_batch(changes, 0)
    matched = latest_before(scans, changes, "order_id", "ingested_at", "closed")
    assert [tuple(r) for r in matched.collect()] == [(1, T0, "Hub", True)]
    for df in (stuck.unfollowed_scans(scans, T0, 72), matched, table.read(spark)):
        steps = re.findall("SortAggregate|Exchange|Scan", df._jdf.queryExecution().sparkPlan().toString())
        assert "SortAggregate" in steps and ("SortAggregate", "Scan") not in itertools.pairwise(steps)
