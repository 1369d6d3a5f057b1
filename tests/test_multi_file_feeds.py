"""Feeds that come as a folder of part files, and orders that change state between batches."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reference import bag_difference
from shipsight.plans import jobs
from shipsight.schemas import SHIPMENTS
from shipsight.sources.tables import SchemaMismatch, load_table
from shipsight.streaming import jobs as streaming


@pytest.fixture(scope="module")
def split_feeds(spark, sf001, tmp_path_factory):
    """The same feeds, each large one as three part files."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name in ("shipments", "shipment_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        jobs.shipment_upsert, jobs.incremental_kpi_refresh, jobs.late_delivery_alerts_stream,
        jobs.stream_clean_shipment_events, jobs.live_last_checkpoint, jobs.hourly_delay_reasons_stream,
    ],
)
def test_streams_read_every_part_file(spark, sf001, split_feeds, job):
    whole, split = job(spark, sf001), job(spark, split_feeds)
    assert whole.count() > 0
    assert not bag_difference(whole.collect(), split.collect())


def _version(order_id, status, value, day, delivered="2024-01-03"):
    at = datetime(2024, 2, day)
    return (order_id, 1, 101, "2024-01-01", "2024-01-05", delivered, value, status, at)


def _kpis_after(spark, scratch, batches):
    source, folders = os.path.join(scratch, "in"), streaming.StreamFolders(os.path.join(scratch, "out"))
    for rows in batches:
        spark.createDataFrame(rows, SHIPMENTS).coalesce(1).write.mode("append").parquet(source)
        streaming.refresh_kpis(streaming.feed(spark, source, SHIPMENTS), folders)
    return streaming.read_kpis(spark, folders).first()


def test_order_returned_in_a_later_batch_leaves_the_totals(spark, scratch):
    first = [_version(1, "Delivered", Decimal("100.00"), 1), _version(2, "Delivered", Decimal("7.00"), 1)]
    row = _kpis_after(spark, scratch, [first, [_version(1, "Returned", Decimal("100.00"), 2)]])
    assert (row.total_orders, row.total_order_value) == (1, Decimal("7.00"))


def test_total_over_no_delivered_order_is_null(spark, scratch):
    row = _kpis_after(spark, scratch, [[_version(1, "In Transit", Decimal("5.00"), 1, None)]])
    assert (row.total_orders, row.total_order_value) == (0, None)


def test_file_without_a_declared_column_is_refused(spark, sf001, scratch):
    path, rows = os.path.join(scratch, "shipments.parquet"), spark.read.parquet(f"{sf001}/shipments.parquet").limit(20)
    rows.coalesce(1).write.parquet(path)
    assert load_table(spark, "shipments", path).count() == 20
    rows.drop("status").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column status"):
        load_table(spark, "shipments", path)


def test_text_before_a_line_break_is_no_date(spark):
    from shipsight.functions.parsing import date_from_text, timestamp_from_text

    rows = spark.createDataFrame([("2024-03-07\n", "2024-03-07 10:00:00\n")], "d string, t string")
    assert rows.select(date_from_text(F.col("d")), timestamp_from_text(F.col("t"))).first() == (None, None)


def test_clean_routes_reports_what_was_missing_before_filling(spark, scratch):
    from shipsight.plans.cleaning_job import write_clean_routes
    from shipsight.schemas import ROUTES

    rows = [(1, "A", "B", Decimal("5.00"), Decimal("9.00"), Decimal("4.00")), (1, "A", "B", Decimal("5.00"), Decimal("9.00"), None)]
    write_clean_routes(spark.createDataFrame(rows, ROUTES), scratch)
    assert float(spark.read.parquet(os.path.join(scratch, "traffic_delay_mean")).first()[0]) == 4
    assert spark.read.parquet(os.path.join(scratch, "missing_traffic_delay")).count() == 1


def test_finished_orders_are_not_scored_and_leave_their_own_share_out(spark):
    from shipsight.operators.alerts import with_history

    rows = [(1, 7, 101, 1.0), (2, 7, 101, 0.0), (3, 8, 101, 1.0)]
    orders = spark.createDataFrame(rows, "order_id long, route_id long, warehouse_id long, label double")
    shares = {r.order_id: r.route_late_share for r in with_history(orders, orders, among=True).collect()}
    assert shares == {1: 0.0, 2: 1.0, 3: None}
