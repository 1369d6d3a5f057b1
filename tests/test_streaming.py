"""Streams over a feed split into arrival-ordered files: results equal the batch reports,
do not depend on batch boundaries, and survive a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reference import bag_difference
from shipsight.operators import tracking
from shipsight.operators.cleaning import clean_scans
from shipsight.operators.entities import current_orders, distinct_scans, latest_versions, parse_order_dates
from shipsight.operators.kpis import order_indicators
from shipsight.schemas import SHIPMENT_EVENTS, SHIPMENTS
from shipsight.sources.tables import load_table, table_path
from shipsight.streaming import jobs as streaming
from shipsight.streaming import sink


def _split_feed(df, folder, parts):
    """Write ``df`` as ``parts`` files in ingested_at order (the feed's arrival order)."""
    bounds = df.approxQuantile("ingested_at_s", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    names = []
    for i in range(parts):
        piece = df.where((F.col("ingested_at_s") > edges[i]) & (F.col("ingested_at_s") <= edges[i + 1]))
        path = os.path.join(folder, f"part-{i:03d}")
        piece.drop("ingested_at_s").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def _feed_files(spark, sf, name, schema, scratch, parts=4):
    raw = load_table(spark, name, table_path(sf, name), schema)
    seconds = raw.withColumn("ingested_at_s", F.unix_micros(F.col("ingested_at").cast("timestamp")).cast("double"))
    return _split_feed(seconds, scratch, parts)


def _stage(files, upto, into):
    """Make the first ``upto`` feed files visible in the stream's input folder."""
    os.makedirs(into, exist_ok=True)
    for path in files[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                link = os.path.join(into, f"{os.path.basename(path)}-{f}")
                if not os.path.exists(link):
                    os.symlink(os.path.join(path, f), link)


@pytest.fixture()
def shipment_feed(spark, sf001, scratch):
    return _feed_files(spark, sf001, "shipments", SHIPMENTS, os.path.join(scratch, "files"))


@pytest.fixture()
def scan_feed(spark, sf001, scratch):
    return _feed_files(spark, sf001, "shipment_events", SHIPMENT_EVENTS, os.path.join(scratch, "files"))


def _run_with_restart(spark, files, scratch, schema, start, read):
    """Run over half the feed, stop, add the rest, restart from the checkpoint; return the result."""
    inbox = os.path.join(scratch, "inbox")
    folders = streaming.StreamFolders(os.path.join(scratch, "job"))
    _stage(files, len(files) // 2, inbox)
    start(streaming.feed(spark, inbox, schema, files_per_batch=1), folders)
    _stage(files, len(files), inbox)
    start(streaming.feed(spark, inbox, schema, files_per_batch=1), folders)
    return read(spark, folders), folders


def test_upsert_equals_latest_versions(spark, sf001, shipment_feed, scratch):
    got, folders = _run_with_restart(
        spark, shipment_feed, scratch, SHIPMENTS, streaming.upsert_shipments, streaming.read_upserted_orders
    )
    want = latest_versions(load_table(spark, "shipments", table_path(sf001, "shipments")))
    assert bag_difference(got.collect(), want.collect()) == []
    assert len(sink.committed_paths(spark, folders.table("orders"))) == 4


def test_replaying_a_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "t")
    df = spark.range(5).withColumnRenamed("id", "order_id")
    sink.write_batch(df, table, 0)
    sink.write_batch(df, table, 0)
    sink.write_batch(df.where("order_id > 2"), table, 1)
    from pyspark.sql import types as T

    rows = sink.read_table(spark, table, T.StructType([T.StructField("order_id", T.LongType())]))
    assert rows.count() == 7


def test_kpi_refresh_equals_dashboard(spark, sf001, shipment_feed, scratch):
    got, _ = _run_with_restart(
        spark, shipment_feed, scratch, SHIPMENTS, streaming.refresh_kpis, streaming.read_kpis
    )
    want = order_indicators(current_orders(load_table(spark, "shipments", table_path(sf001, "shipments"))))
    assert got.collect() == want.collect()


def test_alerts_once_per_order(spark, sf001, shipment_feed, scratch):
    got, _ = _run_with_restart(
        spark, shipment_feed, scratch, SHIPMENTS, streaming.alert_late_deliveries, streaming.read_alerts
    )
    rows = got.collect()
    assert len(rows) == len({r.order_id for r in rows})
    raw = load_table(spark, "shipments", table_path(sf001, "shipments"))
    parsed = parse_order_dates(raw).where(
        F.datediff("actual_delivery_date", "expected_delivery_date") > 0
    )
    first = parsed.groupBy("order_id").agg(F.min("ingested_at").alias("at"))
    assert sorted((r.order_id, r.alerted_at) for r in rows) == sorted(
        (r.order_id, r.at) for r in first.collect()
    )


def test_clean_scan_stream_drops_repeats_across_batches(spark, sf001, scan_feed, scratch):
    got, _ = _run_with_restart(
        spark, scan_feed, scratch, SHIPMENT_EVENTS, streaming.clean_scan_stream, streaming.read_clean_scans
    )
    want = clean_scans(load_table(spark, "shipment_events", table_path(sf001, "shipment_events")))
    assert bag_difference(got.collect(), want.collect()) == []


def test_live_last_checkpoint_equals_batch(spark, sf001, scan_feed, scratch):
    got, _ = _run_with_restart(
        spark, scan_feed, scratch, SHIPMENT_EVENTS, streaming.track_last_checkpoint, streaming.read_last_checkpoint
    )
    events = load_table(spark, "shipment_events", table_path(sf001, "shipment_events"))
    want = tracking.last_checkpoint(distinct_scans(events))
    assert bag_difference(got.collect(), want.collect()) == []


def test_hourly_reasons_equal_batch_counts(spark, sf001, scan_feed, scratch):
    got, _ = _run_with_restart(
        spark, scan_feed, scratch, SHIPMENT_EVENTS, streaming.count_hourly_reasons, streaming.read_hourly_reasons
    )
    events = load_table(spark, "shipment_events", table_path(sf001, "shipment_events"))
    scans = tracking.with_reason(distinct_scans(events)).where(
        F.col("reason").isNotNull() & F.col("checkpoint_time").isNotNull()
    )
    want = scans.groupBy(
        F.date_trunc("hour", F.col("checkpoint_time").cast("timestamp")).cast("timestamp_ntz").alias("w"),
        "reason",
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("delay_minutes").cast("bigint")).alias("m"))
    assert bag_difference(got.collect(), want.collect()) == []


def test_stored_table_holds_each_key_once_after_a_run(spark, sf001, shipment_feed, scratch):
    got, folders = _run_with_restart(
        spark, shipment_feed, scratch, SHIPMENTS, streaming.upsert_shipments, streaming.read_upserted_orders
    )
    read = got.inputFiles()
    assert read and all("/base_upto=3/" in file for file in read)
    stored = spark.read.parquet(*read)
    assert stored.count() == stored.select("order_id").distinct().count()


def test_indicator_streams_write_changes_only(spark, shipment_feed, scratch):
    _, folders = _run_with_restart(
        spark, shipment_feed, scratch, SHIPMENTS, streaming.refresh_kpis, streaming.read_kpis
    )
    stored = [d for d in os.listdir(folders.root) if not d.startswith("_")]
    assert stored == ["kpi_changes"]
    assert spark.read.parquet(*[p for _, p in sink.committed_paths(spark, folders.table("kpi_changes"))]).count() == 4
