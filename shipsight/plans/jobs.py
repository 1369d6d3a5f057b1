"""Runnable jobs: each takes a session and the folder holding the raw feeds.

Every job reads the raw tables with their declared schemas, builds the cleaned
entities it needs (current orders, route table, distinct scans, ...) and
returns the report as a lazily planned DataFrame. Jobs that persist something
write below the session's shared checkpoint folder, in a folder of their own
per run, and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shipsight.operators import (
    agents,
    change_points,
    cleaning,
    delay_summaries,
    delays,
    drivers,
    forecast,
    history,
    kpis,
    paths,
    pathways,
    promises,
    quality,
    routes,
    survival,
    tracking,
    warehouses,
)
from shipsight.operators.entities import (
    current_orders,
    distinct_rows,
    distinct_scans,
    parse_checkpoint_times as parse_times,
    parse_order_dates as parse_dates,
    route_dimension,
)
from shipsight.operators import alerts
from shipsight.plans import cleaning_job, report_job
from shipsight.schemas import SHIPMENT_EVENTS, SHIPMENTS
from shipsight.session import ship_package
from shipsight.streaming import jobs as streaming, stuck
from shipsight.streaming.replay import replay
from shipsight.sources.storage import new_run_dir, save_snapshot as write_snapshot, shared_dir
from shipsight.sources.tables import RawTables, table_row_counts


def _raw(spark: SparkSession, base: str) -> RawTables:
    ship_package(spark)
    return RawTables(spark, base)


def _orders(spark, base, *extra: str):
    """Current orders with ids and dates, plus the ``extra`` raw columns a report reads."""
    return current_orders(_raw(spark, base).shipments, ["route_id", "warehouse_id", *extra])


def _route_dim(spark, base):
    return route_dimension(_raw(spark, base).routes)


def _warehouses(spark, base):
    return distinct_rows(_raw(spark, base).warehouses)


def _agents(spark, base):
    return distinct_rows(_raw(spark, base).delivery_agents)


def _scans(spark, base):
    return distinct_scans(_raw(spark, base).shipment_events)


# Sources and sinks


def load_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return table_row_counts(_raw(spark, base).all())


def load_shipments(spark: SparkSession, base: str) -> DataFrame:
    return _raw(spark, base).shipments


def save_snapshot(spark: SparkSession, base: str) -> DataFrame:
    target = os.path.join(new_run_dir(spark, "save_snapshot"), "shipments")
    return write_snapshot(_raw(spark, base).shipments, target)


# Cleaning and validation


def order_key_uniqueness(spark, base):
    return cleaning.key_uniqueness(_raw(spark, base).shipments)


def approx_order_key_uniqueness(spark, base):
    return cleaning.approx_key_uniqueness(_raw(spark, base).shipments)


def duplicate_order_keys(spark, base):
    return cleaning.duplicate_keys(_raw(spark, base).shipments)


def duplicate_order_report(spark, base):
    return cleaning.duplicate_report(_raw(spark, base).shipments)


def drop_repeated_order_keys(spark, base):
    return cleaning.drop_duplicated_keys(_raw(spark, base).shipments)


def dedupe_orders_keep_first(spark, base):
    return cleaning.dedupe_keep_first(_raw(spark, base).shipments)


def traffic_delay_mean(spark, base):
    return cleaning.traffic_delay_mean(_raw(spark, base).routes)


def missing_traffic_delay(spark, base):
    return cleaning.missing_traffic_delay(_raw(spark, base).routes)


def impute_traffic_delay(spark, base):
    return cleaning.impute_traffic_delay(_raw(spark, base).routes)


def parse_order_dates(spark, base):
    return parse_dates(_raw(spark, base).shipments)


def parse_checkpoint_times(spark, base):
    return parse_times(_raw(spark, base).shipment_events)


def flag_delivery_before_order(spark, base):
    return cleaning.flag_delivery_before_order(_orders(spark, base))


def invalid_deliveries(spark, base):
    return cleaning.invalid_deliveries(_orders(spark, base, "order_value", "status"))


def with_delay_columns(spark, base):
    return delays.with_delay_columns(_orders(spark, base, "order_value", "status"))


def schema_evolution(spark, base):
    """The script's schema changes on the order feed: add a flag, rename status, drop arrival time."""
    return cleaning.evolve_columns(
        _raw(spark, base).shipments,
        add={"delivered_before_order": "int"},
        rename={"status": "order_status"},
        drop=["ingested_at"],
    )


def quarantined_shipments(spark, base):
    target = os.path.join(new_run_dir(spark, "quarantined_shipments"), "quarantine")
    return write_snapshot(cleaning.quarantined_shipments(_raw(spark, base).shipments), target)


def data_quality_summary(spark, base):
    return quality.data_quality_summary(_raw(spark, base).all())


def orphan_reference_report(spark, base):
    return quality.orphan_reference_report(**_raw(spark, base).all())


def clean_shipments(spark, base):
    folder = new_run_dir(spark, "clean_shipments")
    orders, _ = cleaning_job.write_clean_orders(_raw(spark, base).shipments, folder)
    return orders


def clean_shipment_events(spark, base):
    folder = new_run_dir(spark, "clean_shipment_events")
    scans, _ = cleaning_job.write_clean_scans(_raw(spark, base).shipment_events, folder)
    return scans


def clean_routes(spark, base):
    folder = new_run_dir(spark, "clean_routes")
    return cleaning_job.write_clean_routes(_raw(spark, base).routes, folder)


def clean_all_tables(spark, base):
    raw = _raw(spark, base).all()
    cleaned = cleaning_job.clean_all(raw, new_run_dir(spark, "clean_all_tables"))
    return cleaning_job.cleaning_report(raw, cleaned)


# Delivery delay


def order_delay(spark, base):
    return delays.order_delay(_orders(spark, base))


def late_orders_by_route(spark, base):
    return delays.late_orders_by_route(_orders(spark, base))


def late_order_total(spark, base):
    return delays.late_order_total(_orders(spark, base))


def orders_by_route(spark, base):
    return delays.orders_by_route(_orders(spark, base))


def late_order_share(spark, base):
    return delays.late_order_share(_orders(spark, base))


def top_delayed_routes(spark, base):
    return delays.top_delayed_routes(_orders(spark, base))


def top_delayed_routes_detail(spark, base):
    return delays.top_delayed_routes_detail(_orders(spark, base), _route_dim(spark, base))


def order_delay_rank(spark, base):
    return delays.order_delay_rank(_orders(spark, base), _warehouses(spark, base))


def warehouse_delay_ranks(spark, base):
    return delays.warehouse_delay_ranks(_orders(spark, base))


def orders_by_warehouse(spark, base):
    return delays.orders_by_warehouse(_orders(spark, base))


def monthly_delay_trend(spark, base):
    return delays.monthly_delay_trend(_orders(spark, base))


def route_delay_by_weekday(spark, base):
    return delays.route_delay_by_weekday(_orders(spark, base))


def delay_subtotals(spark, base):
    return delays.delay_subtotals(_orders(spark, base), _route_dim(spark, base))


def route_delay_changes(spark, base):
    return change_points.route_delay_changes(_orders(spark, base))


def approx_route_delay_quantiles(spark, base):
    return delays.approx_route_delay_quantiles(_orders(spark, base))


# Routes


def route_delivery_time(spark, base):
    return routes.route_delivery_time(_orders(spark, base))


def route_delivery_time_detail(spark, base):
    return routes.route_delivery_time_detail(_route_dim(spark, base), _orders(spark, base))


def route_traffic_delay(spark, base):
    return routes.route_traffic_delay(_raw(spark, base).routes)


def route_efficiency(spark, base):
    return routes.route_efficiency(_raw(spark, base).routes)


def route_efficiency_detail(spark, base):
    return routes.route_efficiency_detail(_raw(spark, base).routes)


def least_efficient_routes(spark, base):
    return routes.least_efficient_routes(_route_dim(spark, base))


def high_delay_routes(spark, base):
    return routes.high_delay_routes(_orders(spark, base), _route_dim(spark, base))


def route_optimization_candidates(spark, base):
    """Write the recommendation table and return it read back."""
    found = routes.route_optimization_candidates(_orders(spark, base), _route_dim(spark, base))
    return write_snapshot(found, new_run_dir(spark, "route_optimization_candidates"))


def route_efficiency_summary(spark, base):
    return routes.route_efficiency_summary(_raw(spark, base).routes)


def intra_vs_inter_city_delay(spark, base):
    return routes.intra_vs_inter_city_delay(_orders(spark, base), _route_dim(spark, base))


def route_traffic_and_volume(spark, base):
    return routes.route_traffic_and_volume(_route_dim(spark, base), _orders(spark, base))


# Warehouses


def slowest_warehouses(spark, base):
    return warehouses.slowest_warehouses(_warehouses(spark, base))


def warehouse_scorecard(spark, base):
    return warehouses.warehouse_scorecard(_orders(spark, base), _warehouses(spark, base))


def warehouse_capacity_load(spark, base):
    return warehouses.warehouse_capacity_load(_orders(spark, base), _warehouses(spark, base))


def bottleneck_warehouses(spark, base):
    return warehouses.bottleneck_warehouses(_warehouses(spark, base))


def warehouse_on_time_rank(spark, base):
    return warehouses.warehouse_on_time_rank(_orders(spark, base), _warehouses(spark, base))


def warehouse_summary(spark, base):
    return warehouses.warehouse_summary(_orders(spark, base), _warehouses(spark, base))


# Agents


def agent_rank_by_route(spark, base):
    return agents.agent_rank_by_route(_agents(spark, base))


def underperforming_agents(spark, base):
    return agents.underperforming_agents(_agents(spark, base))


def agent_speed_extremes(spark, base):
    return agents.agent_speed_extremes(_agents(spark, base))


def agent_speed_gap(spark, base):
    return agents.agent_speed_gap(_agents(spark, base))


def agent_route_coverage(spark, base):
    return agents.agent_route_coverage(_route_dim(spark, base), _agents(spark, base))


def agent_route_late_share(spark, base):
    return agents.agent_route_late_share(_agents(spark, base), _orders(spark, base))


# Tracking


def last_checkpoint(spark, base):
    return tracking.last_checkpoint(_scans(spark, base))


def last_checkpoint_known_orders(spark, base):
    return tracking.last_checkpoint_known_orders(_scans(spark, base), _raw(spark, base).shipments)


def delay_reason_counts(spark, base):
    return tracking.delay_reason_counts(_scans(spark, base))


def delay_reason_share(spark, base):
    return tracking.delay_reason_share(_scans(spark, base))


def repeatedly_delayed_orders(spark, base):
    return tracking.repeatedly_delayed_orders(_scans(spark, base))


def delayed_checkpoint_share(spark, base):
    return tracking.delayed_checkpoint_share(_raw(spark, base).shipments, _scans(spark, base))


def route_checkpoint_delays(spark, base):
    return tracking.route_checkpoint_delays(_scans(spark, base), _orders(spark, base))


# Causes and planning


def agent_on_time_observed(spark, base):
    assignments = _raw(spark, base).order_assignments
    return agents.agent_on_time_observed(_agents(spark, base), _orders(spark, base, "status"), assignments)


def late_delivery_drivers(spark, base):
    raw = _raw(spark, base)
    return drivers.late_delivery_drivers(
        _orders(spark, base), raw.order_assignments, raw.routes, _warehouses(spark, base), _agents(spark, base),
        raw.shipment_events,
    )


def overdue_orders(spark, base):
    orders = _orders(spark, base, "order_value", "status")
    return tracking.overdue_orders(orders, _scans(spark, base), _raw(spark, base).shipments)


def checkpoint_dwell_times(spark, base):
    return tracking.checkpoint_dwell_times(_raw(spark, base).shipment_events)


def parcels_on_hand(spark, base):
    return tracking.parcels_on_hand(_raw(spark, base).shipment_events, _orders(spark, base))


def agent_scan_delays(spark, base):
    return tracking.agent_scan_delays(_scans(spark, base), _raw(spark, base).order_assignments)


def rolling_scan_delay_quantiles(spark, base):
    """Write the daily summaries and read the quantiles of every 28 days from them."""
    summaries = delay_summaries.daily_delay_summaries(_scans(spark, base))
    return delay_summaries.rolling_scan_delay_quantiles(write_snapshot(summaries, new_run_dir(spark, "delay_summaries")))


def order_history(spark, base):
    """Write the history table and return it read back."""
    raw, folder = _raw(spark, base), new_run_dir(spark, "order_history")
    history.write_order_history(history.order_history(raw.shipments, raw.order_assignments, raw.shipment_events), folder)
    return history.read_order_history(spark, folder)


def open_order_delivery_odds(spark, base):
    return survival.open_order_delivery_odds(_orders(spark, base, "status"))


def delivery_promise_days(spark, base):
    return promises.delivery_promise_days(_orders(spark, base, "status"))


def on_time_target_plan(spark, base):
    return promises.on_time_target_plan(_orders(spark, base, "status"))


def on_time_revisions(spark, base):
    return promises.on_time_revisions(_raw(spark, base).shipments)


def checkpoint_path_departures(spark, base):
    shared_dir(spark)
    return paths.checkpoint_path_departures(_raw(spark, base).shipment_events)


def alternative_pathways(spark, base):
    shared_dir(spark)
    return pathways.alternative_pathways(_raw(spark, base).routes)


def warehouse_order_forecast(spark, base):
    shared_dir(spark)
    return forecast.warehouse_order_forecast(_orders(spark, base), _warehouses(spark, base))


# KPIs


def region_delay(spark, base):
    return kpis.region_delay(_orders(spark, base), _route_dim(spark, base))


def on_time_overall(spark, base):
    return kpis.on_time_overall(_orders(spark, base, "status"))


def on_time_by_warehouse(spark, base):
    return kpis.on_time_by_warehouse(_orders(spark, base, "status"), _warehouses(spark, base))


def on_time_by_region(spark, base):
    return kpis.on_time_by_region(_orders(spark, base, "status"), _route_dim(spark, base))


def kpi_dashboard(spark, base):
    return kpis.kpi_dashboard(
        _orders(spark, base, "order_value", "status"), _warehouses(spark, base), _route_dim(spark, base), _agents(spark, base)
    )


def kpi_targets(spark, base):
    orders, dim = _orders(spark, base, "order_value", "status"), _route_dim(spark, base)
    dashboard = kpis.kpi_dashboard(orders, _warehouses(spark, base), dim, _agents(spark, base))
    return kpis.kpi_targets(
        dashboard,
        routes.high_delay_routes(orders, dim),
        agents.underperforming_agents(_agents(spark, base)),
    )


# Streaming jobs: the feed is read as a stream, processed to the end of what is
# available, and the resulting table read back. Jobs that depend on what was known
# when replay the stored feed in arrival order; the others take its files as they are.


def _stream_folders(spark: SparkSession, job: str) -> streaming.StreamFolders:
    ship_package(spark)
    return streaming.StreamFolders(new_run_dir(spark, job))


def _shipment_feed(spark, base):
    return streaming.table_feed(spark, base, "shipments", SHIPMENTS)


def _scan_feed(spark, base):
    return streaming.table_feed(spark, base, "shipment_events", SHIPMENT_EVENTS)


def shipment_upsert(spark, base):
    folders = _stream_folders(spark, "shipment_upsert")
    streaming.upsert_shipments(_shipment_feed(spark, base), folders)
    return streaming.read_upserted_orders(spark, folders)


def incremental_kpi_refresh(spark, base):
    folders = _stream_folders(spark, "incremental_kpi_refresh")
    streaming.refresh_kpis(_shipment_feed(spark, base), folders)
    return streaming.read_kpis(spark, folders)


def late_delivery_alerts_stream(spark, base):
    folders = _stream_folders(spark, "late_delivery_alerts_stream")
    feeds = {"shipments": _raw(spark, base).shipments}
    replay(feeds, folders.table("arrivals"), lambda new: streaming.alert_late_deliveries(new["shipments"], folders))
    return streaming.read_alerts(spark, folders)


def stream_clean_shipment_events(spark, base):
    folders = _stream_folders(spark, "stream_clean_shipment_events")
    streaming.clean_scan_stream(_scan_feed(spark, base), folders)
    return streaming.read_clean_scans(spark, folders)


def live_last_checkpoint(spark, base):
    folders = _stream_folders(spark, "live_last_checkpoint")
    streaming.track_last_checkpoint(_scan_feed(spark, base), folders)
    return streaming.read_last_checkpoint(spark, folders)


def hourly_delay_reasons_stream(spark, base):
    folders = _stream_folders(spark, "hourly_delay_reasons_stream")
    feeds = {"scans": _raw(spark, base).shipment_events}
    replay(feeds, folders.table("arrivals"), lambda new: streaming.count_hourly_reasons(new["scans"], folders))
    return streaming.read_hourly_reasons(spark, folders)


def stuck_parcel_alerts_stream(spark, base):
    folders = _stream_folders(spark, "stuck_parcel_alerts_stream")
    raw = _raw(spark, base)
    feeds = {
        "shipments": raw.shipments.select("order_id", "status", "ingested_at"),
        "scans": raw.shipment_events.select("order_id", "checkpoint", "ingested_at"),
    }
    replay(feeds, folders.table("arrivals"), lambda new: stuck.alert_stuck_parcels(new["shipments"], new["scans"], folders))
    return stuck.read_stuck_alerts(spark, folders)


# End-to-end jobs


def predictive_delay_alerts(spark, base):
    """Score open orders for a late-delivery alert."""
    orders, dim = _orders(spark, base, "order_value", "status"), _route_dim(spark, base)
    return alerts.predictive_delay_alerts(orders, dim, _warehouses(spark, base), _scans(spark, base))


def delivery_report_job(spark, base):
    raw = _raw(spark, base)
    feeds = {**raw.all(), "order_assignments": raw.order_assignments}
    return report_job.delivery_report_job(feeds, new_run_dir(spark, "delivery_report_job"))
