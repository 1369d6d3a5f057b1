"""The scheduled end-to-end job: clean every feed, then write every report.

Cleaning writes five cleaned tables (and quarantine tables) once; every report
then starts from those stored tables, so the raw feeds are parsed and
de-duplicated once per run rather than once per report, and a lost executor
only recomputes from stored files. What several reports need of the scans and
assignments, one row per order, is stored beside the cleaned tables. Each report
is written to its own folder of the run, several at a time since they are
independent; the job returns one row per report with its row count and location.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.operators import (
    agents,
    alerts,
    delays,
    drivers,
    forecast,
    kpis,
    pathways,
    routes,
    tracking,
    warehouses,
)
from shipsight.operators.entities import latest_versions
from shipsight.operators.stats import scans_by_order
from shipsight.plans.cleaning_job import CleanedTables, clean_all, cleaning_report
from shipsight.sources.storage import save_snapshots


def _reports(
    orders: DataFrame,
    route_dim: DataFrame,
    raw_routes: DataFrame,
    sites: DataFrame,
    crew: DataFrame,
    scans: DataFrame,
    order_scans: DataFrame,
    shipments: DataFrame,
    assignments: DataFrame,
    arrivals: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    def dashboard() -> DataFrame:
        return kpis.kpi_dashboard(orders, sites, route_dim, crew)

    return {
        "order_delay": lambda: delays.order_delay(orders),
        "late_orders_by_route": lambda: delays.late_orders_by_route(orders),
        "late_order_total": lambda: delays.late_order_total(orders),
        "orders_by_route": lambda: delays.orders_by_route(orders),
        "top_delayed_routes": lambda: delays.top_delayed_routes(orders),
        "warehouse_delay_ranks": lambda: delays.warehouse_delay_ranks(orders),
        "approx_route_delay_quantiles": lambda: delays.approx_route_delay_quantiles(orders),
        "route_delay_by_weekday": lambda: delays.route_delay_by_weekday(orders),
        "route_delivery_time": lambda: routes.route_delivery_time(orders),
        "route_efficiency": lambda: routes.route_efficiency(raw_routes),
        "high_delay_routes": lambda: routes.high_delay_routes(orders, route_dim),
        "bottleneck_warehouses": lambda: warehouses.bottleneck_warehouses(sites),
        "warehouse_capacity_load": lambda: warehouses.warehouse_capacity_load(orders, sites),
        "agent_speed_extremes": lambda: agents.agent_speed_extremes(crew),
        "agent_route_coverage": lambda: agents.agent_route_coverage(route_dim.select("route_id"), crew),
        "last_checkpoint": lambda: tracking.last_checkpoint(order_scans),
        "delay_reason_counts": lambda: tracking.delay_reason_counts(scans),
        "on_time_overall": lambda: kpis.on_time_overall(orders),
        "late_order_share": lambda: delays.late_order_share(orders),
        "top_delayed_routes_detail": lambda: delays.top_delayed_routes_detail(orders, route_dim),
        "order_delay_rank": lambda: delays.order_delay_rank(orders, sites),
        "orders_by_warehouse": lambda: delays.orders_by_warehouse(orders),
        "monthly_delay_trend": lambda: delays.monthly_delay_trend(orders),
        "route_delivery_time_detail": lambda: routes.route_delivery_time_detail(route_dim, orders),
        "route_traffic_delay": lambda: routes.route_traffic_delay(raw_routes),
        "route_efficiency_detail": lambda: routes.route_efficiency_detail(raw_routes),
        "least_efficient_routes": lambda: routes.least_efficient_routes(route_dim),
        "route_optimization_candidates": lambda: routes.route_optimization_candidates(orders, route_dim),
        "route_efficiency_summary": lambda: routes.route_efficiency_summary(raw_routes),
        "intra_vs_inter_city_delay": lambda: routes.intra_vs_inter_city_delay(orders, route_dim),
        "route_traffic_and_volume": lambda: routes.route_traffic_and_volume(route_dim, orders),
        "slowest_warehouses": lambda: warehouses.slowest_warehouses(sites),
        "warehouse_scorecard": lambda: warehouses.warehouse_scorecard(orders, sites),
        "warehouse_on_time_rank": lambda: warehouses.warehouse_on_time_rank(orders, sites),
        "warehouse_summary": lambda: warehouses.warehouse_summary(orders, sites),
        "agent_rank_by_route": lambda: agents.agent_rank_by_route(crew),
        "underperforming_agents": lambda: agents.underperforming_agents(crew),
        "agent_speed_gap": lambda: agents.agent_speed_gap(crew),
        "agent_route_late_share": lambda: agents.agent_route_late_share(crew, orders),
        "last_checkpoint_known_orders": lambda: tracking.last_checkpoint_known_orders(order_scans, shipments),
        "delay_reason_share": lambda: tracking.delay_reason_share(scans),
        "repeatedly_delayed_orders": lambda: tracking.repeatedly_delayed_orders(order_scans),
        "delayed_checkpoint_share": lambda: tracking.delayed_checkpoint_share(shipments, order_scans),
        "route_checkpoint_delays": lambda: tracking.route_checkpoint_delays(order_scans, orders),
        "region_delay": lambda: kpis.region_delay(orders, route_dim),
        "on_time_by_warehouse": lambda: kpis.on_time_by_warehouse(orders, sites),
        "on_time_by_region": lambda: kpis.on_time_by_region(orders, route_dim),
        "kpi_dashboard": dashboard,
        "kpi_targets": lambda: kpis.kpi_targets(
            dashboard(),
            routes.high_delay_routes(orders, route_dim),
            agents.underperforming_agents(crew),
        ),
        "agent_on_time_observed": lambda: agents.agent_on_time_observed(crew, orders, assignments),
        "late_delivery_drivers": lambda: drivers.late_delivery_drivers(
            orders, assignments, raw_routes, sites, crew, order_scans
        ),
        "overdue_orders": lambda: tracking.overdue_orders(orders, order_scans, arrivals),
        "checkpoint_dwell_times": lambda: tracking.checkpoint_dwell_times(scans),
        "alternative_pathways": lambda: pathways.alternative_pathways(raw_routes),
        "warehouse_order_forecast": lambda: forecast.warehouse_order_forecast(orders, sites),
        "predictive_delay_alerts": lambda: alerts.predictive_delay_alerts(
            orders, route_dim, sites, order_scans
        ),
    }


def delivery_report_job(raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Clean ``raw`` into ``folder``/clean, write every report to ``folder``/reports/<name>.

    Returns ``report_name, rows, path`` per written table, the cleaning summary included.
    """
    cleaned: CleanedTables = clean_all(raw, os.path.join(folder, "clean"))
    scans = cleaned.scans.withColumnRenamed("reason", "delay_reason")
    order_keys = cleaned.orders.select("order_id")
    per_order = save_snapshots(
        {
            "scans": (lambda: scans_by_order(scans), os.path.join(folder, "per_order", "scans")),
            "assignments": (
                lambda: latest_versions(raw["order_assignments"], version="assigned_at"),
                os.path.join(folder, "per_order", "assignments"),
            ),
        }
    )
    reports = _reports(
        cleaned.orders,
        cleaned.route_table,
        raw["routes"],
        cleaned.warehouses,
        cleaned.agents,
        scans,
        per_order["scans"],
        order_keys,
        per_order["assignments"],
        raw["shipments"],
    )
    reports["cleaning_summary"] = lambda: cleaning_report(raw, cleaned)
    paths = {name: os.path.join(folder, "reports", name) for name in reports}
    stored = save_snapshots({name: (build, paths[name]) for name, build in reports.items()})
    written = [(name, paths[name], stored[name]) for name in reports]
    parts = [
        stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report_name"), "rows", F.lit(path).alias("path")
        )
        for name, path, stored in written
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
