"""The cleaning job: five raw feeds in, five cleaned tables and quarantine tables out.

Each cleaned table is written once to its own folder and read back, so every
report downstream starts from stored files (lineage cut, nothing recomputed if
an executor is lost). Re-running on the same input writes the same rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsight.operators import cleaning
from shipsight.operators.entities import latest_versions, route_dimension
from shipsight.sources.storage import save_snapshot, save_snapshots


@dataclass(frozen=True)
class CleanedTables:
    """Cleaned tables read back from ``folder`` (one sub-folder each).

    ``routes`` keeps each distinct survey reading; ``route_table`` has one row per route, for reports.
    """

    folder: str
    orders: DataFrame
    scans: DataFrame
    routes: DataFrame
    route_table: DataFrame
    warehouses: DataFrame
    agents: DataFrame
    shipment_quarantine: DataFrame
    scan_quarantine: DataFrame


def _order_tables(shipments: DataFrame, latest: DataFrame, folder: str) -> dict:
    return {
        "orders": (lambda: cleaning.typed_orders(latest), os.path.join(folder, "orders")),
        "orders_quarantine": (
            lambda: cleaning.shipment_quarantine(shipments, latest),
            os.path.join(folder, "orders_quarantine"),
        ),
    }


def _scan_tables(scans: DataFrame, folder: str) -> dict:
    return {
        "tracking": (lambda: cleaning.typed_stored_scans(scans), os.path.join(folder, "tracking")),
        "tracking_quarantine": (lambda: cleaning.scan_quarantine(scans), os.path.join(folder, "tracking_quarantine")),
    }


def write_clean_orders(shipments: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned orders and their quarantine; return both read back.

    The latest versions are stored first, so the feed is de-duplicated once.
    """
    latest = save_snapshot(latest_versions(shipments), os.path.join(folder, "latest_versions"))
    out = save_snapshots(_order_tables(shipments, latest, folder))
    return out["orders"], out["orders_quarantine"]


def write_clean_scans(events: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned tracking table and its quarantine, both from distinct scans stored once; return both read back."""
    scans = save_snapshot(cleaning.raw_scans(events), os.path.join(folder, "distinct_scans"))
    out = save_snapshots(_scan_tables(scans, folder))
    return out["tracking"], out["tracking_quarantine"]


def write_clean_routes(routes: DataFrame, folder: str) -> DataFrame:
    """Write the cleaned routes table; return it read back.

    The mean traffic delay and the rows without a reading, both before filling,
    are written beside it.
    """
    out = save_snapshots(
        {
            "routes": (lambda: cleaning.clean_routes(routes), os.path.join(folder, "routes")),
            "mean": (lambda: cleaning.traffic_delay_mean(routes), os.path.join(folder, "traffic_delay_mean")),
            "missing": (lambda: cleaning.missing_traffic_delay(routes), os.path.join(folder, "missing_traffic_delay")),
        }
    )
    return out["routes"]


def clean_all(raw: dict[str, DataFrame], folder: str) -> CleanedTables:
    """Clean all five feeds into sub-folders of ``folder``, the independent writes concurrently.

    The two large feeds are de-duplicated once; their cleaned and quarantine
    tables both start from the stored rows.
    """
    shipments, events = raw["shipments"], raw["shipment_events"]
    out = save_snapshots(
        {
            "latest_versions": (lambda: latest_versions(shipments), os.path.join(folder, "latest_versions")),
            "distinct_scans": (lambda: cleaning.raw_scans(events), os.path.join(folder, "distinct_scans")),
            "routes": (lambda: cleaning.clean_routes(raw["routes"]), os.path.join(folder, "routes")),
            "route_table": (lambda: route_dimension(raw["routes"]), os.path.join(folder, "route_table")),
            "warehouses": (lambda: raw["warehouses"].distinct(), os.path.join(folder, "warehouses")),
            "agents": (lambda: raw["delivery_agents"].distinct(), os.path.join(folder, "agents")),
        }
    )
    out |= save_snapshots(
        _order_tables(shipments, out["latest_versions"], folder) | _scan_tables(out["distinct_scans"], folder)
    )
    return CleanedTables(
        folder,
        out["orders"],
        out["tracking"],
        out["routes"],
        out["route_table"],
        out["warehouses"],
        out["agents"],
        out["orders_quarantine"],
        out["tracking_quarantine"],
    )


def cleaning_report(raw: dict[str, DataFrame], cleaned: CleanedTables) -> DataFrame:
    """Rows in, rows out and quarantined rows per raw table."""
    spark: SparkSession = cleaned.orders.sparkSession

    def count(df: DataFrame, alias: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(alias))

    def row(name: str, raw_df: DataFrame, out: DataFrame, quarantined: DataFrame | None) -> DataFrame:
        q = count(quarantined, "quarantined") if quarantined is not None else spark.range(1).select(
            F.lit(0).cast("bigint").alias("quarantined")
        )
        return (
            count(raw_df, "rows_in")
            .crossJoin(count(out, "rows_out"))
            .crossJoin(q)
            .select(F.lit(name).alias("table_name"), "rows_in", "rows_out", "quarantined")
        )

    parts = [
        row("shipments", raw["shipments"], cleaned.orders, cleaned.shipment_quarantine),
        row("shipment_events", raw["shipment_events"], cleaned.scans, cleaned.scan_quarantine),
        row("routes", raw["routes"], cleaned.routes, None),
        row("warehouses", raw["warehouses"], cleaned.warehouses, None),
        row("delivery_agents", raw["delivery_agents"], cleaned.agents, None),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
