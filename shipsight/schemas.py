"""Declared schemas of the raw logistics feeds.

Every feed is read with these schemas and never with inference, so a file whose
columns drift from the declaration fails loudly instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHIPMENTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("expected_delivery_date", T.StringType()),
        T.StructField("actual_delivery_date", T.StringType()),
        T.StructField("order_value", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

SHIPMENT_EVENTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("checkpoint", T.StringType()),
        T.StructField("checkpoint_time", T.StringType()),
        T.StructField("delay_minutes", T.IntegerType()),
        T.StructField("delay_reason", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("start_location", T.StringType()),
        T.StructField("end_location", T.StringType()),
        T.StructField("distance_km", T.DecimalType(12, 2)),
        T.StructField("average_travel_time_min", T.DecimalType(12, 2)),
        T.StructField("traffic_delay_min", T.DecimalType(12, 2)),
    ]
)

WAREHOUSES = T.StructType(
    [
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("average_processing_time_min", T.DecimalType(12, 2)),
        T.StructField("capacity", T.LongType()),
    ]
)

DELIVERY_AGENTS = T.StructType(
    [
        T.StructField("agent_id", T.LongType()),
        T.StructField("agent_name", T.StringType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("avg_speed_kmph", T.DecimalType(12, 2)),
        T.StructField("on_time_delivery_percentage", T.DecimalType(5, 2)),
    ]
)

ORDER_ASSIGNMENTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("assigned_at", T.TimestampNTZType()),
    ]
)

# The five feeds that the cleaning job turns into cleaned tables.
RAW_TABLES: dict[str, T.StructType] = {
    "shipments": SHIPMENTS,
    "shipment_events": SHIPMENT_EVENTS,
    "routes": ROUTES,
    "warehouses": WAREHOUSES,
    "delivery_agents": DELIVERY_AGENTS,
}

# Every table that can be read by name.
TABLE_SCHEMAS = {**RAW_TABLES, "order_assignments": ORDER_ASSIGNMENTS}

# Columns of a scan once repeats are collapsed: the arrival time is not part of it.
SCAN_COLUMNS = ["order_id", "checkpoint", "checkpoint_time", "delay_minutes", "delay_reason"]

# Raw shipment columns that describe one version of an order (the key excluded).
SHIPMENT_VERSION_COLUMNS = [f.name for f in SHIPMENTS.fields if f.name != "order_id"]
