"""The cleaned entities every report starts from.

* **orders**: the latest version of each order in the shipments feed, dates parsed.
* **routes**: one row per route; repeated surveys are merged, traffic averaged.
* **warehouses** and **agents**: the distinct rows of their feeds.
* **scans**: the distinct checkpoint scans, times parsed.

All are built with aggregations that combine map-side before the shuffle, so a
hot key (a metro route, the bulk consignment's thousands of scans) is reduced
to one row per task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipsight.functions import sql_text as _q
from shipsight.functions.parsing import parse_date_column, parse_timestamp_column
from shipsight.schemas import SCAN_COLUMNS

ORDER_DATES = ["order_date", "expected_delivery_date", "actual_delivery_date"]


def latest_versions(rows: DataFrame, key: str = "order_id", version: str = "ingested_at") -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``version``, columns unchanged.

    One aggregation with a partial step on every map task; versions that tie are
    identical rows. Columns of fixed width are picked one by one, which Spark can
    do in a hash table. Text needs a sort either way, and a ``max`` over a struct
    then carries all columns at once.
    """
    others = [c for c in rows.columns if c not in (key, version)]
    keyed = rows.where(F.col(key).isNotNull()).groupBy(key)
    if not any(isinstance(rows.schema[c].dataType, T.StringType) for c in others):
        picked = [F.max_by(c, version).alias(c) for c in others]
        return keyed.agg(F.max(version).alias(version), *picked).select(*rows.columns)
    latest = keyed.agg(F.max(F.struct(version, *others)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [version, *others]]).select(*rows.columns)


def parse_order_dates(shipments: DataFrame) -> DataFrame:
    """Parse the three date texts to DATE; bad text becomes NULL; typed dates pass through."""
    return shipments.withColumns({c: parse_date_column(shipments, c) for c in ORDER_DATES})


ORDER_REPORT_COLUMNS = ["order_id", "route_id", "warehouse_id", *ORDER_DATES, "ingested_at"]


def current_orders(shipments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The orders every delivery report reads: latest version per order, dates parsed.

    ``columns`` limits the raw columns carried (the key, the three dates and
    ``ingested_at`` are always kept). Reports that need no text column should
    name theirs: dates are parsed first, so the latest version is then picked by
    a hash aggregation without sorting the feed.
    """
    if columns is not None:
        keep = [c for c in shipments.columns if c in {"order_id", *ORDER_DATES, "ingested_at", *columns}]
        shipments = shipments.select(*keep)
    return latest_versions(parse_order_dates(shipments))


def parse_checkpoint_times(events: DataFrame) -> DataFrame:
    """Parse ``checkpoint_time`` text to TIMESTAMP_NTZ; idempotent on its own output."""
    return events.withColumn("checkpoint_time", parse_timestamp_column(events, "checkpoint_time"))


def distinct_scans(events: DataFrame) -> DataFrame:
    """Distinct scans over the scan columns (arrival time ignored), times parsed."""
    return parse_checkpoint_times(events.select(*SCAN_COLUMNS).distinct())


def route_dimension(routes: DataFrame) -> DataFrame:
    """One row per non-NULL route_id.

    Repeated surveys of a route agree in every column but the traffic reading,
    so those columns are taken as they are; ``traffic_delay_min`` becomes the
    mean of the route's distinct non-NULL readings (an exact repeat of a row is
    the same reading sent twice). ``traffic_sum`` and ``traffic_readings`` keep
    the mean's parts so reports can round it exactly.
    """
    readings = routes.where(F.col("route_id").isNotNull()).distinct()
    agg = readings.groupBy("route_id").agg(
        F.max("start_location").alias("start_location"),
        F.max("end_location").alias("end_location"),
        F.max("distance_km").alias("distance_km"),
        F.max("average_travel_time_min").alias("average_travel_time_min"),
        F.sum("traffic_delay_min").alias("traffic_sum"),
        F.count("traffic_delay_min").alias("traffic_readings"),
    )
    return agg.withColumn(
        "traffic_delay_min", F.try_divide(F.col("traffic_sum"), F.col("traffic_readings"))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a dimension feed (warehouses, agents: one row per id)."""
    return df.distinct()


# Reference SQL (DuckDB) for the same entities, used as CTEs by the reports' reference SQL.

ORDERS_CTE = f"""orders AS (
  SELECT order_id, route_id, warehouse_id,
         {_q.parse_date('order_date')} AS order_date,
         {_q.parse_date('expected_delivery_date')} AS expected_delivery_date,
         {_q.parse_date('actual_delivery_date')} AS actual_delivery_date,
         order_value, status, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS _rn
        FROM shipments WHERE order_id IS NOT NULL) WHERE _rn = 1
), od AS (
  SELECT *, CAST(date_diff('day', expected_delivery_date, actual_delivery_date) AS INTEGER) AS delay_days,
         CAST(date_diff('day', order_date, actual_delivery_date) AS INTEGER) AS transit_days
  FROM orders
)"""

ROUTE_DIM_CTE = """route_dim AS (
  SELECT route_id, max(start_location) AS start_location, max(end_location) AS end_location,
         max(distance_km) AS distance_km, max(average_travel_time_min) AS average_travel_time_min,
         sum(traffic_delay_min) AS traffic_sum, count(traffic_delay_min) AS traffic_n
  FROM (SELECT DISTINCT * FROM routes WHERE route_id IS NOT NULL) GROUP BY route_id
)"""

WAREHOUSES_CTE = "wh AS (SELECT DISTINCT * FROM warehouses)"

ASSIGNED_CTE = """assigned AS (
  SELECT order_id, max_by(struct_pack(a := agent_id), assigned_at).a AS agent_id
  FROM order_assignments GROUP BY order_id
)"""

AGENTS_CTE = "ag AS (SELECT DISTINCT * FROM delivery_agents)"

SCANS_CTE = f"""scans AS (
  SELECT order_id, checkpoint, {_q.parse_timestamp('checkpoint_time')} AS checkpoint_time,
         delay_minutes, delay_reason
  FROM (SELECT DISTINCT order_id, checkpoint, checkpoint_time, delay_minutes, delay_reason
        FROM shipment_events)
)"""
