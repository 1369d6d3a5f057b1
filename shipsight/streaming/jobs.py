"""Structured Streaming jobs over the order feed and the checkpoint-scan feed.

Every job reads its feed with ``readStream`` (declared schema, files picked up
in arrival order), keeps whatever it must remember in Spark's state store, and
writes through ``foreachBatch`` to an exactly-once table (``sink``). Progress
and state live in a checkpoint folder, so stopping and restarting a job with
the same folders resumes after the last committed batch with nothing lost or
doubled. ``run`` drives a job over everything available and stops.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import delay_days
from shipsight.functions.parsing import timestamp_from_text, unparseable
from shipsight.functions.rounding import percentage, rounded_ratio
from shipsight.functions.text import normalize_label, reason_or_null
from shipsight.operators.cleaning import CLEAN_SHIPMENT_EVENTS_SQL, typed_scans
from shipsight.operators.entities import SCANS_CTE, parse_order_dates
from shipsight.operators.kpis import KPI_DASHBOARD_SQL
from shipsight.operators.tracking import LAST_CHECKPOINT_SQL
from shipsight.schemas import SCAN_COLUMNS, SHIPMENT_EVENTS, SHIPMENTS
from shipsight.sources.storage import is_folder
from shipsight.sources.tables import table_path
from shipsight.streaming import sink

#: New files that one micro-batch takes in, so that a first run over a long history comes in steps.
FILES_PER_BATCH = 64


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its output tables and its checkpoint."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def feed(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` matching ``file_glob``, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_feed(
    spark: SparkSession, base: str, name: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """A streaming read of one table under ``base``: every part file of a folder, or the table's single file."""
    path = table_path(base, name)
    if is_folder(spark, path):
        return feed(spark, path, schema, files_per_batch=files_per_batch)
    return feed(spark, base, schema, os.path.basename(path), files_per_batch)


def run(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folders: StreamFolders,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available through ``handler`` (a ``foreachBatch`` function), then stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert(updates: DataFrame, table: sink.KeyedTable, folders: StreamFolders) -> None:
    """Merge a stream of updated rows into a keyed table, and compact the table once all are in."""
    run(updates, table.write_batch, folders, output_mode="update")
    table.compact(updates.sparkSession)


# Keyed upsert of order versions: the latest ingested_at wins.

_VERSION_COLUMNS = [f.name for f in SHIPMENTS.fields if f.name not in ("order_id", "ingested_at")]


def latest_version_updates(shipments: DataFrame) -> DataFrame:
    """Streaming aggregation: per order id, its latest version so far (state in the state store)."""
    return (
        shipments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("ingested_at", *_VERSION_COLUMNS)).alias("_v"))
        .select("order_id", *[F.col(f"_v.{c}").alias(c) for c in ["ingested_at", *_VERSION_COLUMNS]])
        .select(*SHIPMENTS.fieldNames())
    )


def _orders_table(folders: StreamFolders) -> sink.KeyedTable:
    return sink.KeyedTable(folders.table("orders"), SHIPMENTS, ("order_id",), ("ingested_at",))


def upsert_shipments(shipments: DataFrame, folders: StreamFolders) -> None:
    """Merge order versions into the keyed ``orders`` table, batch by batch."""
    upsert(latest_version_updates(shipments), _orders_table(folders), folders)


def read_upserted_orders(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The keyed orders table: per order id, its latest version."""
    return _orders_table(folders).read(spark)


# Dashboard order indicators kept current: each order contributes its latest version.

_CONTRIBUTION = T.StructType(
    [
        T.StructField("orders", T.LongType()),
        T.StructField("on_time", T.LongType()),
        T.StructField("delay_sum", T.LongType()),
        T.StructField("delay_n", T.LongType()),
        T.StructField("value_sum", T.DecimalType(28, 2)),
        T.StructField("value_n", T.LongType()),
    ]
)


def _contribution_columns(orders: DataFrame) -> DataFrame:
    """Per order version: its part of the delivered-order indicators (all zero if not delivered)."""
    delivered = F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", "")) == "delivered"
    delay = delay_days()
    on_time = F.col("actual_delivery_date") <= F.col("expected_delivery_date")
    zero = F.lit(0).cast("bigint")
    return orders.select(
        "order_id",
        "ingested_at",
        F.when(delivered, 1).otherwise(0).cast("bigint").alias("orders"),
        F.when(delivered & F.coalesce(on_time, F.lit(False)), 1).otherwise(0).cast("bigint").alias("on_time"),
        F.when(delivered & delay.isNotNull(), delay).otherwise(zero).cast("bigint").alias("delay_sum"),
        F.when(delivered & delay.isNotNull(), 1).otherwise(0).cast("bigint").alias("delay_n"),
        F.when(delivered, F.col("order_value")).cast("decimal(28,2)").alias("value_sum"),
        F.when(delivered & F.col("order_value").isNotNull(), 1).otherwise(0).cast("bigint").alias("value_n"),
    )


def indicator_changes(shipments: DataFrame) -> DataFrame:
    """Streaming aggregation: per order a batch touches, the change in its contribution.

    The state store keeps the few versions of each order, each with the time of
    the batch that brought it. The latest of all versions less the latest from
    earlier batches is the change, so no stored table is read. A replayed batch
    has its first run's time. A job must not restart on a clock that runs behind
    its last batch.
    """
    names = _CONTRIBUTION.fieldNames()
    versions = _contribution_columns(parse_order_dates(shipments.where(F.col("order_id").isNotNull())))
    seen = versions.withColumn("batch_time", F.current_timestamp())
    known = seen.groupBy("order_id").agg(F.collect_set(F.struct("ingested_at", *names, "batch_time")).alias("all"))
    now = F.array_max(F.transform("all", lambda v: v["batch_time"]))
    dated = known.withColumn("now", now)
    latest = dated.select(
        F.array_max("all").alias("new"),
        F.array_max(F.filter("all", lambda v: v["batch_time"] < F.col("now"))).alias("old"),
    )

    def change(field: T.StructField):
        value = F.coalesce(F.col(f"new.{field.name}"), F.lit(0)) - F.coalesce(F.col(f"old.{field.name}"), F.lit(0))
        return value.cast(field.dataType).alias(field.name)

    return latest.select(*[change(f) for f in _CONTRIBUTION.fields])


def refresh_kpis(shipments: DataFrame, folders: StreamFolders) -> None:
    """Keep the delivered-order indicators current: each batch appends one row of changes."""
    table = folders.table("kpi_changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        total = batch.agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in _CONTRIBUTION.fields])
        sink.write_batch(total, table, batch_id)

    run(indicator_changes(shipments), handle, folders, output_mode="update")


def read_kpis(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The dashboard's four order indicators from all committed changes."""
    changes = sink.read_table(spark, folders.table("kpi_changes"), _CONTRIBUTION)
    totals = changes.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _CONTRIBUTION.fieldNames()])
    return totals.select(
        F.col("orders").cast("bigint").alias("total_orders"),
        percentage(F.col("on_time"), F.col("orders")).alias("on_time_pct"),
        rounded_ratio(F.col("delay_sum"), F.col("delay_n"), 2).alias("avg_delay_days"),
        F.when(F.col("value_n") > 0, F.col("value_sum")).cast("decimal(28,2)").alias("total_order_value"),
    )


# Late-delivery alerts: one per order, from its first late version.

ALERT = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("delay_days", T.IntegerType()),
        T.StructField("alerted_at", T.TimestampNTZType()),
    ]
)


def new_late_orders(shipments: DataFrame) -> DataFrame:
    """Streaming aggregation: the orders that a batch shows late for the first time.

    The state store keeps each late order's first late version with the time of
    the batch that brought it. An order that an earlier batch found late has an
    older time than the batch that touches it again, and is left out.
    """
    late = parse_order_dates(shipments.where(F.col("order_id").isNotNull())).select(
        "order_id",
        "route_id",
        "warehouse_id",
        delay_days().alias("delay_days"),
        F.col("ingested_at").alias("alerted_at"),
        F.current_timestamp().alias("batch_time"),
    ).where(F.col("delay_days") > 0)
    first = late.groupBy("order_id").agg(
        F.min(F.struct("batch_time", "alerted_at", "route_id", "warehouse_id", "delay_days")).alias("_f"),
        F.max("batch_time").alias("_now"),
    )
    fresh = first.where(F.col("_f.batch_time") == F.col("_now"))
    return fresh.select("order_id", *[F.col(f"_f.{c}").alias(c) for c in ALERT.fieldNames()[1:]])


def alert_late_deliveries(shipments: DataFrame, folders: StreamFolders) -> None:
    """Append an alert the first time an order shows up late; it never alerts again.

    The feed arrives in ``ingested_at`` order, so that version is its earliest late one.
    """
    table = folders.table("alerts")
    run(new_late_orders(shipments), lambda b, i: sink.write_batch(b, table, i), folders, output_mode="update")


def read_alerts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return sink.read_table(spark, folders.table("alerts"), ALERT).drop("batch_id")


# Cleaned tracking table from the scan feed, repeats dropped across batches.

CLEAN_SCAN = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("checkpoint", T.StringType()),
        T.StructField("checkpoint_time", T.TimestampNTZType()),
        T.StructField("delay_minutes", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
_RAW_SCAN = T.StructType([f for f in SHIPMENT_EVENTS.fields if f.name in SCAN_COLUMNS])


def new_scans(events: DataFrame) -> DataFrame:
    """Streaming de-duplication: each distinct scan once, however late a repeat arrives.

    The seen scans are kept in the state store (with the RocksDB provider it
    lives on executor disks and in the checkpoint, not in memory).
    """
    return events.select(*SCAN_COLUMNS).dropDuplicates(SCAN_COLUMNS)


def clean_scan_stream(events: DataFrame, folders: StreamFolders) -> None:
    """Append typed, de-duplicated scans to ``tracking`` and unparseable times to ``quarantine``."""
    tracking, quarantine = folders.table("tracking"), folders.table("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink.write_batch(typed_scans(batch), tracking, batch_id)
            time = F.col("checkpoint_time")
            bad = batch.where(unparseable(time, timestamp_from_text(time)))
            sink.write_batch(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    run(new_scans(events), handle, folders)


def read_clean_scans(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return sink.read_table(spark, folders.table("tracking"), CLEAN_SCAN).drop("batch_id")


# Each order's latest checkpoint, kept current as scans arrive out of order.

LAST_SCAN = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("checkpoint", T.StringType()),
        T.StructField("checkpoint_time", T.TimestampNTZType()),
    ]
)


def latest_scan_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregation: per order, the latest scan so far (by time, then checkpoint)."""
    typed = events.select(
        "order_id", "checkpoint", timestamp_from_text(F.col("checkpoint_time")).alias("checkpoint_time")
    )
    return (
        typed.groupBy("order_id")
        .agg(F.max(F.struct("checkpoint_time", "checkpoint")).alias("_last"))
        .select(
            "order_id",
            F.col("_last.checkpoint").alias("checkpoint"),
            F.col("_last.checkpoint_time").alias("checkpoint_time"),
        )
    )


def _last_checkpoint_table(folders: StreamFolders) -> sink.KeyedTable:
    return sink.KeyedTable(
        folders.table("last_checkpoint"), LAST_SCAN, ("order_id",), ("checkpoint_time", "checkpoint")
    )


def track_last_checkpoint(events: DataFrame, folders: StreamFolders) -> None:
    """Keep the latest scan of every order; late scans never move one back."""
    upsert(latest_scan_updates(events), _last_checkpoint_table(folders), folders)


def read_last_checkpoint(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return _last_checkpoint_table(folders).read(spark)


# Hourly counts of delayed scans per reason, by event time, with 30 days of lateness.

HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("delay_reason", T.StringType()),
        T.StructField("delayed_scans", T.LongType()),
        T.StructField("minutes", T.LongType()),
    ]
)


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_instant(ntz):
    """A zone-free time as the instant with the same UTC wall clock (watermarks need instants)."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch(), ntz))


def _as_wall_clock(instant):
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _epoch())


def hourly_reason_updates(events: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Streaming windowed counts; a window's state is dropped once the watermark passes it.

    Repeated scans are dropped first; the event time is part of the
    de-duplication key, so that state is evicted by the same watermark. Scan
    times carry no zone, so windows are computed on the instant with the same
    UTC wall clock and mapped back, which keeps them on whole hours whatever
    the session time zone.
    """
    typed = events.select(
        *[c for c in SCAN_COLUMNS if c != "checkpoint_time"],
        F.col("checkpoint_time").alias("time_text"),
        _as_instant(timestamp_from_text(F.col("checkpoint_time"))).alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    distinct = typed.withWatermark("event_time", lateness).dropDuplicates(
        ["order_id", "checkpoint", "time_text", "delay_minutes", "delay_reason", "event_time"]
    )
    with_reason = distinct.withColumn(
        "reason", reason_or_null(normalize_label(F.col("delay_reason")))
    ).where(F.col("reason").isNotNull())
    counted = with_reason.groupBy(F.window("event_time", "1 hour"), F.col("reason")).agg(
        F.count(F.lit(1)).alias("delayed_scans"),
        F.sum(F.col("delay_minutes").cast("bigint")).alias("minutes"),
    )
    return counted.select(
        _as_wall_clock(F.col("window.start")).alias("window_start"),
        F.col("reason").alias("delay_reason"),
        "delayed_scans",
        "minutes",
    )


def _hourly_table(folders: StreamFolders) -> sink.KeyedTable:
    return sink.KeyedTable(folders.table("hourly_reasons"), HOURLY, ("window_start", "delay_reason"), ("batch_id",))


def count_hourly_reasons(events: DataFrame, folders: StreamFolders) -> None:
    """Keep the count of every hour and reason; the last batch that changed one has its final row."""
    upsert(hourly_reason_updates(events), _hourly_table(folders), folders)


def read_hourly_reasons(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return _hourly_table(folders).read(spark)



# Reference SQL (DuckDB over the raw tables) for each stream's final table.

SHIPMENT_UPSERT_SQL = f"""SELECT {", ".join(SHIPMENTS.fieldNames())} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS _rn
  FROM shipments WHERE order_id IS NOT NULL) WHERE _rn = 1"""

INCREMENTAL_KPI_REFRESH_SQL = KPI_DASHBOARD_SQL.replace(
    "SELECT * FROM dashboard",
    "SELECT total_orders, on_time_pct, avg_delay_days, total_order_value FROM dashboard",
)

LATE_DELIVERY_ALERTS_STREAM_SQL = f"""SELECT order_id, route_id, warehouse_id, delay_days, alerted_at FROM (
  SELECT order_id, route_id, warehouse_id,
         CAST(date_diff('day', {_q.parse_date('expected_delivery_date')}, {_q.parse_date('actual_delivery_date')}) AS INTEGER) AS delay_days,
         ingested_at AS alerted_at
  FROM shipments WHERE order_id IS NOT NULL)
WHERE delay_days > 0
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY alerted_at) = 1"""

STREAM_CLEAN_SHIPMENT_EVENTS_SQL = CLEAN_SHIPMENT_EVENTS_SQL

LIVE_LAST_CHECKPOINT_SQL = LAST_CHECKPOINT_SQL

HOURLY_DELAY_REASONS_STREAM_SQL = _q.with_ctes(
    SCANS_CTE,
    body=f"""SELECT date_trunc('hour', checkpoint_time) AS window_start, {_q.reason('delay_reason')} AS delay_reason,
       count(*) AS delayed_scans, CAST(sum(delay_minutes) AS BIGINT) AS minutes
FROM scans WHERE checkpoint_time IS NOT NULL AND {_q.reason('delay_reason')} IS NOT NULL
GROUP BY 1, 2""",
)
