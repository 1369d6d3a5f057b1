"""Alerts for parcels that no scanner has seen for a while.

Every scan sets a deadline for its order. A later scan in time replaces it; if it passes
while the order is open, the order is reported once. Each batch is worked out with
joins and windows. What later batches need is stored as tables beside the alerts:
the deadlines that have not passed yet, and the latest version of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import is_closed
from shipsight.operators.asof import latest_before
from shipsight.streaming import sink
from shipsight.streaming.jobs import StreamFolders, run

ALERT = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("last_checkpoint", T.StringType()),
        T.StructField("last_arrival", T.TimestampNTZType()),
        T.StructField("alerted_at", T.TimestampNTZType()),
    ]
)
#: Scans that no other followed in time so far, and whether their deadline had passed by the end of the batch.
_WAIT = T.StructType([*ALERT.fields, T.StructField("passed", T.BooleanType())])
_VERSION = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("closed", T.BooleanType()),
    ]
)


def _versions(folders: StreamFolders) -> sink.KeyedTable:
    return sink.KeyedTable(folders.table("versions"), _VERSION, keys=("order_id",), newest=("ingested_at",))


def unfollowed_scans(scans: DataFrame, now, hours: int) -> DataFrame:
    """The scans (order_id, ingested_at, checkpoint) after which no other of their order arrived for ``hours``, up to ``now``.

    Scans of an order within the same hour follow each other in time. Only the first and the
    last of them are compared with other hours, since one order can hold a tenth of all scans.

    Most hours of an order have a single scan, so summing them up before they are shuffled
    saves nothing, but makes Spark sort each stored file as a whole. They are therefore dealt out first.
    """
    hour = ["order_id", "day", "hour"]
    dealt = scans.withColumns({"day": F.to_date("ingested_at"), "hour": F.hour("ingested_at")}).repartition(*hour)
    in_hour = dealt.groupBy(*hour).agg(
        F.min("ingested_at").alias("first"), F.max(F.struct("ingested_at", "checkpoint")).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("order_id").orderBy("first"))
    waits = in_hour.select(
        "order_id",
        F.col("last.checkpoint").alias("last_checkpoint"),
        F.col("last.ingested_at").alias("last_arrival"),
        F.timestamp_add("HOUR", F.lit(hours), F.col("last.ingested_at")).alias("alerted_at"),
        following.alias("following"),
    )
    unfollowed = waits.where("following is null or following > alerted_at").drop("following")
    return unfollowed.withColumn("passed", F.coalesce(F.col("alerted_at") < F.lit(now), F.lit(False)))


def _first_stuck(waits: DataFrame, versions: DataFrame) -> DataFrame:
    """Per order its earliest passed deadline at which it was open."""
    due = waits.where("passed").withColumn("ingested_at", F.col("alerted_at"))
    still_open = latest_before(due, versions, "order_id", "ingested_at", "closed").where("closed is null or not closed")
    first = still_open.groupBy("order_id").agg(F.min(F.struct("alerted_at", "last_arrival", "last_checkpoint")).alias("first"))
    return first.select("order_id", "first.last_checkpoint", "first.last_arrival", "first.alerted_at")


def alert_stuck_parcels(shipments: DataFrame, events: DataFrame, folders: StreamFolders, hours: int = 72) -> None:
    """Append an alert for each open order when no scan of it arrived for ``hours`` after its last one; it never alerts again.

    Rows must come in ``ingested_at`` order from batch to batch, in any order within
    one. An alert goes out once a row of either feed arrived after the deadline.
    """
    alerts, waits, versions = folders.table("alerts"), folders.table("waits"), _versions(folders)
    scans = events.select("order_id", "ingested_at", "checkpoint", F.lit(None).cast("boolean").alias("closed"))
    changes = shipments.select("order_id", "ingested_at", F.lit(None).cast("string").alias("checkpoint"), is_closed().alias("closed"))

    def handle(batch: DataFrame, number: int) -> None:
        # A repeated batch finds the same tables as before: the versions, which it adds to, are written last.
        spark = batch.sparkSession
        now = batch.agg(F.max("ingested_at")).first()[0]
        batch = batch.where("order_id is not null")
        waiting = sink.read_batch(spark, waits, _WAIT, number - 1).where("not passed")
        waiting = waiting.select("order_id", F.col("last_arrival").alias("ingested_at"), F.col("last_checkpoint").alias("checkpoint"))
        seen = batch.where("closed is null").select(*waiting.columns).unionByName(waiting)
        sink.write_batch(unfollowed_scans(seen, now, hours), waits, number)

        changed = batch.where("closed is not null").select(*_VERSION.names)
        stuck = _first_stuck(sink.read_batch(spark, waits, _WAIT, number), changed.unionByName(versions.read(spark)))
        alerted = sink.read_table(spark, alerts, ALERT).select("order_id")
        sink.write_batch(stuck.join(alerted, "order_id", "left_anti"), alerts, number)
        versions.write_batch(changed.groupBy("order_id").agg(F.max("ingested_at").alias("ingested_at"), F.max_by("closed", "ingested_at").alias("closed")), number)

    run(scans.unionByName(changes), handle, folders)
    versions.compact(shipments.sparkSession)


def read_stuck_alerts(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return sink.read_table(spark, folders.table("alerts"), ALERT).drop("batch_id")


# Reference SQL (DuckDB over the raw tables).

STUCK_PARCEL_ALERTS_STREAM_SQL = _q.with_ctes(
    """arrivals AS (SELECT order_id, ingested_at AS last_arrival, max(checkpoint) AS last_checkpoint
  FROM shipment_events GROUP BY ALL)""",
    """waits AS (SELECT *, last_arrival + INTERVAL 72 HOUR AS alerted_at,
  lead(last_arrival) OVER (PARTITION BY order_id ORDER BY last_arrival) AS next_arrival FROM arrivals)""",
    """clock AS (SELECT greatest((SELECT max(ingested_at) FROM shipment_events), (SELECT max(ingested_at) FROM shipments)) AS now)""",
    """stuck AS (SELECT w.order_id, last_checkpoint, last_arrival, alerted_at,
  max_by(coalesce(lower(trim(s.status)), 'open'), s.ingested_at) AS status
  FROM waits w CROSS JOIN clock LEFT JOIN shipments s ON s.order_id = w.order_id AND s.ingested_at <= alerted_at
  WHERE alerted_at < now AND (next_arrival IS NULL OR next_arrival > alerted_at) GROUP BY ALL)""",
    body="""SELECT order_id, last_checkpoint, last_arrival, alerted_at FROM stuck
WHERE coalesce(status, 'open') NOT IN ('delivered', 'returned', 'cancelled', 'rto initiated')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY alerted_at) = 1""",
)
