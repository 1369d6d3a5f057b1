"""Shipment tracking reports over the distinct checkpoint scans.

``scans`` is ``entities.distinct_scans(shipment_events)``. The bulk consignment
alone holds about a tenth of all scans, so nothing here partitions scans by
order with a window: per-order results are aggregations, which combine map-side
before the shuffle, and joins to orders happen after that reduction. Reports on orders
also take ``stats.scans_by_order(scans)`` for ``scans``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import is_closed
from shipsight.functions.parsing import parse_timestamp_column
from shipsight.functions.rounding import percentage, rounded_ratio
from shipsight.functions.text import normalize_label, reason_or_null, trim_lower
from shipsight.operators.asof import latest_before
from shipsight.operators.entities import ORDERS_CTE, SCANS_CTE
from shipsight.operators.stats import delayed_scan_counts, last_scans, scan_stats


def last_checkpoint(scans: DataFrame) -> DataFrame:
    """Latest scan per order: greatest time (a NULL time loses), ties by checkpoint descending."""
    return last_scans(scans).select(
        "order_id",
        F.col("last.checkpoint").alias("checkpoint"),
        F.col("last.checkpoint_time").alias("checkpoint_time"),
    )


def last_checkpoint_known_orders(scans: DataFrame, shipments: DataFrame) -> DataFrame:
    """``last_checkpoint`` for the orders that appear in the order feed (in any version)."""
    known = shipments.select("order_id").where(F.col("order_id").isNotNull())
    return last_checkpoint(scans).join(known, "order_id", "left_semi")


def with_reason(scans: DataFrame) -> DataFrame:
    """Add ``reason``: the normalised delay reason, NULL when the scan has none."""
    return scans.withColumn("reason", reason_or_null(normalize_label(F.col("delay_reason"))))


def delay_reason_counts(scans: DataFrame) -> DataFrame:
    """Scans per normalised delay reason, most frequent first.

    Scans are counted by their raw text first, so that only distinct spellings are
    normalised. The filter tests an aggregate, which keeps it above the counts.
    """
    spellings = scans.groupBy("delay_reason").agg(F.count(F.lit(1)).alias("n"))
    counted = (
        with_reason(spellings)
        .groupBy("reason")
        .agg(F.max("reason").alias("delay_reason"), F.sum("n").alias("delay_count"))
        .where(F.col("delay_reason").isNotNull())
        .drop("reason")
    )
    return counted.orderBy(F.col("delay_count").desc(), F.col("delay_reason"))


def delay_reason_share(scans: DataFrame) -> DataFrame:
    """``delay_reason_counts`` with each reason's percentage of all scans that carry a reason."""
    counts = delay_reason_counts(scans)
    total = counts.agg(F.sum("delay_count").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "delay_reason",
            "delay_count",
            percentage(F.col("delay_count"), F.col("_total")).alias("share_pct"),
        )
        .orderBy(F.col("delay_count").desc(), F.col("delay_reason"))
    )


def repeatedly_delayed_orders(scans: DataFrame, more_than: int = 2) -> DataFrame:
    """Orders with more than ``more_than`` delayed scans (scans, not distinct checkpoints)."""
    return (
        delayed_scan_counts(scans)
        .withColumnRenamed("delayed_scans", "delayed_checkpoints")
        .where(F.col("delayed_checkpoints") > F.lit(more_than))
        .orderBy("delayed_checkpoints", "order_id")
    )


def delayed_checkpoint_share(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """One row: known orders, those with at least one delayed scan, and their percentage."""
    orders = shipments.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    delayed = delayed_scan_counts(scans).select("order_id", F.lit(1).alias("_hit"))
    joined = orders.join(delayed, "order_id", "left")
    counted = joined.agg(
        F.count(F.lit(1)).alias("total_orders"), F.count("_hit").alias("affected_orders")
    )
    return counted.withColumn(
        "affected_pct", percentage(F.col("affected_orders"), F.col("total_orders"))
    )


def route_checkpoint_delays(scans: DataFrame, orders: DataFrame) -> DataFrame:
    """Per route of the scanned orders: scans, delayed scans and mean scan delay in minutes.

    Scans are reduced to one row per order before meeting the orders, so the
    bulk consignment's many scans never land in one join partition.
    """
    per_order = scan_stats(scans)
    routed = per_order.join(orders.select("order_id", "route_id"), "order_id")
    merged = routed.groupBy("route_id").agg(
        F.sum("scans").alias("scans"),
        F.sum("delayed_scans").alias("delayed_scans"),
        F.sum("minutes_sum").alias("minutes_sum"),
        F.sum("minutes_n").alias("minutes_n"),
    )
    return merged.select(
        "route_id",
        "scans",
        "delayed_scans",
        rounded_ratio(F.col("minutes_sum"), F.col("minutes_n"), 2).alias("avg_delay_minutes"),
    )


def overdue_orders(orders: DataFrame, scans: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Open orders whose promised date has passed, with where each was last seen, longest overdue first.

    Today is the day on which the newest row of ``arrivals`` reached the feed. An
    order is open without a delivery date and with a status that says neither
    delivered nor given up; a NULL status is open.
    """
    today = arrivals.agg(F.max("ingested_at").cast("date").alias("_today"))
    waiting = orders.where(F.col("actual_delivery_date").isNull() & ~is_closed())
    late = waiting.crossJoin(F.broadcast(today)).where(F.col("expected_delivery_date") < F.col("_today"))
    seen = last_checkpoint(scans).select(
        "order_id", F.col("checkpoint").alias("last_checkpoint"), F.col("checkpoint_time").alias("last_scan_at")
    )
    return late.join(seen, "order_id", "left").select(
        "order_id",
        "route_id",
        "warehouse_id",
        "order_value",
        "expected_delivery_date",
        F.datediff("_today", "expected_delivery_date").alias("days_overdue"),
        "last_checkpoint",
        "last_scan_at",
    ).orderBy(F.col("days_overdue").desc(), "order_id")


def followed_scans(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(order_id, checkpoint, at, next_at): every distinct scan with the time of its order's next one.

    Times are seconds since 1970. One order can hold a tenth of all scans, so scans
    are followed within each week of an order, and only the last of a week is followed
    further. The first table has the scans followed within their week, the second the
    last ones of each week, with NULL for an order's last. Both come from the same shuffle.
    Most orders are done within a few weeks, so the second table is small.
    """
    at = parse_timestamp_column(events, "checkpoint_time")
    clock = F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time")
    timed = events.select("order_id", trim_lower(F.col("checkpoint")).alias("checkpoint"), at.alias("time"))
    scans = (
        timed.where(F.col("time").isNotNull())
        .select("order_id", "checkpoint", (F.unix_date(F.to_date("time")).cast("long") * 86400 + clock).alias("at"))
        .withColumn("week", F.floor(F.col("at") / (7 * 86400)))
    )
    in_week = Window.partitionBy("order_id", "week").orderBy("at", "checkpoint")
    scans = scans.withColumns(
        {
            "next_at": F.lead("at").over(in_week),
            "next_checkpoint": F.lead("checkpoint").over(in_week),
            "first": F.first("at").over(in_week),
        }
    )
    copied = (F.col("next_at") == F.col("at")) & F.col("next_checkpoint").eqNullSafe(F.col("checkpoint"))
    within = scans.where(F.col("next_at").isNotNull() & ~copied).select("order_id", "checkpoint", "at", "next_at")
    next_week = F.lead("first").over(Window.partitionBy("order_id").orderBy("week"))
    across = scans.where("next_at is null").select("order_id", "checkpoint", "at", next_week.alias("next_at"))
    return within, across


def checkpoint_dwell_times(events: DataFrame) -> DataFrame:
    """Per checkpoint, how long parcels wait there before their next scan, longest first.

    Gives the scans, those followed by another, their mean wait and the smallest
    wait that 90% of them do not exceed, in minutes. The quantile is exact: it is
    read from counts per distinct wait.
    """
    within, across = followed_scans(events)
    dwells = within.unionByName(across).select("checkpoint", (F.col("next_at") - F.col("at")).alias("dwell"))
    waits = dwells.groupBy("checkpoint", "dwell").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("dwell").isNotNull(), F.col("n")).otherwise(0)
    here = Window.partitionBy("checkpoint")
    reached = F.sum(known).over(here.orderBy(F.col("dwell").asc_nulls_last()))
    ranked = waits.withColumn("enough", reached * 10 >= F.sum(known).over(here) * 9)
    per_checkpoint = ranked.groupBy("checkpoint").agg(
        F.sum("n").alias("scans"),
        F.sum(known).alias("dwells"),
        F.sum(F.col("dwell") * F.col("n")).alias("_seconds"),
        F.min(F.when(F.col("enough"), F.col("dwell"))).alias("_p90"),
    )
    # Sorting samples its input first. From here on that is one row a checkpoint, not the ranking once more.
    per_checkpoint = per_checkpoint.repartition("_p90")
    return per_checkpoint.select(
        "checkpoint",
        "scans",
        "dwells",
        rounded_ratio(F.col("_seconds"), F.col("dwells") * 60, 2).alias("mean_dwell_min"),
        rounded_ratio(F.col("_p90"), F.lit(60), 2).alias("p90_dwell_min"),
    ).orderBy(F.col("p90_dwell_min").desc_nulls_last(), "checkpoint")


def parcels_on_hand(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Parcels at each checkpoint, for every hour in which one arrived or left.

    A parcel lies at a checkpoint from its scan there to its next scan. After the last
    one it stays until the day of its delivery is over, or for good without one; if
    that day has passed, it leaves at once. Stages that start with "delivered" hold none.
    Arrivals and departures are counted per hour before they are added up, so a
    checkpoint brings one row an hour to the running total.
    """
    delivered = F.unix_date("actual_delivery_date").cast("long")
    gone = orders.where(delivered.isNotNull()).select("order_id", ((delivered + 1) * 86400).alias("day_over"))
    within, across = followed_scans(events)
    left = F.coalesce("next_at", F.when(F.col("day_over").isNotNull(), F.greatest("day_over", "at")))
    across = across.join(gone, "order_id", "left").withColumn("next_at", left).drop("day_over")
    stays = within.unionByName(across).where(~F.startswith("checkpoint", F.lit("delivered")))

    def moves(time: str, arrivals: int) -> Column:
        hour = F.floor(F.col(time) / 3600).alias("hour")
        return F.struct(hour, F.lit(arrivals).alias("arrivals"), F.lit(1 - arrivals).alias("departures"))

    counted = stays.select("checkpoint", F.inline(F.array(moves("at", 1), moves("next_at", 0)))).where("hour is not null")
    counted = counted.groupBy("checkpoint", "hour").agg(*[F.sum(c).alias(c) for c in ("arrivals", "departures")])
    so_far = Window.partitionBy("checkpoint").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return counted.select(
        "checkpoint",
        F.timestamp_add("HOUR", F.col("hour"), epoch).alias("hour_start"),
        "arrivals",
        "departures",
        F.sum(F.col("arrivals") - F.col("departures")).over(so_far).alias("on_hand"),
    )


def agent_scan_delays(scans: DataFrame, assignments: DataFrame) -> DataFrame:
    """Scans and their delays per agent who held the order when it was scanned.

    Scans of an order that nobody had taken over yet, or that went to an unnamed agent,
    have a row with a NULL agent_id. Scans without a time are left out.
    """
    timed = scans.where("checkpoint_time is not null").select(
        "order_id", F.col("checkpoint_time").alias("time"), F.greatest("delay_minutes", F.lit(0)).cast("long").alias("minutes")
    )
    held = latest_before(timed, assignments.withColumnRenamed("assigned_at", "time"), "order_id", "time", "agent_id")
    counted = held.groupBy("agent_id").agg(
        F.count("*").alias("scans"),
        F.count_if(F.col("minutes") > 0).alias("delayed_scans"),
        F.sum("minutes").alias("delay_minutes"),
    )
    return counted.withColumn("delayed_pct", percentage(F.col("delayed_scans"), F.col("scans")))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.

_LAST = """last_scan AS (
  SELECT order_id, checkpoint, checkpoint_time FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY checkpoint_time DESC NULLS LAST, checkpoint DESC) AS _rn
    FROM scans) WHERE _rn = 1
)"""

LAST_CHECKPOINT_SQL = _q.with_ctes(SCANS_CTE, _LAST, body="SELECT * FROM last_scan")

LAST_CHECKPOINT_KNOWN_ORDERS_SQL = _q.with_ctes(
    SCANS_CTE,
    _LAST,
    body="SELECT * FROM last_scan WHERE order_id IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL)",
)

_COUNTS = f"""reason_counts AS (
  SELECT delay_reason, count(*) AS delay_count FROM (
    SELECT {_q.reason('delay_reason')} AS delay_reason FROM scans)
  WHERE delay_reason IS NOT NULL GROUP BY delay_reason
)"""

DELAY_REASON_COUNTS_SQL = _q.with_ctes(
    SCANS_CTE, _COUNTS, body="SELECT * FROM reason_counts ORDER BY delay_count DESC, delay_reason"
)

DELAY_REASON_SHARE_SQL = _q.with_ctes(
    SCANS_CTE,
    _COUNTS,
    body=f"""SELECT delay_reason, delay_count, {_q.pct('delay_count', 'sum(delay_count) OVER ()')} AS share_pct
FROM reason_counts ORDER BY delay_count DESC, delay_reason""",
)

REPEATEDLY_DELAYED_ORDERS_SQL = _q.with_ctes(
    SCANS_CTE,
    body="""SELECT order_id, count(*) AS delayed_checkpoints FROM scans WHERE delay_minutes > 0
GROUP BY order_id HAVING count(*) > 2 ORDER BY delayed_checkpoints, order_id""",
)

DELAYED_CHECKPOINT_SHARE_SQL = _q.with_ctes(
    SCANS_CTE,
    body=f"""SELECT count(*) AS total_orders, count(d.order_id) AS affected_orders,
       {_q.pct('count(d.order_id)', 'count(*)')} AS affected_pct
FROM (SELECT DISTINCT order_id FROM shipments WHERE order_id IS NOT NULL) o
LEFT JOIN (SELECT DISTINCT order_id FROM scans WHERE delay_minutes > 0) d ON o.order_id = d.order_id""",
)

ROUTE_CHECKPOINT_DELAYS_SQL = _q.with_ctes(
    SCANS_CTE,
    ORDERS_CTE,
    body=f"""SELECT o.route_id, count(*) AS scans, count_if(coalesce(s.delay_minutes > 0, false)) AS delayed_scans,
       {_q.mean('s.delay_minutes', 2)} AS avg_delay_minutes
FROM scans s JOIN od o ON s.order_id = o.order_id GROUP BY o.route_id""",
)

OVERDUE_ORDERS_SQL = _q.with_ctes(
    SCANS_CTE,
    _LAST,
    ORDERS_CTE,
    "today AS (SELECT CAST(max(ingested_at) AS DATE) AS d FROM shipments)",
    body="""SELECT o.order_id, o.route_id, o.warehouse_id, o.order_value, o.expected_delivery_date,
       CAST(date_diff('day', o.expected_delivery_date, d) AS INTEGER) AS days_overdue,
       l.checkpoint AS last_checkpoint, l.checkpoint_time AS last_scan_at
FROM od o CROSS JOIN today LEFT JOIN last_scan l ON l.order_id = o.order_id
WHERE o.actual_delivery_date IS NULL AND o.expected_delivery_date < d
  AND coalesce(lower(trim(o.status)), '') NOT IN ('delivered', 'returned', 'cancelled', 'rto initiated')
ORDER BY days_overdue DESC""",
)

CHECKPOINT_DWELL_TIMES_SQL = _q.with_ctes(
    f"""timed AS (SELECT DISTINCT order_id, lower(trim(checkpoint)) AS checkpoint,
  {_q.parse_timestamp('checkpoint_time')} AS t FROM shipment_events)""",
    """waits AS (SELECT checkpoint, date_diff('second', t, lead(t) OVER (PARTITION BY order_id ORDER BY t, checkpoint)) AS s
  FROM timed WHERE t IS NOT NULL)""",
    """ranked AS (SELECT *, count(s) OVER (PARTITION BY checkpoint) AS n,
  row_number() OVER (PARTITION BY checkpoint ORDER BY s NULLS LAST) AS place FROM waits)""",
    body=f"""SELECT checkpoint, count(*) AS scans, count(s) AS dwells, {_q.ratio('sum(s)', '60 * count(s)', 2)} AS mean_dwell_min,
       {_q.ratio('min(s) FILTER (WHERE 10 * place >= 9 * n)', '60', 2)} AS p90_dwell_min
FROM ranked GROUP BY checkpoint ORDER BY p90_dwell_min DESC NULLS LAST""",
)

PARCELS_ON_HAND_SQL = _q.with_ctes(
    ORDERS_CTE,
    f"""timed AS (SELECT DISTINCT order_id, lower(trim(checkpoint)) AS checkpoint,
  {_q.parse_timestamp('checkpoint_time')} AS t FROM shipment_events)""",
    """followed AS (SELECT *, lead(t) OVER (PARTITION BY order_id ORDER BY t, checkpoint) AS next_t FROM timed WHERE t IS NOT NULL)""",
    """stays AS (SELECT f.checkpoint, t, CASE WHEN next_t IS NOT NULL THEN next_t
    WHEN actual_delivery_date IS NOT NULL THEN greatest(t, CAST(actual_delivery_date + 1 AS TIMESTAMP)) END AS gone
  FROM followed f LEFT JOIN orders o ON o.order_id = f.order_id WHERE NOT starts_with(f.checkpoint, 'delivered'))""",
    """moves AS (SELECT checkpoint, date_trunc('hour', t) AS hour_start, 1 AS a, 0 AS d FROM stays UNION ALL
  SELECT checkpoint, date_trunc('hour', gone), 0, 1 FROM stays WHERE gone IS NOT NULL)""",
    body="""SELECT checkpoint, hour_start, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(d) AS BIGINT) AS departures,
       CAST(sum(sum(a) - sum(d)) OVER (PARTITION BY checkpoint ORDER BY hour_start) AS BIGINT) AS on_hand
FROM moves GROUP BY checkpoint, hour_start""",
)

AGENT_SCAN_DELAYS_SQL = _q.with_ctes(
    SCANS_CTE,
    "handovers AS (SELECT DISTINCT order_id, agent_id, assigned_at FROM order_assignments)",
    body=f"""SELECT agent_id, count(*) AS scans, count_if(coalesce(delay_minutes > 0, false)) AS delayed_scans,
       CAST(coalesce(sum(delay_minutes) FILTER (WHERE delay_minutes > 0), 0) AS BIGINT) AS delay_minutes,
       {_q.pct('count_if(coalesce(delay_minutes > 0, false))', 'count(*)')} AS delayed_pct
FROM (SELECT * FROM scans WHERE checkpoint_time IS NOT NULL) s
ASOF LEFT JOIN handovers h ON s.order_id = h.order_id AND s.checkpoint_time >= h.assigned_at GROUP BY agent_id""",
)
