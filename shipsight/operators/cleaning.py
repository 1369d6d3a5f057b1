"""Cleaning and validation of the raw feeds.

Key checks, de-duplication, traffic imputation, date and time parsing, flags,
schema changes, quarantine and data-quality reports. Operators that de-duplicate
are single aggregations keyed by the order id (one shuffle, combined map-side),
not a count followed by a join back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipsight.functions import sql_text as _q
from shipsight.functions.measures import delay_days, flag, is_late
from shipsight.functions.parsing import date_from_text, timestamp_from_text, unparseable
from shipsight.functions.rounding import exact_mean, rounded_ratio
from shipsight.functions.text import has_non_ascii, normalize_label, normalize_status, trim_lower
from shipsight.operators.entities import ORDER_DATES, ORDERS_CTE, latest_versions, parse_order_dates
from shipsight.schemas import SCAN_COLUMNS


def key_uniqueness(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row: ``row_count`` (all rows) and ``distinct_keys`` (distinct non-NULL keys), exact."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(key)).alias("distinct_keys")
    )


def approx_key_uniqueness(df: DataFrame, key: str = "order_id", rsd: float = 0.01) -> DataFrame:
    """One row: exact row count and a HyperLogLog++ estimate of distinct non-NULL keys.

    ``rsd`` = 1% gives 2^14 registers, a standard error of about 0.81%, so the
    estimate is within 2% of the truth about 99% of the time. The sketch is
    merged map-side: the shuffle carries one fixed-size buffer per task.
    """
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(F.col(key), rsd).alias("distinct_keys"),
    )


def duplicate_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Non-NULL keys seen in two or more rows, with ``occurrences``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_report(df: DataFrame, key: str = "order_id") -> DataFrame:
    """``duplicate_keys`` with the key as text, or one sentinel row when no key repeats."""
    dups = duplicate_keys(df, key)
    listed = dups.select(F.col(key).cast("string").alias(key), "occurrences")
    sentinel = (
        dups.agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 0)
        .select(F.lit("no duplicate found").alias(key), F.lit(None).cast("bigint").alias("occurrences"))
    )
    return listed.unionByName(sentinel)


def _one_row_per_key(df: DataFrame, key: str, pick) -> DataFrame:
    others = [c for c in df.columns if c != key]
    grouped = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"), pick(F.struct(*others)).alias("_row"))
    )
    return grouped, others


def drop_duplicated_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Remove every row of a key that occurs more than once, the first copy included.

    Rows with a NULL key are kept, as a delete by ``key IN (repeated keys)`` keeps them.
    """
    grouped, others = _one_row_per_key(df, key, F.max)
    single = grouped.where(F.col("_rows") == 1).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in others]
    )
    return single.unionByName(df.where(F.col(key).isNull())).select(*df.columns)


def dedupe_keep_first(
    df: DataFrame,
    order_by: Sequence[str] = ("ingested_at",),
    key: str = "order_id",
    descending: bool = False,
) -> DataFrame:
    """Keep one row per non-NULL key: the first by ``order_by`` (ascending unless ``descending``).

    A ``min`` (or ``max``) over a struct led by the ordering columns is one
    aggregation; equal ordering values fall back to comparing the other columns,
    so the pick is deterministic. Rows with a NULL key are kept as they are.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    pick = F.max if descending else F.min
    grouped = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(pick(F.struct(*order_by, *rest)).alias("_row"))
    )
    kept = grouped.select(key, *[F.col(f"_row.{c}").alias(c) for c in [*order_by, *rest]])
    return kept.select(*df.columns).unionByName(df.where(F.col(key).isNull()))


def traffic_delay_mean(routes: DataFrame) -> DataFrame:
    """One row: mean of the non-NULL traffic readings over all route rows, 2 places."""
    return routes.agg(exact_mean(F.col("traffic_delay_min"), 2, scale=2).alias("avg_traffic_delay"))


def missing_traffic_delay(routes: DataFrame) -> DataFrame:
    """Route rows without a traffic reading."""
    return routes.where(F.col("traffic_delay_min").isNull()).select("route_id", "traffic_delay_min")


def impute_traffic_delay(routes: DataFrame, by: str = "route_id") -> DataFrame:
    """Fill a missing traffic reading with the mean of the same ``by`` group's readings (2 places).

    The means are an aggregation per ``by`` (combined map-side, one row per
    group) joined back to the rows, so a group with many readings never lands
    whole in one task. A group with no reading, or a NULL ``by``, stays
    unfilled. Existing readings never change.
    """
    traffic = F.col("traffic_delay_min")
    means = (
        routes.where(F.col(by).isNotNull() & traffic.isNotNull())
        .groupBy(F.col(by).alias("_by"))
        .agg(F.sum(traffic).alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .select("_by", rounded_ratio(F.col("_sum"), F.col("_n"), 2, num_scale=2).alias("_mean"))
    )
    joined = routes.join(means, routes[by] == means["_by"], "left")
    filled = F.coalesce(traffic, F.col("_mean").cast("decimal(12,2)")).cast("decimal(12,2)")
    return joined.select(
        *[filled.alias(c) if c == "traffic_delay_min" else routes[c] for c in routes.columns]
    )


def flag_delivery_before_order(orders: DataFrame) -> DataFrame:
    """Per order: 1 if delivered before it was ordered, else 0 (equal or NULL dates give 0)."""
    before = F.col("actual_delivery_date") < F.col("order_date")
    return orders.select(
        "order_id", "order_date", "actual_delivery_date", flag(before).alias("delivered_before_order")
    )


def invalid_deliveries(orders: DataFrame) -> DataFrame:
    """Whole orders delivered before they were ordered; flagged orders are listed, not removed."""
    return orders.where(F.col("actual_delivery_date") < F.col("order_date")).select(
        "order_id",
        "route_id",
        "warehouse_id",
        *ORDER_DATES,
        "order_value",
        "status",
    )


def evolve_columns(
    df: DataFrame,
    add: Mapping[str, str | T.DataType] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add typed NULL columns, rename and drop columns, in that order.

    Unlike Spark's own methods, which ignore unknown names, an unknown column to
    rename or drop, or a name that would clash, raises ``ValueError``.
    """
    add, rename = dict(add or {}), dict(rename or {})
    names = list(df.columns)
    for name in add:
        if name in names:
            raise ValueError(f"column {name} already exists")
        names.append(name)
    for old, new in rename.items():
        if old not in names:
            raise ValueError(f"cannot rename unknown column {old}")
        if new in names and new != old:
            raise ValueError(f"cannot rename {old} to existing column {new}")
        names[names.index(old)] = new
    for name in drop:
        if name not in names:
            raise ValueError(f"cannot drop unknown column {name}")
    out = df.withColumns({n: F.lit(None).cast(t) for n, t in add.items()}) if add else df
    if rename:
        out = out.withColumnsRenamed(rename)
    return out.drop(*drop) if drop else out


def bad_date_count() -> Column:
    """How many of the three date texts are present but do not parse (0-3)."""
    return sum(
        (flag(unparseable(F.col(c), date_from_text(F.col(c)))) for c in ORDER_DATES), F.lit(0)
    )


def shipment_problem() -> Column:
    """The first validation problem of a raw shipment row, or NULL when it is valid."""
    dates = {c: date_from_text(F.col(c)) for c in ORDER_DATES}
    bad = F.lit(False)
    for c in ORDER_DATES:
        bad = bad | unparseable(F.col(c), dates[c])
    return (
        F.when(F.col("order_id").isNull(), F.lit("null_key"))
        .when(bad, F.lit("bad_date"))
        .when(dates["actual_delivery_date"] < dates["order_date"], F.lit("before_order"))
        .when(F.col("order_value") < 0, F.lit("negative_value"))
    )


def quarantined_shipments(shipments: DataFrame) -> DataFrame:
    """Raw shipment rows that fail validation (repeats kept), with the first ``problem`` found."""
    return shipments.withColumn("problem", shipment_problem()).where(F.col("problem").isNotNull())


def clean_orders(shipments: DataFrame) -> DataFrame:
    """The cleaned orders table: latest version per order, typed, with delay fields."""
    return typed_orders(latest_versions(shipments))


def typed_orders(latest: DataFrame) -> DataFrame:
    """Type the latest raw versions of orders and add their delay fields.

    Status is trimmed and lower-cased; ``bad_dates`` counts the date texts that
    were present but unparseable (those orders are kept, with NULL dates).
    """
    parsed = parse_order_dates(latest.withColumn("bad_dates", bad_date_count()))
    return parsed.select(
        "order_id",
        "route_id",
        "warehouse_id",
        *ORDER_DATES,
        "order_value",
        normalize_status(F.col("status")).alias("status"),
        delay_days().alias("delay_days"),
        flag(is_late()).alias("is_late"),
        flag(F.col("actual_delivery_date") < F.col("order_date")).alias("delivered_before_order"),
        F.col("bad_dates").cast("int").alias("bad_dates"),
    )


def shipment_quarantine(shipments: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows kept out of (or flagged in) the cleaned orders: NULL keys, and ``latest`` versions with bad dates."""
    null_keys = shipments.where(F.col("order_id").isNull()).withColumn("problem", F.lit("null_key"))
    bad = latest.where(bad_date_count() > 0).withColumn("problem", F.lit("bad_date"))
    return null_keys.unionByName(bad)


def clean_scans(events: DataFrame) -> DataFrame:
    """The cleaned tracking table: distinct scans, times parsed, reasons normalised."""
    return typed_scans(raw_scans(events))


def raw_scans(events: DataFrame) -> DataFrame:
    """The distinct scans as given, their arrival time left out."""
    return events.select(*SCAN_COLUMNS).distinct()


def typed_scans(scans: DataFrame, normalize: Callable[[Column], Column] = normalize_label) -> DataFrame:
    """Type raw scan columns: parsed time, normalised ``reason`` (NULL stays NULL)."""
    return scans.select(
        "order_id",
        "checkpoint",
        timestamp_from_text(F.col("checkpoint_time")).alias("checkpoint_time"),
        "delay_minutes",
        normalize(F.col("delay_reason")).alias("reason"),
    )


def typed_stored_scans(scans: DataFrame) -> DataFrame:
    """``typed_scans`` of stored rows, read twice so that only reasons with non-ASCII letters pass through Python."""
    foreign = F.coalesce(has_non_ascii(F.col("delay_reason")), F.lit(False))
    return typed_scans(scans.where(~foreign), trim_lower).unionByName(typed_scans(scans.where(foreign)))


def scan_quarantine(scans: DataFrame) -> DataFrame:
    """Those of the distinct raw scans whose time text is present but unparseable."""
    time = F.col("checkpoint_time")
    return scans.where(unparseable(time, timestamp_from_text(time))).withColumn(
        "problem", F.lit("bad_time")
    )


def clean_routes(routes: DataFrame) -> DataFrame:
    """The cleaned routes table: distinct rows, missing traffic filled from the route's other readings.

    Decimal columns become DOUBLE. No global fallback: a route without any
    reading keeps NULL.
    """
    filled = impute_traffic_delay(routes.distinct())
    return filled.select(
        "route_id",
        "start_location",
        "end_location",
        *[
            F.col(c).cast("double").alias(c)
            for c in ("distance_km", "average_travel_time_min", "traffic_delay_min")
        ],
    )


# Reference SQL (DuckDB over the raw tables) stating what each report returns.

_RAW_ORDER_COLS = (
    "order_id, route_id, warehouse_id, order_date, expected_delivery_date, actual_delivery_date, "
    "order_value, status, ingested_at"
)
_bad = " + ".join(
    f"CASE WHEN {c} IS NOT NULL AND {_q.parse_date(c)} IS NULL THEN 1 ELSE 0 END" for c in ORDER_DATES
)

ORDER_KEY_UNIQUENESS_SQL = "SELECT count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys FROM shipments"

DUPLICATE_ORDER_KEYS_SQL = """SELECT order_id, count(*) AS occurrences FROM shipments
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

DUPLICATE_ORDER_REPORT_SQL = f"""WITH d AS ({DUPLICATE_ORDER_KEYS_SQL})
SELECT CAST(order_id AS VARCHAR) AS order_id, occurrences FROM d
UNION ALL SELECT 'no duplicate found', CAST(NULL AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM d)"""

DROP_REPEATED_ORDER_KEYS_SQL = """SELECT * FROM shipments WHERE order_id IS NULL
   OR order_id IN (SELECT order_id FROM shipments GROUP BY order_id HAVING count(*) = 1)"""

DEDUPE_ORDERS_KEEP_FIRST_SQL = f"""SELECT {_RAW_ORDER_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS _rn FROM shipments
  WHERE order_id IS NOT NULL) WHERE _rn = 1"""

TRAFFIC_DELAY_MEAN_SQL = f"SELECT {_q.mean('traffic_delay_min', 2, scale=2)} AS avg_traffic_delay FROM routes"

MISSING_TRAFFIC_DELAY_SQL = "SELECT route_id, traffic_delay_min FROM routes WHERE traffic_delay_min IS NULL"

_fill = _q.ratio(
    "sum(traffic_delay_min) OVER (PARTITION BY route_id)",
    "count(traffic_delay_min) OVER (PARTITION BY route_id)",
    2,
    num_scale=2,
)
_IMPUTED = f"""SELECT route_id, start_location, end_location, distance_km, average_travel_time_min,
       CASE WHEN traffic_delay_min IS NULL AND route_id IS NOT NULL THEN CAST({_fill} AS DECIMAL(12,2))
            ELSE traffic_delay_min END AS traffic_delay_min"""

IMPUTE_TRAFFIC_DELAY_SQL = f"{_IMPUTED} FROM routes"

PARSE_ORDER_DATES_SQL = f"""SELECT order_id, route_id, warehouse_id, {_q.parse_date('order_date')} AS order_date,
       {_q.parse_date('expected_delivery_date')} AS expected_delivery_date,
       {_q.parse_date('actual_delivery_date')} AS actual_delivery_date, order_value, status, ingested_at
FROM shipments"""

PARSE_CHECKPOINT_TIMES_SQL = f"""SELECT order_id, checkpoint, {_q.parse_timestamp('checkpoint_time')} AS checkpoint_time,
       delay_minutes, delay_reason, ingested_at FROM shipment_events"""

FLAG_DELIVERY_BEFORE_ORDER_SQL = _q.with_ctes(
    ORDERS_CTE,
    body="""SELECT order_id, order_date, actual_delivery_date,
       CASE WHEN actual_delivery_date < order_date THEN 1 ELSE 0 END AS delivered_before_order FROM orders""",
)

INVALID_DELIVERIES_SQL = _q.with_ctes(
    ORDERS_CTE,
    body="""SELECT order_id, route_id, warehouse_id, order_date, expected_delivery_date, actual_delivery_date,
       order_value, status FROM orders WHERE actual_delivery_date < order_date""",
)

_problem = f"""CASE WHEN order_id IS NULL THEN 'null_key'
            WHEN ({_bad}) > 0 THEN 'bad_date'
            WHEN {_q.parse_date('actual_delivery_date')} < {_q.parse_date('order_date')} THEN 'before_order'
            WHEN order_value < 0 THEN 'negative_value' END"""

QUARANTINED_SHIPMENTS_SQL = f"""SELECT * FROM (SELECT {_RAW_ORDER_COLS}, {_problem} AS problem FROM shipments)
WHERE problem IS NOT NULL"""

CLEAN_SHIPMENTS_SQL = f"""WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS _rn
                 FROM shipments WHERE order_id IS NOT NULL) WHERE _rn = 1
), typed AS (
  SELECT order_id, route_id, warehouse_id, {_q.parse_date('order_date')} AS order_date,
         {_q.parse_date('expected_delivery_date')} AS expected_delivery_date,
         {_q.parse_date('actual_delivery_date')} AS actual_delivery_date, order_value,
         lower(trim(status)) AS status, CAST({_bad} AS INTEGER) AS bad_dates FROM latest
)
SELECT order_id, route_id, warehouse_id, order_date, expected_delivery_date, actual_delivery_date,
       order_value, status,
       CAST(date_diff('day', expected_delivery_date, actual_delivery_date) AS INTEGER) AS delay_days,
       CASE WHEN date_diff('day', expected_delivery_date, actual_delivery_date) > 0 THEN 1 ELSE 0 END AS is_late,
       CASE WHEN actual_delivery_date < order_date THEN 1 ELSE 0 END AS delivered_before_order,
       bad_dates
FROM typed"""

CLEAN_SHIPMENT_EVENTS_SQL = f"""SELECT order_id, checkpoint, {_q.parse_timestamp('checkpoint_time')} AS checkpoint_time,
       delay_minutes, {_q.normalize_label('delay_reason')} AS reason
FROM (SELECT DISTINCT order_id, checkpoint, checkpoint_time, delay_minutes, delay_reason FROM shipment_events)"""

CLEAN_ROUTES_SQL = f"""SELECT route_id, start_location, end_location, CAST(distance_km AS DOUBLE) AS distance_km,
       CAST(average_travel_time_min AS DOUBLE) AS average_travel_time_min,
       CAST(traffic_delay_min AS DOUBLE) AS traffic_delay_min
FROM ({_IMPUTED} FROM (SELECT DISTINCT * FROM routes))"""

LOAD_SHIPMENTS_SQL = "SELECT * FROM shipments"

LOAD_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("shipments", "shipment_events", "routes", "warehouses", "delivery_agents")
)

CLEAN_ALL_TABLES_SQL = f"""WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS _rn
                 FROM shipments WHERE order_id IS NOT NULL) WHERE _rn = 1
), scans AS (SELECT DISTINCT order_id, checkpoint, checkpoint_time, delay_minutes, delay_reason FROM shipment_events)
SELECT 'shipments' AS table_name, (SELECT count(*) FROM shipments) AS rows_in,
       (SELECT count(*) FROM latest) AS rows_out,
       (SELECT count(*) FROM shipments WHERE order_id IS NULL) + (SELECT count(*) FROM latest WHERE ({_bad}) > 0) AS quarantined
UNION ALL SELECT 'shipment_events', (SELECT count(*) FROM shipment_events), (SELECT count(*) FROM scans),
       (SELECT count(*) FROM scans WHERE checkpoint_time IS NOT NULL AND {_q.parse_timestamp('checkpoint_time')} IS NULL)
UNION ALL SELECT 'routes', (SELECT count(*) FROM routes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)), 0
UNION ALL SELECT 'warehouses', (SELECT count(*) FROM warehouses), (SELECT count(*) FROM (SELECT DISTINCT * FROM warehouses)), 0
UNION ALL SELECT 'delivery_agents', (SELECT count(*) FROM delivery_agents),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_agents)), 0"""
