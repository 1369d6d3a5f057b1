"""Data-quality and referential-integrity reports over the raw feeds.

Each table is summarised by a few global aggregations (one scan for NULL and
parse counts, one aggregation by the first column for repeated keys, one
distinct count for repeated rows); the per-column figures are then unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.parsing import date_from_text, timestamp_from_text, unparseable
from shipsight.schemas import RAW_TABLES

# Text columns that are parsed when cleaning, per table, and their parser.
PARSED_TEXT = {
    "shipments": {
        "order_date": date_from_text,
        "expected_delivery_date": date_from_text,
        "actual_delivery_date": date_from_text,
    },
    "shipment_events": {"checkpoint_time": timestamp_from_text},
}


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """Rows of ``table_name, column_name, rows, nulls, bad_values, repeated_keys, repeated_rows``."""
    columns = df.columns
    parsers = PARSED_TEXT.get(name, {})
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{i}"))
        if c in parsers:
            aggs.append(F.count_if(unparseable(F.col(c), parsers[c](F.col(c)))).alias(f"_bad_{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_bad_{i}"))
    counts = df.agg(*aggs)
    first = columns[0]
    repeated_keys = (
        df.where(F.col(first).isNotNull())
        .groupBy(first)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("_repeated_keys"))
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    wide = counts.crossJoin(repeated_keys).crossJoin(distinct_rows)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(i).alias("position"),
                    F.col(f"_null_{i}").alias("nulls"),
                    F.col(f"_bad_{i}").alias("bad_values"),
                )
                for i, c in enumerate(columns)
            ]
        )
    ).alias("_c")
    long = wide.select("_rows", "_repeated_keys", "_distinct", per_column)
    is_first = F.col("_c.position") == 0
    return long.select(
        F.lit(name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("_c.nulls").alias("nulls"),
        F.col("_c.bad_values").cast("bigint").alias("bad_values"),
        F.when(is_first, F.col("_repeated_keys")).otherwise(F.lit(0)).cast("bigint").alias("repeated_keys"),
        F.when(is_first, F.col("_rows") - F.col("_distinct")).otherwise(F.lit(0)).cast("bigint").alias(
            "repeated_rows"
        ),
    )


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_quality`` for every table, stacked."""
    parts = [table_quality(name, df) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reference_check(
    label: str, referring: DataFrame, column: str, referenced: DataFrame, target: str
) -> DataFrame:
    """One row for one reference: rows with a value, orphan rows and keys, NULL rows.

    The referring rows are first counted per value, so a hot value is one row
    when it meets the distinct referenced keys.
    """
    per_value = referring.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = referenced.select(F.col(target).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    marked = per_value.join(keys.withColumn("_found", F.lit(True)), "_k", "left")
    present = F.col("_k").isNotNull()
    orphan = present & F.col("_found").isNull()
    return marked.agg(
        F.lit(label).alias("reference"),
        F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def orphan_reference_report(
    shipments: DataFrame,
    shipment_events: DataFrame,
    routes: DataFrame,
    warehouses: DataFrame,
    delivery_agents: DataFrame,
) -> DataFrame:
    """Four rows: references from orders, agents and scans that point to nothing."""
    checks = [
        reference_check("shipments.route_id", shipments, "route_id", routes, "route_id"),
        reference_check("shipments.warehouse_id", shipments, "warehouse_id", warehouses, "warehouse_id"),
        reference_check("delivery_agents.route_id", delivery_agents, "route_id", routes, "route_id"),
        reference_check("shipment_events.order_id", shipment_events, "order_id", shipments, "order_id"),
    ]
    out = checks[0]
    for part in checks[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB over the raw tables) stating what each report returns.


def _quality_sql() -> str:
    parsers = {"shipments": _q.parse_date, "shipment_events": _q.parse_timestamp}
    parsed = {"shipments": {"order_date", "expected_delivery_date", "actual_delivery_date"},
              "shipment_events": {"checkpoint_time"}}
    parts = []
    for table, schema in RAW_TABLES.items():
        first = schema.fields[0].name
        for i, field in enumerate(schema.fields):
            c = field.name
            bad = (
                f"count_if({c} IS NOT NULL AND {parsers[table](c)} IS NULL)"
                if c in parsed.get(table, ())
                else "0"
            )
            repeated_keys = (
                f"(SELECT count(*) FROM (SELECT {first} FROM {table} WHERE {first} IS NOT NULL "
                f"GROUP BY {first} HAVING count(*) > 1))"
                if i == 0
                else "0"
            )
            repeated_rows = (
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))" if i == 0 else "0"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count_if({c} IS NULL) AS nulls, CAST({bad} AS BIGINT) AS bad_values, "
                f"CAST({repeated_keys} AS BIGINT) AS repeated_keys, CAST({repeated_rows} AS BIGINT) AS repeated_rows "
                f"FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


DATA_QUALITY_SUMMARY_SQL = _quality_sql()

_REFERENCES = [
    ("shipments.route_id", "shipments", "route_id", "routes", "route_id"),
    ("shipments.warehouse_id", "shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("delivery_agents.route_id", "delivery_agents", "route_id", "routes", "route_id"),
    ("shipment_events.order_id", "shipment_events", "order_id", "shipments", "order_id"),
]

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{label}' AS reference, count({col}) AS rows,
       count_if({col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT CASE WHEN {col} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) THEN {col} END) AS orphan_keys,
       count_if({col} IS NULL) AS null_rows
FROM {table}"""
    for label, table, col, target, key in _REFERENCES
)
