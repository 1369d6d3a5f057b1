"""Comparing a Spark report with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shipments", "shipment_events", "routes", "warehouses", "delivery_agents", "order_assignments"]


def duckdb_result(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (x if not isinstance(x, float) else round(x, 6))) for x in row)


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def bag_difference(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Describe how two bags of rows differ (empty when they are equal)."""
    a = sorted(normalise(spark_rows), key=_key)
    b = sorted(normalise(ref_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)}, reference {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(same_value(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != reference {rb}")
            if len(problems) >= limit:
                break
    return problems
