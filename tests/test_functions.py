"""Parsing, exact rounding and label normalisation against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shipsight.functions.parsing import date_from_text, timestamp_from_text
from shipsight.functions.rounding import rounded_ratio
from shipsight.functions.text import normalize_label


def _python_date(text):
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def test_date_text(spark):
    texts = [
        "2024-03-07", "2024-3-7", "2024-02-29", "2023-02-29", "2024-02-30", "0000-00-00",
        "31/12/2023", "TBD", "n/a", "", None, " 2024-03-07", "2024-03-07 ", "2024-13-01",
        "20240-1-1", "2024-003-01", "2024-12-31",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(date_from_text(F.col("t")).alias("d")).collect()]
    assert got == [_python_date(t) for t in texts]


def test_timestamp_text(spark):
    cases = {
        "2024-09-14 04:06:21": dt.datetime(2024, 9, 14, 4, 6, 21),
        "2024-09-14 4:06:21": dt.datetime(2024, 9, 14, 4, 6, 21),
        "2024-9-4 23:59:59": dt.datetime(2024, 9, 4, 23, 59, 59),
        "2024-09-14 24:00:00": None,
        "2024-09-14 04:60:00": None,
        "2024-09-14 04:06:60": None,
        "2024-02-30 01:00:00": None,
        "2024-09-14 4:6:21": None,
        "pending": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = [r.ts for r in df.select(timestamp_from_text(F.col("t")).alias("ts")).collect()]
    assert got == list(cases.values())


def _half_away(a: int, b: int, k: int) -> float:
    q = (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP) if b else None
    # Decimal division is exact to 28 digits, enough for these small operands.
    return None if q is None else float(q)


def test_rounded_ratio_matches_decimal_rounding(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(-3000, 3000), rng.randint(-400, 400)) for _ in range(3000)]
    pairs += [(1005, 1000), (-1005, 1000), (5, 1000), (-5, 1000), (1, 3), (2, 3), (0, 7), (3, 0)]
    df = spark.createDataFrame(pairs, "a long, b long")
    for k in (0, 2, 4):
        got = df.select(rounded_ratio(F.col("a"), F.col("b"), k).alias("r")).collect()
        want = [_half_away(a, b, k) for a, b in pairs]
        assert [r.r for r in got] == want


def test_rounded_ratio_on_decimals(spark):
    df = spark.createDataFrame(
        [(Decimal("10.05"), Decimal("2.00")), (Decimal("1.00"), Decimal("0.00")), (Decimal("-0.05"), Decimal("0.10"))],
        "a decimal(12,2), b decimal(12,2)",
    )
    got = [r.r for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 2, 2, 2).alias("r")).collect()]
    assert got == [5.03, None, -0.5]


def test_labels_normalise_like_python_nfkc(spark):
    # Made-up reason spellings: case, spaces, a no-break space and a full-width letter.
    labels = ["Traffic", " traffic", "Traffic ", "TRAFFIC", "Ｔraffic", "None", "NONE ", None, "Other: x y"]
    df = spark.createDataFrame([(t,) for t in labels], "t string")
    got = [r.n for r in df.select(normalize_label(F.col("t")).alias("n")).collect()]
    want = [None if t is None else unicodedata.normalize("NFKC", t).strip().lower() for t in labels]
    assert got == want


def test_a_time_text_is_matched_against_one_pattern(spark, capsys):
    spark.range(1).select(timestamp_from_text(F.concat("id", F.lit("-01-01 00:00:00"))).alias("time")).explain()
    plan = capsys.readouterr().out
    assert "regexp_extract" not in plan.lower() and plan.count("RLIKE") == 1
