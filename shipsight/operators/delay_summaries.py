"""Daily summaries of scan delays that answer quantiles over any dates without the scans.

A summary is a quantile sketch of one place's delays on one day. Sketches of several days
merge into one for all of them, so a report over a month reads a few rows a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.functions.text import trim_lower

#: Size of a sketch. Ranks read from merged sketches of this size are off by about 0.3% of the delays.
SKETCH_SIZE = 1000


def _place():
    """What follows the stage in a checkpoint's name, or all of it without a stage."""
    return trim_lower(F.regexp_replace("checkpoint", r"(?s)^.*? - ", ""))


def daily_delay_summaries(scans: DataFrame) -> DataFrame:
    """Per place and day: the number of delayed scans and a sketch of their delays in minutes."""
    delayed = scans.where((F.col("delay_minutes") > 0) & F.col("checkpoint_time").isNotNull())
    return delayed.groupBy(_place().alias("place"), F.to_date("checkpoint_time").alias("day")).agg(
        F.count("*").alias("delayed_scans"),
        F.kll_sketch_agg_bigint(F.col("delay_minutes").cast("long"), SKETCH_SIZE).alias("delays"),
    )


def delay_quantiles(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries per ``keys``: delayed scans, and the delays that half, 90% and 99% of them don't exceed."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("delayed_scans").alias("delayed_scans"), F.kll_merge_agg_bigint("delays").alias("delays")
    )
    shares = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}
    found = [F.kll_sketch_get_quantile_bigint("delays", F.lit(share)).cast("int").alias(name) for name, share in shares.items()]
    return merged.select(*keys, "delayed_scans", *found)


def rolling_scan_delay_quantiles(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per place and day, the delay quantiles of the ``days`` days that end with it, from the summaries alone."""
    latest = summaries.agg(F.max("day").alias("_latest"))
    until = F.least("_latest", F.date_add("day", days - 1))
    spread = summaries.crossJoin(F.broadcast(latest)).withColumn("day", F.explode(F.sequence("day", until)))
    return delay_quantiles(spread, "place", "day")
