"""Streaming stored feeds in the order in which their rows arrived.

The part files of a stored feed need not follow arrival order, and two feeds have
files of their own. A job whose result depends on what was known when (a first
alert, a timer, a watermark) must see all rows of one period before the next. The
rows are therefore landed period by period, and the stream takes in each period
as one micro-batch before the next is landed. Files that arrive later can be
streamed from the same folders with the same checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of all feeds together that one micro-batch takes in.
ROWS_PER_PERIOD = 500_000_000


def _period_ends(feeds: Mapping[str, DataFrame], rows_per_period: int) -> list:
    """Arrival times that end every period but the last, so that periods hold about as many rows each."""
    arrivals = reduce(DataFrame.union, [df.select("ingested_at") for df in feeds.values()])
    periods = -(-arrivals.count() // rows_per_period)
    if periods < 2:
        return []
    shares = [i / periods for i in range(1, periods)]
    return sorted(set(arrivals.agg(F.percentile_approx("ingested_at", shares, 10_000)).first()[0]))


def replay(
    feeds: Mapping[str, DataFrame],
    folder: str,
    process: Callable[[dict[str, DataFrame]], None],
    rows_per_period: int = ROWS_PER_PERIOD,
) -> None:
    """Land the feeds' rows below ``folder`` in ``ingested_at`` order and stream each period through ``process``.

    ``process`` gets a streaming DataFrame per feed and handles everything
    available, as ``jobs.run`` does; it is called once a period and resumes from its checkpoint.
    """
    start = None
    for number, end in enumerate([*_period_ends(feeds, rows_per_period), None]):
        streams = {}
        for name, rows in feeds.items():
            arrived = F.col("ingested_at")
            rows = rows if start is None else rows.where(arrived > F.lit(start))
            rows = rows if end is None else rows.where(arrived <= F.lit(end))
            rows.write.mode("errorifexists").parquet(os.path.join(folder, name, f"period-{number:06d}"))
            streams[name] = rows.sparkSession.readStream.schema(rows.schema).parquet(os.path.join(folder, name, "period-*"))
        process(streams)
        start = end
