"""As-of joins: what held for a key at a row's time.

A window over all rows of a key would put the busiest order, with a tenth of all
scans, into one task. Rows and changes are therefore matched day by day; each day
starts with the last change of an earlier one, which is found among one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, changes: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add to each row the ``value`` of its key's latest change at or before its ``time``.

    Both sides have ``key`` and ``time``, a zone-free timestamp that is not NULL.
    The value is NULL where no change came before, and where the latest one says so. Of
    changes at the same time the one with the greatest value holds.
    """
    day = F.to_date(time)
    held = F.struct(value)
    events = rows.withColumns({"_day": day, "_held": F.lit(None), "_is_row": F.lit(True)})
    dated = changes.select(key, time, day.alias("_day"), held.alias("_held"))

    # Few keys change twice a day: merging changes before the shuffle would only sort every file as a whole.
    by_day = dated.repartition(key, "_day").groupBy(key, "_day")
    last_of_day = by_day.agg(F.max(F.struct(time, "_held")).getField("_held").alias("_last"))
    days = events.select(key, "_day").distinct().join(last_of_day, [key, "_day"], "full")
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_held"))
    carried = carried.where("_held is not null")  # without a time, which sorts first

    events = events.withColumn("_held", F.col("_held").cast(dated.schema["_held"].dataType))
    for known in (dated, carried):
        events = events.unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_day").orderBy(time, F.col("_is_row").asc_nulls_first(), "_held")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("_held", F.last("_held", ignorenulls=True).over(so_far)).where("_is_row")
    return matched.select(*rows.columns, F.col(f"_held.{value}").alias(value))
