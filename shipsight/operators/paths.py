"""Parcels that left the usual sequence of checkpoint stages.

Orders that took the same stages are merged into one path with a count, and the paths
into a tree: every beginning of a path is a node, and counts say where parcels went
from there. Where only a few of those that reached a node went on to some stage, they
departed from the usual way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipsight.functions import sql_text as _q
from shipsight.functions.rounding import percentage
from shipsight.functions.text import trim_lower
from shipsight.operators.entities import parse_checkpoint_times

#: Stages of a path that are looked at together; longer paths go on in further rounds.
_STAGES_PER_ROUND = 12


def order_stages(events: DataFrame) -> DataFrame:
    """(order_id, step, stage): each order's stages by time, numbered from 1, direct repeats counted once.

    Steps are numbered within a day and added to those of earlier days, so the
    busiest order isn't sorted in one task. Copies of a scan are direct repeats too.
    """
    stage = trim_lower(F.split("checkpoint", " - ", 2)[0])
    timed = parse_checkpoint_times(events).where("checkpoint_time is not null")
    scans = timed.select("order_id", F.col("checkpoint_time").alias("time"), stage.alias("stage"))
    # The join below asks for both; said here, Spark uses the same shuffle for both of its sides.
    scans = scans.withColumn("day", F.to_date("time")).where("order_id is not null and day is not null")

    in_day = Window.partitionBy("order_id", "day").orderBy("time", "stage")
    scans = scans.withColumn("previous", F.lag("stage").over(in_day))
    moved = F.col("previous").isNotNull() & (F.col("previous") != F.col("stage"))
    place = F.struct("time", "stage")
    days = scans.groupBy("order_id", "day").agg(
        F.count_if(moved).alias("moves"), F.min(place).alias("first"), F.max(place).alias("last")
    )
    by_day = Window.partitionBy("order_id").orderBy("day")
    came = F.coalesce(F.lag("last.stage").over(by_day) != F.col("first.stage"), F.lit(True)).cast("int")
    days = days.withColumn("came", came)
    earlier = F.sum(F.col("moves") + F.col("came")).over(by_day) - F.col("moves") - F.col("came")
    days = days.select("order_id", "day", "came", earlier.alias("earlier"))

    is_step = F.when(F.col("previous").isNull(), F.col("came")).otherwise(moved.cast("int"))
    steps = scans.join(days, ["order_id", "day"]).withColumn("is_step", is_step)
    step = (F.col("earlier") + F.sum("is_step").over(in_day)).cast("int")
    return steps.withColumn("step", step).where("is_step = 1").select("order_id", "step", "stage")


def _departures(paths: DataFrame, percent: int) -> DataFrame:
    """For each path (start, stages, orders) that departs, the first place where it does."""
    nodes = paths.select("*", F.posexplode("stages").alias("at", "stage"))
    nodes = nodes.withColumn("before", F.concat("start", F.slice("stages", F.lit(1), F.col("at"))))
    edges = nodes.groupBy("before", "stage").agg(F.sum("orders").alias("went"))
    node = Window.partitionBy("before")
    usual = F.first("stage").over(node.orderBy(F.desc("went"), "stage"))
    edges = edges.withColumns({"all": F.sum("went").over(node), "usual": usual})
    rare = edges.where(F.col("went") * 100 < F.col("all") * percent)
    found = nodes.join(rare, ["before", "stage"]).groupBy("start", "stages")
    return found.agg(F.min(F.struct("at", "before", "stage", "went", "all", "usual")).alias("found"))


def checkpoint_path_departures(events: DataFrame, percent: int = 5) -> DataFrame:
    """Orders that went where under ``percent`` of the orders with the same stages before went, at their first such step.

    Scans without a time are left out. The checkpoint folder must be set: the stages are stored there.
    """
    steps = order_stages(events).checkpoint()
    going, results, seen = None, [], 0
    while True:
        window = steps.where(F.col("step").between(seen + 1, seen + _STAGES_PER_ROUND))
        stages = F.transform(F.array_sort(F.collect_list(F.struct("step", "stage"))), lambda s: s["stage"])
        taken = window.groupBy("order_id").agg(stages.alias("stages"))
        if going is None:  # every order has a first step
            taken = taken.withColumn("start", F.array().cast("array<string>"))
        else:
            taken = going.join(taken, "order_id")
        taken = taken.checkpoint()  # else the steps are shuffled again for each of its uses below
        paths = taken.groupBy("start", "stages").agg(F.count("*").alias("orders")).checkpoint()
        departed = _departures(paths, percent)
        results.append(taken.join(departed, ["start", "stages"]).select("order_id", "found"))

        # A stage can only be rare among more than 100 / percent orders.
        seen += _STAGES_PER_ROUND
        busy = paths.where((F.size("stages") == _STAGES_PER_ROUND) & (F.col("orders") * percent > 100))
        busy = busy.join(departed, ["start", "stages"], "left_anti").select("start", "stages")
        going = taken.join(busy, ["start", "stages"]).select("order_id", F.concat("start", "stages").alias("start")).checkpoint()
        if going.isEmpty():
            break
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select(
        "order_id",
        (F.size("found.before") + 1).alias("step"),
        F.array_join("found.before", "->").alias("path_before"),
        "found.stage",
        percentage(F.col("found.went"), F.col("found.all")).alias("stage_pct"),
        F.col("found.usual").alias("usual_stage"),
    )


# Reference SQL (DuckDB over the raw tables).

CHECKPOINT_PATH_DEPARTURES_SQL = _q.with_ctes(
    f"""timed AS (SELECT DISTINCT order_id, lower(trim(split_part(checkpoint, ' - ', 1))) AS stage,
  {_q.parse_timestamp('checkpoint_time')} AS t FROM shipment_events)""",
    """moves AS (SELECT *, lag(stage) OVER (PARTITION BY order_id ORDER BY t, stage) AS previous FROM timed WHERE t IS NOT NULL)""",
    """steps AS (SELECT order_id, stage, row_number() OVER o AS step,
  coalesce(string_agg(stage, '->') OVER (PARTITION BY order_id ORDER BY t, stage ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS path_before
  FROM moves WHERE previous IS DISTINCT FROM stage WINDOW o AS (PARTITION BY order_id ORDER BY t, stage))""",
    "edges AS (SELECT path_before, stage, count(*) AS went FROM steps GROUP BY ALL)",
    """nodes AS (SELECT *, sum(went) OVER (PARTITION BY path_before) AS reached,
  first(stage) OVER (PARTITION BY path_before ORDER BY went DESC, stage) AS usual_stage FROM edges)""",
    body=f"""SELECT order_id, CAST(step AS INTEGER) AS step, path_before, stage, {_q.pct('went', 'reached')} AS stage_pct, usual_stage
FROM steps JOIN nodes USING (path_before, stage) WHERE 100 * went < 5 * reached
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY step) = 1""",
)
