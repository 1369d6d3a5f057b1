"""Quicker ways between two places over chains of other routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.functions.rounding import rounded_ratio
from shipsight.functions.text import trim_lower
from shipsight.operators.entities import route_dimension

_MINUTES = "decimal(18,2)"


def route_legs(route_rows: DataFrame) -> DataFrame:
    """The distinct drivable legs: route_id, start_place, end_place, direct_min.

    A leg takes its travel time plus its route's mean traffic delay. Rows without a
    travel time, or within one place, are no legs.
    """
    mean = rounded_ratio(F.col("traffic_sum"), F.col("traffic_readings"), 2, num_scale=2).cast(_MINUTES)
    traffic = route_dimension(route_rows).select(F.col("route_id").alias("_route"), mean.alias("_traffic"))
    rows = route_rows.where(F.col("average_travel_time_min") > 0).select(
        "route_id",
        trim_lower(F.col("start_location")).alias("start_place"),
        trim_lower(F.col("end_location")).alias("end_place"),
        "average_travel_time_min",
    )
    delay = F.greatest(F.coalesce("_traffic", F.lit(0).cast(_MINUTES)), F.lit(0).cast(_MINUTES))
    legs = rows.where("start_place <> end_place").distinct().join(traffic, F.col("route_id") == F.col("_route"), "left")
    minutes = (F.col("average_travel_time_min") + delay).cast(_MINUTES)
    return legs.select("route_id", "start_place", "end_place", minutes.alias("direct_min")).distinct()


def quickest_paths(legs: DataFrame) -> DataFrame:
    """(start_place, end_place, best_min, places) of the quickest path between places that a leg links.

    Each round extends the paths found in the last one by a leg and keeps those
    that beat what is known. A path that already takes as long as the slowest leg
    from its start cannot improve any leg, so it is dropped; that leaves few rounds.
    """
    hops = legs.groupBy("start_place", "end_place").agg(F.min("direct_min").alias("minutes"))
    hops = hops.select(F.col("start_place").alias("via"), F.col("end_place").alias("next_place"), "minutes").checkpoint()
    limits = legs.groupBy("start_place").agg(F.max("direct_min").alias("slowest")).checkpoint()
    found = hops.select(
        F.col("via").alias("start_place"), F.col("next_place").alias("end_place"),
        F.col("minutes").alias("best_min"), F.array("via", "next_place").alias("places"), F.lit(0).alias("round"),
    )
    turn = 0
    while True:
        longer = (
            found.where(F.col("round") == turn)
            .join(hops, F.col("end_place") == F.col("via"))
            .join(limits, "start_place")
            .withColumn("total", (F.col("best_min") + F.col("minutes")).cast(_MINUTES))
            .where((F.col("total") < F.col("slowest")) & (F.col("next_place") != F.col("start_place")))
        )
        turn += 1
        extended = longer.select(
            "start_place", F.col("next_place").alias("end_place"), F.col("total").alias("best_min"),
            F.concat("places", F.array("next_place")).alias("places"), F.lit(turn).alias("round"),
        )
        best = F.min(F.struct("best_min", "round", "places")).alias("b")  # the earlier round wins a tie
        found = found.unionByName(extended).groupBy("start_place", "end_place").agg(best)
        found = found.select("start_place", "end_place", "b.best_min", "b.places", "b.round").checkpoint()
        if found.where(F.col("round") == turn).isEmpty():
            return found.drop("round")


def alternative_pathways(route_rows: DataFrame) -> DataFrame:
    """For every leg the quickest chain of legs between the same places, and the minutes it saves.

    ``path`` names the places on the way, joined by '->'. The leg itself is a chain
    of one, so ``saved_min`` is never negative.
    """
    legs = route_legs(route_rows).checkpoint()
    return legs.join(quickest_paths(legs), ["start_place", "end_place"]).select(
        "route_id",
        "start_place",
        "end_place",
        "direct_min",
        "best_min",
        (F.col("direct_min") - F.col("best_min")).cast(_MINUTES).alias("saved_min"),
        F.array_join("places", "->").alias("path"),
    )
