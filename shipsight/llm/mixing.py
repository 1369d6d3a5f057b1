"""Mixing document sources to target weights by Sainte-Laguë apportionment.

The mix is counted in blocks of equal token count. Blocks go to sources by the
highest quotients (target / 1, target / 3, target / 5, ...), then to the shards of
each source in the same way, so every shard has a whole number of blocks to give.
A shard fills its quota from its documents in a seeded random order, starting
again when the quota exceeds what it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipsight.llm.common import count_words, stored


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeat: int) -> DataFrame:
    """Add each source's target to (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and share
    the total size by them. A target stops at ``max_repeat`` times its source's
    size and the excess is shared among the rest by weight. Filling up the
    sources in order of size per weight gives that end state at once: the common
    rate is the highest one seen on the way. The table has a row per source, so
    its windows run in one task.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    cap = F.lit(max_repeat) * F.col("source_size")
    before = everything.orderBy(F.col("fill"), "place").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn"))
    placed = sources.withColumn("place", F.row_number().over(by_name))
    weighted = placed.withColumn("turn", F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).withColumn("weight", weight)
    filled = weighted.withColumn("fill", cap / F.col("weight"))
    left_size = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = filled.withColumn("rate_here", left_size / left_weight)
    rate = F.max("rate_here").over(everything)
    return rated.select(
        "source", "source_size", F.least(cap.cast("double"), F.col("weight") * rate).alias("target")
    )


def apportion(rows: DataFrame, group: str, key: Column, share: str, seats: str) -> DataFrame:
    """Give each row whole seats, by highest quotients share / (2k + 1) within its group.

    ``seats`` holds the group's total. With n rows in a group, a row's result is
    within n/2 times its part of the total, plus one half, of the exact proportion, so only
    the quotients in that range are compared: about 4 n in all, however many
    seats there are. Returns the rows with the column ``quota``.
    """
    whole = Window.partitionBy(group)
    part = F.coalesce(F.try_divide(F.col(share), F.sum(share).over(whole)), F.lit(0.0))
    spread = F.col("_part") * F.count("*").over(whole) / 2 + 0.5
    ranged = (
        rows.withColumn("_part", part)
        .withColumn("_low", F.greatest(F.lit(0), F.ceil(F.col(seats) * F.col("_part") - spread) - 1))
        .withColumn("_high", F.floor(F.col(seats) * F.col("_part") + spread) + 1)
        .withColumn("_open", F.col(seats) - F.sum("_low").over(whole))
        .withColumn("_key", key)
    )
    quotients = ranged.select(
        group, "_key", "_open", F.col(share), F.explode(F.sequence("_low", "_high")).alias("_k")
    ).withColumn("_quotient", F.col(share) / (2 * F.col("_k") + 1))
    best = Window.partitionBy(group).orderBy(F.desc("_quotient"), "_key", "_k")
    won = (
        quotients.withColumn("_rank", F.row_number().over(best))
        .groupBy(group, "_key")
        .agg(F.sum((F.col("_rank") <= F.col("_open")).cast("long")).alias("_won"))
    )
    joined = ranged.join(won, [group, "_key"])
    return joined.withColumn("quota", F.col("_low") + F.col("_won")).drop(
        "_part", "_low", "_high", "_open", "_key", "_won"
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeat: int = 3,
    block_tokens: int = 64,
    shard_tokens: int = 1 << 20,
    seed: int = 17,
) -> DataFrame:
    """Choose how many words of every document the mix takes.

    Returns one row per input row: doc_id, size (words), source, source_size,
    target (words the source should give), taken (words the mix takes from this
    document, repeats counted). The taken words of a source are within a few
    blocks of its target, and no document gives more than ``max_repeat`` times
    its size. NULL text has no words and gives none; rows without a source form
    a source of their own. Rows that share a doc_id are mixed as separate
    documents. An empty table gives an empty result; other columns are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document_sizes")
    per_source = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat
    ).withColumn("source_no", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())))
    total = F.sum("target").over(Window.partitionBy(F.lit(0)))
    blocks = per_source.withColumn("mix", F.lit(0)).withColumn("blocks", F.round(total / block_tokens).cast("long"))
    sources = apportion(blocks, "mix", F.col("source_no"), "target", "blocks").select(
        "source", "source_no", "source_size", "target", F.col("quota").alias("source_blocks"),
        F.greatest(F.ceil(F.col("source_size") / shard_tokens), F.lit(1)).alias("shards"),
    )
    sources = stored(sources, "source_quotas")

    name = sources.withColumnRenamed("source", "_source")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = sizes.join(name, sizes["source"].eqNullSafe(name["_source"])).select(
        "doc_id", "source", "size", "source_no", "source_size", "target", "source_blocks",
        draw.alias("draw"), F.pmod(draw, F.col("shards")).alias("shard"),
    )
    per_shard = dealt.groupBy("source_no", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks")
    )
    quotas = apportion(per_shard, "source_no", F.col("shard"), "shard_size", "source_blocks").select(
        "source_no", "shard", "shard_size",
        F.least(F.col("quota") * block_tokens, F.col("shard_size") * max_repeat).alias("give"),
    )
    order = Window.partitionBy("source_no", "shard").orderBy("draw", "doc_id", "size")
    until = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rounds = F.coalesce(F.try_divide(F.col("give"), F.col("shard_size")), F.lit(0)).cast("long")
    rest = F.col("give") - rounds * F.col("shard_size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("until") - F.col("size"))))
    return (
        dealt.withColumn("until", until)
        .join(quotas, ["source_no", "shard"])
        .select(
            "doc_id", "size", "source", "source_size", "target",
            (rounds * F.col("size") + partly).cast("long").alias("taken"),
        )
    )


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it, to the nearest whole copy.

    Documents without words carry no weight in the mix and stay once. All
    columns stay.
    """
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    name = "_copies"
    while name in docs.columns:
        name += "_"
    chosen = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max(copies).alias(name))
    chosen = chosen.where(F.col(name) > 0)
    repeated = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_mixed_id"]))
    return repeated.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(name))).alias(name)).drop(name)
