"""Near-duplicate documents by an exact Jaccard join over parity sketches of their shingles.

Two sets with a given similarity differ in at most d elements, where d follows
from their sizes. Elements are dealt into more than d parts by their hash, and the
hashes in each part are XORed: an element in both sets leaves no difference, so
similar sets agree in the parity of at least one part (pigeonhole), and only sets
that do are compared. Bit sketches of the parities, whose Hamming distance is at most
the number of differing elements, then rule out most of them: first 256 bits, then, for
larger sets, as many bits as the set has elements. The shingle sets themselves decide
about the few pairs left. No similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipsight.llm.common import join_groups, keep_documents, stored
from shipsight.llm.components import connected_components
from shipsight.llm.word_tokens import gather, split_words, text_slices
from shipsight.session import ship_package

#: Shingles are counted in this many buckets to learn which are common.
_COUNTERS = 1 << 16
_SKETCH = [f"sketch_{i}" for i in range(4)]


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles are similar when 100 * intersection >= percent * union."""

    width: int = 5
    percent: int = 80

    def difference(self, total: int) -> int:
        """Most elements in which similar sets of ``total`` elements together can differ."""
        return (100 - self.percent) * total // (100 + self.percent)

    def bands(self, size: int) -> list[int]:
        """Upper sizes of the bands in which a set of this size meets similar ones.

        A pair meets in the band of its larger set: a set's own, and the next
        where a larger similar set may lie.
        """
        top = 2
        while top < size:
            top = top * 8 // 5 + 1
        after = top * 8 // 5 + 1
        return [top, after] if 100 * size >= self.percent * (top + 1) else [top]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles in order, repeats included, and where each text's begin.

    A-Z are lowered. A text with fewer words than ``width`` has one shingle, all
    its words; one without words has none.
    """
    starts, codes, distinct = split_words(pc.ascii_lower(texts))
    words = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
    solid = (pc.binary_length(distinct).to_numpy(zero_copy_only=False) > 0)[codes]
    starts = np.concatenate([[0], np.cumsum(solid)])[starts]
    hashes = words[codes[solid]]
    count = np.diff(starts)
    shingles = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    at = gather(starts[:-1], shingles)
    end = np.repeat(starts[1:], shingles)
    mixed = np.zeros(len(at), np.uint64)
    for i in range(width):
        there = at + i < end
        word = np.where(there, hashes[np.where(there, at + i, 0)], np.uint64(i + 1)) if len(at) else mixed
        mixed = _mixed(mixed * np.uint64(3) + word)
    return np.concatenate([[0], np.cumsum(shingles)]), mixed


def part_keys(shingles: np.ndarray, common: np.ndarray, rule: Similarity) -> np.ndarray:
    """Keys of which similar sets share at least one, from a set's sorted shingle hashes.

    There are a third more parts than needed, so the set leaves out those that
    say least: all sets rank parts alike, by uncommon shingles and then by parity,
    and keep the best d + 1. Parts common to two similar sets outnumber those
    either leaves out, so the best common one is kept by both.
    """
    keys = []
    rare = np.concatenate([[0], np.cumsum(~common[shingles & np.uint64(_COUNTERS - 1)])])
    for top in rule.bands(len(shingles)):
        differ = rule.difference(2 * top)
        if not differ:
            continue  # only equal sets are similar here
        parts = differ + 1 + (differ + 2) // 3
        edges = np.searchsorted(
            (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64)
        )
        parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(shingles)])
        parity = parity[edges[1:]] ^ parity[edges[:-1]]
        best = np.lexsort((parity, -(rare[edges[1:]] - rare[edges[:-1]])))[: differ + 1]
        keys.append(_mixed(_mixed(parity[best] + np.uint64(top)) + best.astype(np.uint64)))
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    starts, hashes = shingle_hashes(texts, width)
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        yield np.unique(hashes[a:b])


def _set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set; n sets share a name by chance about n * n / 2**65 times."""
    return int(_mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None


def _parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of shingles falls on each of so many bits, in 64-bit words."""
    found = np.bincount(((shingles >> np.uint64(20)) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(found.astype(np.uint8)).view(np.int64)


def _sketches(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """A set's short sketch, and for sets too large for it one of at least a bit per shingle."""
    size = len(shingles)
    return _parities(shingles, 64 * len(_SKETCH)), _parities(shingles, 1 << size.bit_length()) if size > 256 else None


def _document_sets(docs: DataFrame, rule: Similarity) -> tuple[DataFrame, np.ndarray]:
    """Per document its shingle set's name, size and sketches; which shingle buckets are common in the corpus."""
    names = ["doc_id", "text_hash", "set", "n_shingles", *_SKETCH, "fine", "bucket"]
    types = [*[pa.int64()] * (4 + len(_SKETCH)), pa.list_(pa.int64()), pa.int32()]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in text_slices(batches, "text"):
            ids, sizes, short, fine = [], [], [], []
            for shingles in _sets(batch["text"], rule.width):
                ids.append(_set_id(shingles))
                sizes.append(len(shingles))
                sketch, larger = _sketches(shingles)
                short.append(sketch)
                fine.append(larger)
                np.add.at(counts, (shingles & np.uint64(_COUNTERS - 1)).astype(np.int64), 1)
            columns = [batch["doc_id"], batch["text_hash"], ids, sizes, *np.stack(short, axis=1), fine, [None] * len(ids)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        used = np.flatnonzero(counts)
        columns = [pa.nulls(len(used), t) for t in types]
        columns[names.index("n_shingles")], columns[-1] = pa.array(counts[used]), pa.array(used, pa.int32())
        yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.withColumn("text_hash", F.xxhash64("text"))
    schema = ", ".join(f"{n} {'array<long>' if n == 'fine' else 'int' if n == 'bucket' else 'long'}" for n in names)
    rows = stored(texts.mapInArrow(describe, schema), "shingle_sets")
    totals = rows.where("bucket is not null").groupBy("bucket").agg(F.sum("n_shingles")).collect()  # _COUNTERS rows at most
    counts = np.zeros(_COUNTERS, np.int64)
    for bucket, total in totals:
        counts[bucket] = total
    return rows.where("bucket is null").drop("bucket"), counts > 4 * counts.mean()


def _shared_keys(docs: DataFrame, common: np.ndarray, rule: Similarity) -> DataFrame:
    """(key, set) for the part keys that different sets share."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task give their keys once
        for batch in text_slices(batches, "text"):
            ids, keys = [], []
            for shingles in _sets(batch["text"], rule.width):
                name = _set_id(shingles)
                if name is not None and name not in seen:
                    seen.add(name)
                    ids.append(name)
                    keys.append(part_keys(shingles, common, rule))
            ends = np.cumsum([0, *map(len, keys)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists], ["set", "keys"])

    keyed = docs.select("text").mapInArrow(emit, "set long, keys array<long>").select("set", F.explode("keys").alias("key"))
    same = Window.partitionBy("key")
    ranged = keyed.withColumn("low", F.min("set").over(same)).withColumn("high", F.max("set").over(same))
    return ranged.where("low < high").select("key", "set").distinct()


def _shingles(docs: DataFrame, holders: DataFrame, rule: Similarity) -> DataFrame:
    """The shingles of some sets, each from a document that has it: the row's doc_id and text hash name it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = list(_sets(batch["text"], rule.width))
            ends = np.cumsum([0, *map(len, found)])
            values = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch["set"], lists], ["set", "shingles"])

    holders = holders.select("set", F.col("holder.doc_id").alias("held_by"), F.col("holder.text_hash").alias("held_hash"))
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(
        holders, F.col("doc_id").eqNullSafe(F.col("held_by")) & (F.col("text_hash") == F.col("held_hash"))
    )
    return texts.select("set", "text").mapInArrow(read, "set long, shingles array<long>").dropDuplicates(["set"])


def _may_be_similar(rule: Similarity) -> Column:
    """Whether sets a and b pass by size and by the Hamming distance of their sketches."""
    total = F.col("a_size") + F.col("b_size")
    apart = sum((F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in _SKETCH), F.lit(0))
    return (apart * (100 + rule.percent) <= (100 - rule.percent) * total) & (
        F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * rule.percent
    )


def _side(table: DataFrame, side: str) -> DataFrame:
    return table.select(*[F.col(c).alias(c if c == "key" else side if c == "set" else f"{side}_{c}") for c in table.columns])


def _halved(sketch: Column) -> Column:
    """A sketch of half as many bits, from the sketch alone."""
    half = (F.size(sketch) / 2).cast("int")
    return F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _apart(a: Column, b: Column) -> Column:
    """Hamming distance of two larger sketches; similar sets have as many bits, or one has twice as many."""
    a, b = F.when(F.size(a) > F.size(b), _halved(a)).otherwise(a), F.when(F.size(b) > F.size(a), _halved(b)).otherwise(b)
    different = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(different, F.lit(0), lambda total, n: total + n)


def _merged_keys(placed: DataFrame) -> DataFrame:
    """Put the keys of one main component together where that leaves fewer pairs to compare.

    Copies of one text meet at every key that their changes left alone. Of ``placed``, with
    the columns key, set, component and main, no two sets that share a key are parted.
    """
    outside = F.sum((F.col("component") != F.col("main")).cast("long"))
    pairs = (F.count("*") * outside).cast("double")
    apart = placed.groupBy("main", "key").agg(pairs.alias("pairs")).groupBy("main").agg(F.sum("pairs").alias("apart"))
    together = placed.select("main", "set", "component").distinct().groupBy("main").agg(pairs.alias("together"))
    merged = apart.join(together, "main").where("together < apart").select("main", F.lit(True).alias("merged"))
    key = F.when(F.col("merged"), F.col("main")).otherwise(F.col("key"))
    return placed.join(merged, "main", "left").withColumn("key", key).drop("merged").distinct()


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar. Shingles are read only for pairs that all sketches allow."""
    fine = sets.select("set", "size", "fine")
    sketched = pairs.join(_side(fine, "a"), "a").join(_side(fine, "b"), "b")
    allowed = (100 - rule.percent) * (F.col("a_size") + F.col("b_size"))
    near = F.coalesce((100 + rule.percent) * _apart(F.col("a_fine"), F.col("b_fine")) <= allowed, F.lit(True))
    likely = stored(sketched.where(near).select("a", "b"), "likely_pairs")

    named = likely.select(F.col("a").alias("set")).union(likely.select("b")).distinct()
    shingles = stored(_shingles(docs, sets.join(named, "set", "left_semi"), rule), "candidate_shingles")
    both = likely.join(_side(shingles, "a"), "a").join(_side(shingles, "b"), "b")
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - shared
    return stored(both.where(100 * shared >= rule.percent * union).select("a", "b"), "similar_pairs")


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Link similar documents and name each one's component.

    Returns one row per input row: doc_id, n_shingles (distinct shingles),
    component_id (smallest doc_id reachable by links, itself included). Equal sets
    are linked. NULL or blank text has no shingles and no links. A NULL doc_id
    takes the component of the documents it is linked with. Rows that share a doc_id
    are compared by their own texts. An empty table gives an empty result; other
    columns are ignored.

    Large groups are not expanded into pairs. Sets that share a key are first
    compared with one of them, the text with most copies, then with the one that has
    most links. Only those left outside its component are compared with the others,
    and where one cluster's sets meet at many keys, once for the cluster.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    documents, common = _document_sets(docs, rule)
    sets = documents.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("size"),
        F.min(F.struct("doc_id", "text_hash")).alias("holder"),
        *[F.first(s).alias(s) for s in [*_SKETCH, "fine"]],
    )
    sets = stored(sets, "distinct_sets")
    documents = documents.select("doc_id", "set", "n_shingles")
    sketches = sets.select("set", "size", *_SKETCH)
    members = stored(_shared_keys(docs, common, rule), "shared_keys")

    def centred(members: DataFrame, weights: DataFrame) -> DataFrame:
        """Each key's heaviest set, and how many sets have the key."""
        weighed = members.join(weights, "set", "left")
        found = weighed.groupBy("key").agg(F.max(F.struct("weight", "set")).getField("set").alias("centre"), F.count("*").alias("members"))
        return stored(found, "key_centres")

    def located(members: DataFrame, links: DataFrame) -> DataFrame:
        """The members' components."""
        groups = connected_components(links).withColumnRenamed("node", "set")
        return members.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))

    def linked_to_centre(members: DataFrame, centre: DataFrame) -> DataFrame:
        pairs = members.join(centre, "key").where("set <> centre").select(F.col("centre").alias("a"), F.col("set").alias("b"))
        pairs = pairs.distinct().join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b").where(_may_be_similar(rule))
        return _links(pairs.select("a", "b"), docs, sets, rule)

    centre = centred(members, sets.select("set", F.col("copies").alias("weight")))
    links = linked_to_centre(members, centre)

    # A key of two sets is settled. Elsewhere the set with most links so far, often the original of its copies, is next.
    members = members.join(centre.where("members > 2").select("key"), "key")
    placed = stored(located(members, links), "placed_keys")
    degrees = links.select(F.col("a").alias("set")).union(links.select("b")).groupBy("set").agg(F.count("*").alias("weight"))
    centre = centred(placed.select("key", "set"), degrees).drop("members")
    main = placed.join(centre.withColumnRenamed("centre", "set"), ["key", "set"]).select("key", F.col("component").alias("main"))
    outside = placed.join(main, "key").where("component <> main")
    links = stored(links.union(linked_to_centre(outside.select("key", "set"), centre)), "similar_pairs")

    # What is still outside the centre's component is compared with all others of the key or of the cluster's keys.
    placed = located(members, links).join(centre, "key")
    main = placed.where("set = centre").select("key", F.col("component").alias("main"))
    placed = stored(placed.where("set <> centre").drop("centre").join(main, "key"), "placed_keys")
    placed = stored(_merged_keys(placed).join(sketches, "set"), "placed_keys")
    rest = _side(placed.where("component <> main"), "a").join(_side(placed, "b"), "key").where(
        (F.col("a_component") != F.col("b_component"))
        & ((F.col("b_component") == F.col("a_main")) | (F.col("a") < F.col("b")))
        & _may_be_similar(rule)
    )
    more = _links(rest.select("a", "b").distinct(), docs, sets, rule)
    linked = connected_components(links.union(more)).withColumnRenamed("node", "set")

    homes = sets.where("copies > 1").select("set").union(linked.select("set")).distinct()
    homes = homes.join(sets.select("set", "doc_id"), "set").join(linked, "set", "left")
    homes = stored(homes.select("set", F.coalesce("component", "set").alias("component"), "doc_id"), "set_components")
    least = homes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    homes = join_groups(homes, least, "component", "set").select("set", "component_id")
    return join_groups(documents, homes, "set", "doc_id").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest doc_id; all columns stay."""
    found = near_duplicates(docs, rule)
    return keep_documents(docs, found.where("doc_id <=> component_id").select("doc_id").distinct())
