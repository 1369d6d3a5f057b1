"""Which sources of a language write differently, and by which words.

Term frequencies are compared between each source, the other sources of its language
and the language as a whole. Terms travel as 64-bit digests. Every task writes its
counts to a table that also holds the terms' text; the digests alone are
shuffled and summed. Text is read again only for digests that are frequent enough to
count, where the least and greatest text tell whether a digest stands for one term.
Digests that stand for several are split by their text.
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

from shipsight.llm.common import stored
from shipsight.llm.word_tokens import split_words, text_slices
from shipsight.session import ship_package

#: A task merges its counts when it holds this many, and writes them out if as many remain.
_HELD = 2_000_000
#: Up to so many digests, some 30 MB, are sent to every executor to pick their text; beyond it both sides are shuffled.
_BROADCAST_DIGESTS = 1_000_000
#: Kept terms that are compared between all sources in one task.
_TERMS_PER_TASK = 2000
_TERM = ["digest", "split"]


@dataclass(frozen=True)
class Audit:
    """Terms count if ``least_documents`` of a language have them; ``top_terms`` are listed per source."""

    least_documents: int = 30
    top_terms: int = 50
    #: Added to every count, so that a term that a source lacks doesn't divide by zero.
    smoothing: int = 5
    #: Frequencies are whole numbers of this fraction.
    unit: int = 1_000_000_000
    #: Bits of the terms' digests.
    digest_bits: int = 64


def _term_bytes() -> np.ndarray:
    """What each byte becomes before the text is split: A-Z small, a-z and all of non-ASCII letters kept, else a blank."""
    table = np.full(256, ord(" "), np.uint8)
    table[128:] = np.arange(128, 256)
    small = np.arange(ord("a"), ord("z") + 1)
    table[small] = table[small - 32] = small
    return table


_BYTES = _term_bytes()


def _only_terms(texts: pa.Array) -> pa.Array:
    """The texts with their terms in small letters, separated by blanks."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(_BYTES[raw])).cast(pa.string())


def _slice_counts(batch: pa.RecordBatch, groups: dict[tuple[str, str], int]) -> pa.Table:
    """(group, term, n, docs) of some documents; ``groups`` numbers the (lang, source) pairs seen so far."""
    starts, codes, distinct = split_words(_only_terms(batch["text"]))
    solid = (pc.binary_length(distinct).to_numpy(zero_copy_only=False) > 0)[codes]
    own = [groups.setdefault(pair, len(groups)) for pair in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())]
    width = max(len(distinct), 1)
    in_document = np.repeat(np.arange(len(own)), np.diff(starts)) * width + codes
    in_document, n = np.unique(in_document[solid], return_counts=True)
    in_group = np.array(own, np.int64)[in_document // width] * width + in_document % width
    in_group, place = np.unique(in_group, return_inverse=True)
    return pa.table(
        {
            "group": in_group // width,
            "term": distinct.take(pa.array(in_group % width)),
            "n": np.bincount(place, n, len(in_group)).astype(np.int64),
            "docs": np.bincount(place, minlength=len(in_group)).astype(np.int64),
        }
    )


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select(["group", "term", "n_sum", "docs_sum"]).rename_columns(["group", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term, as every task counted them: lang, source, term, n, docs."""

    def rows(counts: pa.Table, groups: dict[tuple[str, str], int]) -> Iterator[pa.RecordBatch]:
        langs, sources = (pa.array(part, pa.string()) for part in zip(*groups))
        named = {"lang": langs.take(counts["group"]), "source": sources.take(counts["group"])}
        yield from pa.table(named | {c: counts[c] for c in ("term", "n", "docs")}).to_batches(max_chunksize=100_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        held: list[pa.Table] = []
        for batch in text_slices(batches, "text"):
            held.append(_slice_counts(batch, groups))
            if sum(map(len, held)) > _HELD:
                held = [_merged(held)]
                if len(held[0]) > _HELD // 2:
                    yield from rows(held.pop(), groups)
        if held:
            yield from rows(_merged(held), groups)

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _frequent(counts: DataFrame, term: list[str], least_documents: int) -> DataFrame:
    """Counts per source of the terms that enough documents of the language have, with the language's count."""
    merged = counts.repartition("lang", *term).groupBy("lang", "source", *term)
    merged = merged.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", *term)
    merged = merged.withColumns({"lang_n": F.sum("n").over(everywhere), "docs": F.sum("docs").over(everywhere)})
    return merged.where(F.col("docs") >= least_documents).drop("docs")


def _kept_terms(partial: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the frequent terms per source, and the terms' text.

    A term is named by ``digest`` and ``split``; ``split`` is empty unless the digest
    stands for several terms. A digest has at least as many documents as any of its
    terms, so text is looked up for frequent digests alone.
    """
    counts = stored(_frequent(partial.drop("term"), ["digest"], least_documents), "frequent_digests")
    digests = stored(counts.select("digest").distinct(), "kept_digests")
    wanted = F.broadcast(digests) if digests.count() <= _BROADCAST_DIGESTS else digests
    texts = partial.select("digest", "term").join(wanted, "digest", "left_semi").groupBy("digest")
    texts = stored(texts.agg(F.min("term").alias("low"), F.max("term").alias("high")), "term_texts")
    # Among n distinct terms about n * n / 2**65 share a 64-bit digest, so this side stays tiny.
    shared = F.broadcast(texts.where("low < high").select("digest"))
    split = partial.join(shared, "digest").withColumnRenamed("term", "split")
    own = counts.join(shared, "digest", "left_anti").withColumn("split", F.lit(""))
    kept = own.unionByName(_frequent(split, _TERM, least_documents))
    return kept, texts.where("low = high").select("digest", F.col("low").alias("term"))


def _frequency(n: Column, total: Column, terms: Column, audit: Audit) -> Column:
    """Smoothed share of a term in whole units, exact for any count."""
    wide = "decimal(38,0)"
    above = ((n + audit.smoothing).cast("decimal(25,0)") * F.lit(audit.unit).cast("decimal(12,0)")).cast(wide)
    return (F.call_function("div", above, (total + audit.smoothing * terms).cast(wide)) + 1).cast("long")


def _distances(frequencies: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources of a language over some terms.

    Rows without a digest give each source's frequency for terms that it lacks.
    """
    lacks = frequencies["digest"].isna()
    sources = frequencies[lacks]
    present = frequencies[~lacks]
    row = pd.Index(sources["source"]).get_indexer(present["source"])
    column = present.groupby(_TERM).ngroup().to_numpy()
    table = np.repeat(sources["p"].to_numpy(np.int64)[:, None], column.max() + 1 if len(column) else 0, axis=1)
    table[row, column] = present["p"].to_numpy(np.int64)
    apart = np.stack([np.abs(table - one).sum(axis=1) for one in table])
    names = sources["source"].to_numpy()
    return pd.DataFrame(
        {
            "lang": sources["lang"].iloc[0],
            "source": np.repeat(names, len(names)),
            "item": np.tile(names, len(names)),
            "value": apart.ravel(),
        }
    )


def source_divergence(docs: DataFrame, audit: Audit = Audit()) -> DataFrame:
    """Compare the term frequencies of every source with its language.

    Terms are runs of letters A-Z in either case and non-ASCII characters. Returns
    lang, source, part, item, value, rank. Part ``pair`` ranks the other sources of the
    language by the summed difference of all frequencies; part ``term`` lists the terms
    that the source uses more than its language, by how much more. Ties go by item in
    byte order.

    NULL text, lang and source count as empty. A source without terms is compared by
    its smoothed frequencies. A language without frequent terms has pairs of value 0.
    An empty table gives an empty result; doc_id and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    partial = stored(count_terms(docs), "task_term_counts")
    partial = partial.withColumn("digest", F.shiftrightunsigned(F.xxhash64("term"), 64 - audit.digest_bits))
    counts, texts = _kept_terms(partial, audit.least_documents)
    counts = stored(counts, "kept_term_counts")

    per_term = counts.groupBy("lang", *_TERM).agg(F.first("lang_n").alias("n"))
    langs = per_term.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = stored(sources.fillna(0), "source_totals")

    terms = F.col("terms")
    rated = counts.join(sources, ["lang", "source"]).withColumn("p", _frequency(F.col("n"), F.col("total"), terms, audit))
    parts = F.ceil(terms / _TERMS_PER_TASK)
    lacking = sources.where("terms > 0").select(
        "lang",
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
        "source",
        F.lit(None).cast("long").alias("digest"),
        F.lit("").alias("split"),
        _frequency(F.lit(0), F.col("total"), terms, audit).alias("p"),
    )
    dealt = rated.select("lang", F.pmod(F.xxhash64(*_TERM), parts).alias("part"), "source", *_TERM, "p").unionByName(lacking)
    apart = dealt.groupBy("lang", "part").applyInPandas(_distances, "lang string, source string, item string, value long")
    apart = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
    pairs = pairs.where("source <> item").join(apart, ["lang", "source", "item"], "left").fillna(0, ["value"])

    above = rated.withColumn("value", F.col("p") - _frequency(F.col("lang_n"), F.col("lang_total"), terms, audit))
    here = Window.partitionBy("lang", "source")
    # Ties at the last place stay until their text decides.
    likely = above.where("value > 0").withColumn("place", F.rank().over(here.orderBy(F.desc("value"))))
    likely = likely.where(F.col("place") <= audit.top_terms).join(texts, "digest", "left")
    named = likely.select("lang", "source", F.coalesce("term", "split").alias("item"), "value")

    in_order = F.row_number().over(here.orderBy(F.desc("value"), "item"))
    found = named.withColumn("rank", in_order).where(F.col("rank") <= audit.top_terms).withColumn("part", F.lit("term"))
    ranked = pairs.withColumn("rank", in_order).withColumn("part", F.lit("pair")).unionByName(found)
    return ranked.select("lang", "source", "part", "item", "value", "rank")
