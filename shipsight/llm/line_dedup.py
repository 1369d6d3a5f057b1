"""Repeated runs of lines, found by prefix doubling over line identifiers.

Every line becomes an identifier, and a document a sequence of them. Positions
are named by the line that starts there, then by the next 2, 4, 8, ... lines: a name
of twice the length joins two names. Positions with equal names form an interval of
the corpus's suffix array whose common prefix is at least that long, so only
positions that still share a name go on to the next round.

A run counts as repeated from a number of words on. Whether a common prefix
reaches it is decided exactly: the shortest spans of lines with that many words are
named by two names that overlap, and a span is a copy when the same span starts
anywhere before it. All copied spans together cover just the lines of all maximal
repeated runs that are long enough, so doubling ends at the length of a span.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipsight.llm.common import count_words, join_groups, let, stored


def _digest(*parts: Column) -> Column:
    """128 bits that stand for a line or for joined names."""
    return F.unhex(F.md5(F.concat(*parts)))


def _repeated(starts: DataFrame) -> DataFrame:
    """Rows whose name occurs elsewhere, with ``later`` where it also starts at an earlier position."""
    place = F.struct("doc_id", "row", "pos")
    groups = starts.groupBy("name").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    found = join_groups(starts, groups, "name", "row").where("copies is not null")
    later = (F.col("first.row") != F.col("row")) | (F.col("first.pos") != F.col("pos"))
    return found.select(*starts.columns, later.alias("later"))


def _reach(words: Column, least_words: int) -> Column:
    """How many of these lines it takes to have ``least_words`` words, and their words."""
    none = F.struct(F.lit(0).alias("lines"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        words, none,
        lambda sum, w: F.when(sum["words"] >= least_words, sum).otherwise(
            F.struct((sum["lines"] + 1).alias("lines"), (sum["words"] + w).alias("words"))
        ),
    )


def _spans(lines: Column, least_words: int) -> Column:
    """``lines``, each with the shortest spans of ``least_words`` words that start or end there.

    A span has no line to spare at one of its ends. Single lines are left out.
    """

    def span(first: Column, count: Column) -> Column:
        return F.struct(
            first.cast("int").alias("pos"), count.cast("int").alias("length"),
            F.get(lines, first)["line_no"].alias("first_line"), F.get(lines, first + count - 1)["line_no"].alias("last_line"),
        )

    def around(words: Column, i: Column) -> Column:
        before = F.reverse(F.slice(words, F.greatest(i + 2 - least_words, F.lit(1)), F.least(i + 1, F.lit(least_words))))
        ahead = let(
            _reach(F.slice(words, i + 1, F.lit(least_words)), least_words),
            lambda r: F.when(r["words"] >= least_words, span(i, r["lines"])),
        )
        # A span that needs its last line is already listed where it starts.
        behind = let(
            _reach(before, least_words),
            lambda r: F.when(r["words"] - F.get(words, i) >= least_words, span(i + 1 - r["lines"], r["lines"])),
        )
        return F.array_compact(F.array(ahead, behind))

    return let(
        F.transform(lines, lambda x: x["words"]),
        lambda words: F.transform(
            lines, lambda x, i: x.withField("spans", F.when(x["words"] < least_words, around(words, i)))
        ),
    )


def copied_spans(lines: DataFrame, least_words: int, many_documents: int) -> DataFrame:
    """Spans of lines that occurred before: row, pos, end, first_line, last_line.

    ``lines`` has doc_id, row (one per document), pos (from 0 without gaps), line_no,
    name, words, has_letters and spans. Spans of at least ``least_words`` words are
    copies when they start anywhere earlier; single shorter lines with letters
    when at least ``many_documents`` documents hold them.
    """
    level = stored(_repeated(lines.drop("spans")), "line_runs")
    common = level.groupBy("name").agg(F.count_distinct("row").alias("documents")).where(F.col("documents") >= many_documents)
    single = join_groups(level.where("later"), common, "name", "row").where(
        (F.col("words") >= least_words) | (F.col("documents").isNotNull() & F.col("has_letters"))
    )
    found = [single.select("row", "pos", F.col("pos").alias("end"), F.col("line_no").alias("first_line"), F.col("line_no").alias("last_line"))]
    spans = stored(lines.select("doc_id", "row", F.inline("spans")), "line_spans")
    level, depth = level.select("doc_id", "row", "pos", "name"), 2
    while depth <= least_words:
        ahead = level.select("row", (F.col("pos") - depth // 2).alias("pos"), F.col("name").alias("next"))
        longer = level.join(ahead, ["row", "pos"]).select("doc_id", "row", "pos", _digest("name", "next").alias("name"))
        level = stored(_repeated(longer).drop("later"), "line_runs")
        if level.isEmpty():
            break
        due = spans.where(F.col("length").between(depth, 2 * depth - 1)).withColumn("tail", F.col("pos") + F.col("length") - depth)
        heads = level.select("row", "pos", "name")
        tails = level.select("row", F.col("pos").alias("tail"), F.col("name").alias("next"))
        named = due.join(heads, ["row", "pos"]).join(tails, ["row", "tail"]).select(
            "doc_id", "row", "pos", (F.col("pos") + F.col("length") - 1).alias("end"), "first_line", "last_line",
            _digest("name", "next", F.col("length").cast("string").cast("binary")).alias("name"),
        )
        found.append(_repeated(named).where("later").select("row", "pos", "end", "first_line", "last_line"))
        depth *= 2
    return reduce(DataFrame.union, found)


def _joined(spans: DataFrame) -> DataFrame:
    """Spans of a document that overlap or touch as one run each: row, runs in their order."""
    in_order = Window.partitionBy("row").orderBy("pos", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("pos") > reached + 1, F.lit(True)).cast("int")
    runs = spans.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("row", "run").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("runs"))


def _without(lines: Column, runs: Column) -> Column:
    """``lines`` without the given runs, which are in order and apart."""
    head = F.slice(lines, F.lit(1), runs[0]["first_line"])
    after = F.transform(
        runs,
        lambda r, i: F.slice(
            lines, r["last_line"] + 2, F.coalesce(F.get(runs, i + 1)["first_line"], F.size(lines)) - r["last_line"] - 1
        ),
    )
    return F.concat(head, F.flatten(after))


def remove_repeated_lines(docs: DataFrame, least_words: int = 20, many_documents: int = 10) -> DataFrame:
    """Delete runs of lines that occurred before, if they are long or their lines common.

    A run goes when it has at least ``least_words`` words and the same lines follow
    each other at one earlier place. Of shorter ones go the lines that at least
    ``many_documents`` documents hold, unless they have no letters: brackets and
    rules are structure.

    Returns one row per input row: doc_id, text (without the deleted lines),
    removed_lines, removed_words. Lines are equal when their characters are; lines
    without a word are never compared and go when the lines around them do. The
    first copy is that in the smallest doc_id (NULL first), then the highest place
    in the text. NULL text stays NULL. Rows that share a doc_id are separate
    documents. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    docs = stored(docs, "line_documents")
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(i.alias("line_no"), line.alias("line"), count_words(line).alias("words")),
    )
    solid = let(F.filter(numbered, lambda x: x["words"] > 0), lambda lines: _spans(lines, least_words))
    lines = docs.select("doc_id", "row", F.posexplode(solid).alias("pos", "at")).select(
        "doc_id", "row", "pos", "at.line_no", _digest("at.line").alias("name"), "at.words",
        F.col("at.line").rlike(r"\p{L}").alias("has_letters"), "at.spans",
    )
    runs = _joined(copied_spans(stored(lines, "corpus_lines"), least_words, many_documents))
    left = let(F.split("text", "\n"), lambda all_lines: _without(all_lines, F.col("runs")))
    kept = docs.join(runs, "row", "left").select(
        "doc_id", "text", "runs", F.when(F.col("runs").isNotNull(), F.array_join(left, "\n")).alias("left")
    )
    removed_lines = F.aggregate("runs", F.lit(0), lambda total, r: total + r["last_line"] - r["first_line"] + 1)
    return kept.select(
        "doc_id",
        F.coalesce("left", "text").alias("text"),
        F.coalesce(removed_lines, F.lit(0)).cast("long").alias("removed_lines"),
        F.when(F.col("runs").isNull(), 0).otherwise(count_words(F.col("text")) - count_words(F.col("left"))).cast("long").alias("removed_words"),
    )
