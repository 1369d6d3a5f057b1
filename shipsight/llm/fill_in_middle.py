"""Fill-in-the-middle training texts, cut between lines.

A text becomes prefix, middle and suffix, written with markers so that a model
learns to produce the middle last. Cuts fall between lines. An indexable skip list
over the lines finds them: each link of a lane knows how many lines and how many
characters it passes, so descending the lanes turns a line number into a place in
the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipsight.session import ship_package

#: Links of one lane that a link of the next lane spans.
_SPAN = 16
_CUT = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix_chars", "middle_chars")])


@dataclass(frozen=True)
class Middle:
    """How texts are cut: same seed, same cuts. Rates are percentages of all texts, and of those cut."""

    seed: int = 7
    rate: int = 100
    suffix_first: int = 50
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"


class LineIndex:
    """Indexable skip list over a text's lines; lane 0 has a link per line, every further lane one per 16 links."""

    def __init__(self, text: str):
        widths = np.fromiter(map(len, text.split("\n")), np.int64) + 1
        widths[-1] -= 1  # the last line ends without a break
        widths = widths if widths[-1] else widths[:-1]
        self.lines = len(widths)
        self._lanes = [(np.ones(self.lines, np.int64), widths)]
        while len(self._lanes[-1][0]) > _SPAN:
            lines, chars = self._lanes[-1]
            starts = np.arange(0, len(lines), _SPAN)
            self._lanes.append((np.add.reduceat(lines, starts), np.add.reduceat(chars, starts)))

    def characters_before(self, line: int) -> int:
        """Characters (code points) in the first ``line`` lines."""
        link = passed = characters = 0
        for lines, chars in reversed(self._lanes):
            link *= _SPAN
            while link < len(lines) and passed + lines[link] <= line:
                passed += lines[link]
                characters += chars[link]
                link += 1
        return int(characters)


@F.pandas_udf(_CUT)
def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    rows = []
    for text, a, b in zip(texts, first, second):
        index = LineIndex(text)
        low, high = sorted((a % (index.lines + 1), b % (index.lines + 1)))
        prefix = index.characters_before(low)
        rows.append((index.lines, prefix, index.characters_before(high) - prefix))
    return pd.DataFrame(rows, columns=_CUT.names)


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, how: Middle = Middle()) -> DataFrame:
    """Cut each document into prefix, middle and suffix, and write it in training order.

    Returns one row per input row: doc_id, n (lines), form, prefix_chars,
    middle_chars, output. Form ``psm`` is prefix, suffix, middle; ``spm`` is suffix,
    prefix, middle; ``plain`` is the text as it was, for empty texts, texts that hold a
    marker, and those the rate leaves out; its two lengths are NULL. Each of the three
    parts may be empty. NULL text is empty. A NULL doc_id draws like an empty one, and
    rows that share a doc_id share their draws. An empty table gives an empty result;
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    first, second, chosen, order = _draws(F.col("doc_id"), how.seed)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = rows.withColumn("cut", _cuts("text", first, second))
    marked = F.lit(False)
    for mark in (how.prefix_mark, how.suffix_mark, how.middle_mark):
        marked = marked | F.contains("text", F.lit(mark))
    form = (
        F.when((F.col("text") == "") | marked | (chosen % 100 >= how.rate), "plain")
        .when(order % 100 < how.suffix_first, "spm")
        .otherwise("psm")
    )
    before, within = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(how.prefix_mark), F.substr("text", F.lit(1), before))
    middle = F.concat(F.lit(how.middle_mark), F.substr("text", before + 1, within))
    suffix = F.concat(F.lit(how.suffix_mark), F.substr("text", before + within + 1))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
    )
    is_cut = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(is_cut, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column, how: Middle = Middle()) -> Column:
    """The text from which ``fill_in_middle`` wrote an output of the given form."""
    marks = "|".join(rf"\Q{mark}\E" for mark in (how.prefix_mark, how.suffix_mark, how.middle_mark))
    parts = F.split(output, marks, -1)  # an empty string stands before the first marker
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
