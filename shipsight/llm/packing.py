"""Packing documents into training sequences of a fixed length, certified by lower bounds.

Documents become pieces of at most one sequence. Groups of pieces are packed in
parallel by best-fit decreasing, and dual-feasible functions give a lower bound on
the sequences each group needs. A group that meets its bound is done. The others
hand the pieces of their unfilled sequences to new groups, which are packed
again, until no group has a gap or a round saves nothing.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.llm.common import stored
from shipsight.llm.word_tokens import text_slices, with_end, word_tokenizer
from shipsight.session import ship_package

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = "row long, length long, bin long, offset long, full boolean, bins long, bound long, round int, grp long"


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every whole text, append ``end_id``, and cut what exceeds ``capacity`` ids."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in text_slices(batches, "text"):
            starts, ids = with_end(*tokenizer.encode(batch["text"]), end_id)
            raw = memoryview(ids).cast("B")
            rows: list[tuple] = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), starts.tolist(), starts[1:].tolist()):
                for piece, at in enumerate(range(a, b, capacity)):
                    end = min(at + capacity, b)
                    rows.append((doc_id, piece, at - a, end - at, zlib.crc32(raw[4 * at : 4 * end])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold these lengths, by dual-feasible functions.

    Such a function maps each length to a share of a sequence so that the shares
    in any filled sequence add up to at most 1. For each threshold t, lengths above
    capacity - t count as a whole sequence, those below t as nothing, and the rest by
    their size; t = 0 is the plain total.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    pieces = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    t = np.arange(capacity // 2 + 1)
    whole = pieces[-1] - pieces[capacity - t + 1]
    between = tokens[capacity - t + 1] - tokens[t]
    return int(np.max(whole - (-between // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place each length, longest first, in the fullest sequence that has room: bin, offset, and fill of each bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: dict[int, list[int]] = {}  # free room -> bins with just that
    rooms: list[int] = []
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i], left = chosen, capacity - room, room - length
        free[chosen] = left
        if left:
            if left not in open_bins:
                open_bins[left] = []
                insort(rooms, left)
            open_bins[left].append(chosen)
    return bins, offsets, capacity - np.array(free, np.int64)


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = 50_000, max_rounds: int = 8) -> DataFrame:
    """Place rows of (row, length) into sequences: adds sequence_id and offset.

    ``group_pieces`` bounds what one task packs. Only lengths and row numbers
    move. Sequences that are full, or belong to a group that meets its bound, are
    final; the pieces of the others are dealt anew with another seed.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        lengths = group["length"].to_numpy()
        bins, offsets, fills = best_fit_decreasing(lengths, capacity)
        return pd.DataFrame(
            {
                "row": group["row"], "length": lengths, "bin": bins, "offset": offsets,
                "full": fills[bins] == capacity, "bins": len(fills), "bound": bins_needed(lengths, capacity),
                "round": group["round"], "grp": group["grp"],
            }
        )

    waiting, done, left = pieces.select("row", "length"), [], None
    for turn in range(max_rounds):
        count = waiting.count()
        groups = max(1, -(-count // group_pieces))
        dealt = waiting.withColumn("grp", F.pmod(F.xxhash64(F.lit(turn), "row"), F.lit(groups))).withColumn(
            "round", F.lit(turn)
        )
        placed = stored(dealt.groupBy("grp").applyInPandas(pack, _PLACED), "packing")
        gap = placed.where("bins > bound and not full")
        open_bins = gap.select("grp", "bin").distinct().count()
        if groups == 1 or turn == max_rounds - 1 or not open_bins or (left is not None and open_bins >= left):
            done.append(placed)
            break
        left = open_bins
        done.append(placed.where("bins = bound or full"))
        waiting = gap.select("row", "length")
    final = done[0]
    for more in done[1:]:
        final = final.unionByName(more)
    # A round has fewer than 2**28 groups, and a group fewer than 2**28 sequences.
    number = F.shiftleft(F.col("round").cast("long"), 56) + F.shiftleft(F.col("grp"), 28) + F.col("bin")
    return final.select("row", number.alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as the method finds.

    Returns one row per piece: doc_id, piece, start (ids of its document before
    it), length, ids_crc32, sequence_id, offset (place in the sequence, gapless
    from 0). Only documents longer than a sequence are cut. NULL text is empty and
    gives the end id alone. Rows that share a doc_id are packed as separate
    documents. An empty table gives an empty result; other columns are ignored.
    """
    pieces = document_pieces(docs, tokenizer_file, end_id, capacity)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "document_pieces")
    return pieces.join(pack_pieces(pieces, capacity), "row").drop("row")
