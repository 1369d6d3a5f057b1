"""A quality classifier learned without hand labels.

Several rough heuristics vote on every document. Expectation-maximisation finds
how reliable each is from how often they agree over the whole corpus, and with that
the probability that each pattern of votes means good text. Those probabilities
train a linear scorer over hashed character trigrams, which also judges texts on
which the heuristics abstain. A document's score is the mean of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsight.llm.common import keep_documents, stored
from shipsight.llm.word_tokens import split_words, text_slices
from shipsight.session import ship_package

BAD, GOOD, ABSTAIN = 0, 1, 2
#: How many heuristics vote.
_HEURISTICS = 7
#: Trigrams are hashed into this many weights.
_BUCKETS = 1 << 15
#: Trigrams added to every text's length, which draws short texts towards the corpus-wide score.
_PRIOR_LENGTH = 100


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each text starts (with the end of the last)."""
    whole = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[: len(whole) + 1]
    data = whole.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def heuristic_votes(texts: pa.Array) -> np.ndarray:
    """A row of votes per text, BAD, GOOD or ABSTAIN: symbols, capitals, words said again at once or after one or two others, sentence ends, short words."""
    data, at = _bytes_of(texts)
    starts, codes, distinct = split_words(texts)
    sizes = pc.binary_length(distinct).to_numpy(zero_copy_only=False)[codes]
    words = np.maximum(_per_text(sizes > 0, starts), 1)
    letters = np.maximum(_per_text(((data | 32) >= 97) & ((data | 32) <= 122), at), 1)
    symbol = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!=+~^_{}[]\\@", np.uint8))

    def repeats(distance: int) -> np.ndarray:
        same = np.zeros(len(codes), bool)
        same[distance:] = codes[distance:] == codes[:-distance]
        return _per_text(same & (sizes > 0), starts) / words

    def vote(measure: np.ndarray, good: float, bad: float, enough: np.ndarray) -> np.ndarray:
        rising = bad > good
        is_bad = measure >= bad if rising else measure <= bad
        is_good = measure <= good if rising else measure >= good
        return np.where(enough & is_bad, BAD, np.where(enough & is_good, GOOD, ABSTAIN))

    some, many = words >= 3, words >= 25
    return np.stack(
        [
            vote(_per_text(symbol[data], at) / words, 0.05, 0.4, some),
            vote(_per_text((data >= 65) & (data <= 90), at) / letters, 0.2, 0.6, some),
            vote(repeats(1), 0.03, 0.2, some),
            vote(repeats(2), 0.1, 0.3, some),
            vote(repeats(3), 0.1, 0.3, many),
            vote(_per_text(data == ord("."), at) / words, 0.03, 0.005, many),
            vote(_per_text((sizes > 1) & (sizes <= 3), starts) / words, 0.15, 0.05, many),
        ],
        axis=1,
    )


def vote_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good text for each distinct row of votes, by expectation-maximisation.

    ``counts`` says how many documents gave that row. Each heuristic has its own
    chance of voting BAD on good and on bad text; abstaining says nothing. The
    start distrusts every text with a BAD vote.
    """
    one_hot = votes[:, :, None] == np.array([BAD, GOOD])
    good = np.where((votes == BAD).any(1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for belief in (good, 1 - good):
            weight = belief * counts
            chance = np.einsum("p,phv->hv", weight, one_hot) + 1
            chance /= chance.sum(1, keepdims=True)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("phv,hv->p", one_hot, np.log(chance)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the texts in a row, and where each text's start. Trigrams never span two texts."""
    data, at = _bytes_of(texts)
    wide = data.astype(np.uint32)
    hashed = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA6B) ^ wide[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(17)
    inside = np.ones(len(hashed), bool)
    for back in (1, 2):
        edges = at[1:-1] - back
        inside[edges[(edges >= 0) & (edges < len(hashed))]] = False
    return hashed[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(at, len(hashed))]


def fit_scorer(texts: pa.Array, good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model of the probabilities ``good``; the last one is the constant."""
    lengths, found = np.zeros(len(texts), np.int64), [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for first in range(0, len(texts), 100):  # few texts at a time, since all trigrams take far more room than the counts
        hashed, starts = trigram_buckets(texts[first : first + 100])
        some = np.diff(starts)
        lengths[first : first + 100] = some
        rows = np.repeat(np.arange(first, first + len(some)), some)
        found.append(np.unique(rows * _BUCKETS + hashed, return_counts=True))
    keys, counts = (np.concatenate(x) for x in zip(*found))
    row, bucket = keys // _BUCKETS, keys % _BUCKETS
    value = counts / (lengths[row] + _PRIOR_LENGTH)
    weights, mean, square = np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * weights[bucket], len(texts)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - good
        slope = np.append(np.bincount(bucket, value * error[row], _BUCKETS), error.sum()) / max(len(texts), 1)
        slope[:-1] += 1e-7 * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        weights -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def classify_quality(docs: DataFrame, training_documents: int = 4000, least_score: float = 0.5) -> DataFrame:
    """Score every document's quality and reject those below ``least_score``.

    Returns one row per input row: doc_id, weak_score (from the votes alone),
    score (mean of that and the trained scorer's probability), kept. The votes are counted over all
    documents; the scorer learns from about ``training_documents`` of them, drawn
    by a hash of their ids, or of the text where there is none. NULL text counts as empty; texts of under three bytes
    get the corpus-wide score. Rows that share a doc_id are judged by their own
    texts. An empty table gives an empty result; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            votes = heuristic_votes(batch["text"])
            codes = votes @ 3 ** np.arange(_HEURISTICS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes, pa.int64())], ["doc_id", "votes"])

    voted = stored(docs.mapInArrow(vote, "doc_id long, votes long"), "quality_votes")
    patterns = sorted(map(tuple, voted.groupBy("votes").count().collect()))  # 3 ** _HEURISTICS rows at most
    if not patterns:
        return voted.selectExpr("doc_id", "0D weak_score", "0D score", "true kept")
    codes, counts = map(np.array, zip(*patterns))
    believed = np.full(3**_HEURISTICS, 0.5)
    believed[codes] = vote_posteriors(codes[:, None] // 3 ** np.arange(_HEURISTICS) % 3, counts)
    total = int(counts.sum())

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.concat_arrays([b["text"] for b in batches] or [pa.array([], pa.string())])
        codes = heuristic_votes(texts) @ 3 ** np.arange(_HEURISTICS)
        yield pa.RecordBatch.from_arrays([pa.array([fit_scorer(texts, believed[codes])])], ["weights"])

    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    drawn = docs.where(F.pmod(draw, F.lit(total)) < training_documents).orderBy("doc_id", "text")
    weights = np.array(drawn.coalesce(1).mapInArrow(train, "weights array<double>").first()[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashed, starts = trigram_buckets(batch["text"])
            linear = _per_text(weights[hashed], starts) / (np.diff(starts) + _PRIOR_LENGTH) + weights[-1]
            weak = believed[heuristic_votes(batch["text"]) @ 3 ** np.arange(_HEURISTICS)]
            scores = (1 / (1 + np.exp(-np.clip(linear, -50, 50))) + weak) / 2
            columns = [batch["doc_id"], pa.array(weak), pa.array(scores), pa.array(scores >= least_score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "weak_score", "score", "kept"])

    return docs.mapInArrow(score, "doc_id long, weak_score double, score double, kept boolean")


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the rejected documents; all columns stay."""
    return keep_documents(docs, classify_quality(docs, **options).where("kept").select("doc_id").distinct())
