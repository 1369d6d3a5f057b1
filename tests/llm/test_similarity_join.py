"""The near-duplicate join on rows made up for these tests: shared and missing ids, large sets, sketches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shipsight.llm import similarity_join
from shipsight.llm.similarity_join import Similarity, near_duplicates


def _words(rnd, n):
    return ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(n)]


def _changed(words, places):
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


def test_rows_that_share_an_id_or_have_none_are_compared_by_their_own_texts(spark):
    rnd = random.Random(3)
    first, second, third, other = (_words(rnd, 200) for _ in range(4))
    rows = [
        (7, " ".join(first)), (7, " ".join(other)), (8, _changed(first, {100})),
        (None, " ".join(second)), (None, " ".join(third)), (5, _changed(second, {9})), (6, _changed(third, {9})),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = sorted(((r[0] or 0, r[2]) for r in near_duplicates(docs).collect()))
    assert found == [(0, 5), (0, 6), (5, 5), (6, 6), (7, 7), (7, 7), (8, 7)]


@pytest.mark.parametrize("size", [40, 257, 1500, 9000])
def test_long_texts_are_linked_up_to_the_limit(spark, size):
    rnd = random.Random(size)
    words = _words(rnd, size)
    # One changed word replaces five shingles; alike are sets with 100 * shared >= 80 * union.
    total = size - 4
    most = max(n for n in range(size) if 100 * (total - 5 * n) >= 80 * (total + 5 * n))
    near, far = range(10, 10 + 6 * most, 6), range(10, 16 + 6 * most, 6)
    rows = [(1, " ".join(words)), (2, " ".join(f"changed{i}" if i in near else w for i, w in enumerate(words)))]
    rows += [(3, " ".join(f"other{i}" if i in far else w for i, w in enumerate(words)))]
    found = {r[0]: r[2] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1, 3: 3}


def test_sketches_never_differ_in_more_bits_than_sets_in_elements():
    rnd = np.random.default_rng(4)
    for size in (400, 511, 900):
        base = rnd.integers(0, 2**63, size).astype(np.uint64)
        other = np.concatenate([base[size // 5 :], rnd.integers(0, 2**63, 3).astype(np.uint64)])
        for a, b in zip(similarity_join._sketches(base), similarity_join._sketches(other)):
            a, b = (x.view(np.uint64) for x in (a, b))
            while len(a) > len(b):
                a = a[: len(a) // 2] ^ a[len(a) // 2 :]
            assert np.bitwise_count(a ^ b).sum() <= size // 5 + 3


def test_unrelated_large_sets_are_told_apart_by_their_sketches():
    rnd = np.random.default_rng(5)
    for size in (300, 1000, 20000):
        a, b = (similarity_join._sketches(rnd.integers(0, 2**63, size).astype(np.uint64))[1] for _ in range(2))
        assert np.bitwise_count((a ^ b).view(np.uint64)).sum() > Similarity().difference(2 * size)


def test_sets_that_meet_at_many_keys_of_a_cluster_are_compared_once(spark):
    rows = [(key, s, s if s > 20 else 1, 1) for key in range(100, 130) for s in range(2, 31)]
    # The keys of main component 2 have few sets in common: together they would make more pairs.
    rows += [(key, s, s, 2) for key in range(200, 230) for s in (3 * key, 3 * key + 1)]
    placed = spark.createDataFrame(rows, "key long, set long, component long, main long")

    def pairs(table):
        met = table.where("component <> main").select("key", "set").alias("a").join(table.select("key", "set").alias("b"), "key")
        return [(r[0], r[1]) for r in met.where("a.set < b.set or b.set <= 20").select("a.set", "b.set").collect()]

    before, after = pairs(placed), pairs(similarity_join._merged_keys(placed))
    assert set(after) == set(before)
    assert len(after) == len(set(after)) < len(before) / 20
