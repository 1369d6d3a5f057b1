"""The corpus pipeline as a chain, over rows made up for this test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from shipsight.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents():
    rnd = random.Random(12)
    words = ["harbour", "letters", "winter", "the", "of", "and", "a", "small", "keeps", "old", "river", "map", "in", "was", "under", "light"]
    good = [" ".join(rnd.choices(words, k=120)).capitalize() + "." for _ in range(60)]
    near = [t.replace("river", "stream", 1) for t in good[:10]]
    texts = good + good[:15] + near + ["", None, "$$ ## %% " * 40]
    return [(i, t, "en", rnd.choice("ab"), len(t or "")) for i, t in enumerate(texts)]


def test_stages_follow_each_other(spark, scratch):
    rows = _documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    docs, left = spark.read.parquet(os.path.join(scratch, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).checkpoint()
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert left["exact duplicates"] & set(range(60)) and not left["exact duplicates"] & set(range(60, 75))
    assert not left["near duplicates"] & set(range(75, 85))
    assert left["packing"] == left["source mix"] <= left["near duplicates"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == left["packing"]


def test_mixed_tables_may_have_any_column_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5, 6)], "doc_id long, text string, source string, _copies int, _copies_ int")
    assert [tuple(r) for r in mixing.apply_mix(docs, block_tokens=1).collect()] == [(1, "a b", "x", 5, 6)]
