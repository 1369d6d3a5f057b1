"""Source audit, fill-in-the-middle cuts and token counts against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shipsight.llm import fill_in_middle, source_divergence, token_counts
from shipsight.llm.source_divergence import Audit

SCHEMA = "doc_id long, text string, lang string, source string, digest int, n_tokens string, form long, term string"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    words = ["".join(rnd.choices("abcdeésß", k=rnd.randint(1, 4))) for _ in range(60)]
    texts = [None, "", "\n", "\n\n\n", "one line", "ends\n", "a\r\nb c\n\nd", "<P>", "x<M>\ny", "it <|endoftext|> ends", "é" * 3000]
    for _ in range(150):
        lines = [" ".join(rnd.choices(words, k=rnd.randint(0, 9))) for _ in range(rnd.choice([1, 3, 40, 700]))]
        texts.append(rnd.choice(["\n", "\n\n", "\n \t"]).join(lines) + rnd.choice(["", "\n", " <", "😀"]))
    texts += texts[20:40] * 2 + [texts[30]] * 60
    made = [(i, t, rnd.choice(["en", "en", "de", None]), rnd.choice(["a", "a", "b", "é", None]), 1, "x", 2, "y") for i, t in enumerate(texts)]
    return made + [(None, "no id", "fr", "a", 1, "x", 2, "y"), (3, "shared id", "fr", "b", 1, "x", 2, "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _expected_divergence(rows, least, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def p(group):
            total = sum(counts[group][t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[group][t] + 5) // total for t in kept}

        own, whole = p((lang, source)), p(lang)
        pairs = []
        for other in {s for x, s in groups if x == lang} - {source}:
            theirs = p((lang, other))
            pairs.append((other, sum(abs(own[t] - theirs[t]) for t in kept)))
        terms = [(t, own[t] - whole[t]) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items, last in (("pair", pairs, None), ("term", terms, top)):
            items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:last]
            found |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items)}
    return found


@pytest.mark.parametrize("bits", [64, 3])
def test_sources_are_compared_exactly_even_when_digests_clash(docs, rows, bits):
    result = source_divergence.source_divergence(docs, Audit(top_terms=7, digest_bits=bits)).collect()
    assert len(result) == len(set(map(tuple, result)))
    assert set(map(tuple, result)) == _expected_divergence(rows, 30, 7)


def test_counts_written_in_several_parts_add_up(docs, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "_HELD", 10)
    batches = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    total = source_divergence.count_terms(batches).agg(F.sum("n")).first()[0]
    assert total == sum(len(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r[1] or "")) for r in rows)


def test_sources_of_a_language_without_frequent_terms_are_equal(spark):
    few = spark.createDataFrame([("a b", "en", "x"), (None, "en", "y")], "text string, lang string, source string")
    found = source_divergence.source_divergence(few).collect()
    assert set(map(tuple, found)) == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}


def _expected_cut(doc_id, text, how):
    digest = hashlib.sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= how.rate:
        return doc_id, len(lines), "plain", None, None, text
    if h4 % 100 < how.suffix_first:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("how", [fill_in_middle.Middle(), fill_in_middle.Middle(seed=1, rate=60, suffix_first=20)])
def test_texts_are_cut_between_lines_and_restored(docs, rows, how):
    cut = fill_in_middle.fill_in_middle(docs, how)
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"), how)
    found = cut.withColumn("restored", restored).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter(_expected_cut(r[0], r[1], how) for r in rows)
    assert Counter((r["doc_id"], r["restored"]) for r in found) == Counter((r[0], r[1] or "") for r in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("text", ["", "\n", "a", "a\n", "\n" * 5000 + "é", "ab\n" * 257])
def test_line_index_finds_every_line(text):
    index = fill_in_middle.LineIndex(text)
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    assert index.lines == len(lines)
    ends = [0]
    for line in lines:
        ends.append(ends[-1] + len(line))
    assert [index.characters_before(i) for i in range(len(lines) + 1)] == ends


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _expected_counts(rows, tokenizer_file, limit):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    counts = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    return Counter((r[0], len((r[1] or "").encode()), n, n > limit) for r, n in zip(rows, counts))


def test_token_counts_come_from_the_cache_when_known(spark, docs, rows, tokenizer_file, scratch):
    cache = os.path.join(scratch, "counts")
    some = docs.where("doc_id < 60")
    first = token_counts.count_tokens(some, tokenizer_file, cache, limit=50)
    wanted = [r for r in rows if r[0] is not None and r[0] < 60]
    assert Counter(map(tuple, first.collect())) == _expected_counts(wanted, tokenizer_file, 50)
    assert spark.read.parquet(cache).count() == len({r[1] or "" for r in wanted})

    found = token_counts.count_tokens(docs, tokenizer_file, cache, limit=50)
    assert Counter(map(tuple, found.collect())) == _expected_counts(rows, tokenizer_file, 50)
    assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})

    # A stored count is used as it is, and one of another tokenizer version is not.
    marked = os.path.join(scratch, "marked")
    stored = spark.read.parquet(cache)
    stored = stored.withColumn("n_tokens", F.lit(-1).cast("long")).unionByName(stored.withColumn("tokenizer", F.lit("other")))
    stored.write.partitionBy("tokenizer").parquet(marked)
    again = token_counts.count_tokens(docs, tokenizer_file, marked)
    assert {r["n_tokens"] for r in again.collect()} == {-1}


def test_empty_tables_give_empty_results(docs, tokenizer_file, scratch):
    none = docs.where("false")
    assert source_divergence.source_divergence(none).count() == 0
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file, os.path.join(scratch, "none")).count() == 0
