"""Divergence of sources against plain counting with whole dictionaries."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillet.llm import source_divergence as sd

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plainly(rows, least, most):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // total for t in kept}

        groups = {s: c for (name, s), c in counts.items() if name == lang}
        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s, c in groups.items():
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(items, 1)}
    return out


def made_up_texts():
    draw = np.random.default_rng(5)
    words = ["the", "The", "a", "é", "É", "don't", "x1y", "ﬀ", "🙂", "or", "ore", "reo", "a\xa0b", "\x7fz"]
    rows = [(draw.choice(["en", "de"]), draw.choice(["web", "book", "Zine"]),
             " ".join(words[min(k, 13)] for k in draw.geometric(0.2, 9) - 1)) for _ in range(200)]
    return [tuple(map(str, r)) for r in rows] + [
        (None, "web", None), (None, None, "1 2"), ("fr", "web", "rare words"), ("en", "empty", ""),
        ("en", None, "the " * 5000), ("en", "", "ore")]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counting(spark, monkeypatch, small):
    if small:  # many shards, many passes, counters handed on often
        for name, value in (("SHARD_TERMS", 3), ("BROADCAST_BYTES", 200), ("HELD_TERMS", 5), ("HELD_COUNTERS", 9)):
            monkeypatch.setattr(sd, name, value)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "lang string, source string, text string, n int, term string")
    got = sd.divergence(docs.repartition(3), 10, 4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert set(found) == plainly(rows, 10, 4) and len(found) == len(set(found))


def test_perfect_hash_has_no_gaps():
    code = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    slots, _, _ = sd.perfect_hash(code)
    assert sorted(slots) == list(range(len(code)))
    with pytest.raises(ValueError):
        sd.perfect_hash(np.array([7, 7], np.uint64))


def test_empty_table(spark):
    assert sd.divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_all_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("lang", "source", "text")
    got = {tuple(r) for r in sd.source_audit(spark, sf_small).collect()}
    assert got == plainly([tuple(r) for r in docs.collect()], 30, 50)
