"""Collocations against plain counting of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillet.llm import collocations as co

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plainly(rows, least, share, most):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= share * a
                       for q, b in candidates.items()):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            out.add((lang, rank, p.decode(), -a, left, right, n[lang], -s))
    return out


def made_up_texts():
    draw = np.random.default_rng(4)
    names = ["new", "york", "city", "The", "é", "É", "a\xa0b", "x-1", "\x1c", "🙂"]
    rows = []
    for i in range(300):
        words = [names[min(k, 9)] for k in draw.geometric(0.25, 12) - 1]
        if i % 3 == 0:
            words[4:7] = ["New", "York", "City"]
        glue = draw.choice([" ", "  ", "\t", ", ", ".", "\n", "\x0b", " "], 12)
        rows.append((["en", "de", None, "und"][i % 4], "".join(w + g for w, g in zip(words, glue, strict=True))))
    return rows + [("en", None), ("fr", ""), ("es", " .,\n"), ("de", "a a a a"), ("en", "b " * 3000)]


@pytest.mark.parametrize("shard", [1 << 20, 50])
def test_equals_plain_counting(spark, monkeypatch, shard):
    monkeypatch.setattr(co, "SHARD_WORDS", shard)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    for least, share, most in ((10, 50, 2000), (3, 80, 5)):
        got = co.collocations(docs.repartition(3), least, share, most)
        assert got.columns == COLUMNS
        assert {tuple(r) for r in got.collect()} == plainly(rows, least, share, most)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_all_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("lang", "text")
    got = {tuple(r) for r in co.document_collocations(spark, sf_small).collect()}
    assert got == plainly([tuple(r) for r in docs.collect()], 10, 50, 2000)
