"""Near duplicates against a brute-force comparison of all pairs."""

import re
from fractions import Fraction

import numpy as np
import pytest

from rillet.llm import near_duplicates as nd
from rillet.llm.components import components
from rillet.llm.shingles import shingle_set, sketch


def plain_set(text, words):
    found = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    n = min(words, len(found))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()


def brute_force(rows, words, threshold):
    """Smallest reachable id of every row, by comparing all pairs."""
    sets = [plain_set(t, words) for _, t in rows]
    low = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                    if low[a] != low[b]:
                        low[a] = low[b] = min(low[a], low[b])
                        changed = True
    return {(i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, low, strict=True)}


def made_up_copies():
    """Groups of edited copies with all degrees of change, chains of edits, and odd rows."""
    draw = np.random.default_rng(9)
    rows = []
    for size in (9, 12, 30, 200):
        base = [f"w{draw.integers(4000)}" for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for k in draw.integers(size, size=draw.integers(0, max(2, size // 12))):
                copy[k] = f"x{draw.integers(4000)}"
            rows.append(" ".join(copy))
        for _ in range(10):
            base[draw.integers(size)] = f"y{draw.integers(4000)}"
            rows.append("\n".join(base).upper())
    rows += [None, "", " \t ", "one", "ONE", "one two", "two one", "é b c d", "É b c d"]
    order = draw.permutation(len(rows))
    return [(int(i) * 3, rows[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("words, threshold", [(3, Fraction(85, 100)), (5, Fraction(4, 5))])
def test_components_equal_brute_force(spark, words, threshold, monkeypatch):
    rows = made_up_copies()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    want = brute_force(rows, words, threshold)
    assert {tuple(r) for r in nd.near_duplicates(docs, words, threshold).collect()} == want
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 300)  # large neighbourhoods in many blocks
    assert {tuple(r) for r in nd.near_duplicates(docs, words, threshold).collect()} == want


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (5, "e f g"), (None, "a b c d"), (7, "A B c d"), (None, None)]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, Fraction(85, 100))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, [
        (5, 2, 5, True), (5, 2, 5, True), (5, 1, 5, True), (None, 2, None, True), (7, 2, 5, False),
        (None, 0, None, True)]))
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 3, Fraction(1, 2)).count() == 0


@pytest.mark.parametrize("contracted", [1_000_000, 1])
def test_components_of_a_long_chain_and_a_star(spark, monkeypatch, contracted):
    monkeypatch.setattr("rillet.llm.components.CONTRACTED", contracted)
    edges = [(i, i + 1) for i in range(100, 400)] + [(1, k) for k in range(1000, 1200)] + [(9, 9)]
    graph = spark.createDataFrame(edges, "a long, b long").repartition(7)
    got = {r.node: r.component for r in components(graph).collect()}
    assert got == {i: 100 for i in range(100, 401)} | {k: 1 for k in [1, *range(1000, 1200)]}


def test_estimates_follow_the_similarity():
    draw = np.random.default_rng(1)
    for shared in (0.5, 0.85, 0.95):
        matches = []
        for _ in range(60):
            words = [f"v{k}" for k in draw.integers(1 << 40, size=900)]
            n = int(600 * shared)
            a, b = (" ".join(words[:n] + words[s:s + 600 - n]) for s in (n, 900 - 600 + n))
            x, y = shingle_set(a, 1), shingle_set(b, 1)
            real = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
            matches.append((sketch(x) == sketch(y)).mean() - real)
        assert abs(np.mean(matches)) < 0.015
