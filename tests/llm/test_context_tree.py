"""Context-tree weighting against a plain recursion over all contexts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import context_tree as ct


def lower_words(text):
    return (text or "").encode().lower().split()


def stream(text):
    return b"\0" * ct.DEPTH, b" ".join([*lower_words(text), b"\xff"])


class PlainTree:
    """Counts of every context and decision in dictionaries, weighted by recursion."""

    def __init__(self, texts):
        self.counts = defaultdict(lambda: [0, 0])
        self.longer = defaultdict(set)
        self.memo = {}
        for text in texts:
            for context, prefix, bit in self.decisions(text):
                for d in range(ct.DEPTH + 1):
                    node = (context[ct.DEPTH - d:], prefix)
                    self.counts[node][bit] += 1
                    if d < ct.DEPTH:
                        self.longer[node].add((context[ct.DEPTH - d - 1:], prefix))

    @staticmethod
    def decisions(text):
        before, data = stream(text)
        whole = before + data
        for at in range(ct.DEPTH, len(whole)):
            for i in range(8):
                yield whole[at - ct.DEPTH:at], (i, whole[at] >> 8 - i), whole[at] >> 7 - i & 1

    def own(self, node):
        a, b = self.counts[node]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def log_weighted(self, node):
        if node not in self.memo:
            value = self.own(node)
            if len(node[0]) < ct.DEPTH:
                value = math.log(.5) + np.logaddexp(value, sum(map(self.log_weighted, self.longer[node])))
            self.memo[node] = value
        return self.memo[node]

    def one(self, context, prefix, d=0):
        node = (context[ct.DEPTH - d:], prefix)
        if node not in self.counts:
            return None
        a, b = self.counts[node]
        here = (b + .5) / (a + b + 1)
        deeper = self.one(context, prefix, d + 1) if d < ct.DEPTH else None
        if deeper is None:
            return here
        stop = math.exp(math.log(.5) + self.own(node) - self.log_weighted(node))
        return stop * here + (1 - stop) * deeper

    def score(self, text):
        total = 0.0
        for context, prefix, bit in self.decisions(text):
            one = self.one(context, prefix)
            one = .5 if one is None else one
            total += math.log10(one if bit else 1 - one)
        return total


def made_up_texts():
    draw = np.random.default_rng(6)
    parts = ["the", "The ", "cat", "é", "É", "\n", " ", "s", "\x1c", "\0", "🙂", "\x7f"]
    rows = [(int(i), "".join(parts[min(k, 11)] for k in draw.geometric(0.2, 25) - 1)) for i in range(60)]
    return rows + [(60, None), (61, ""), (62, " \t\n"), (63, "x" * 900), (None, "the cat"), (5, "the cat"), (5, "the cat")]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_recursion(spark, monkeypatch, small):
    if small:  # everything by way of joins, in small blocks
        for name in ("HOT_WINDOWS", "HOT_WORDS", "HELD_BYTES", "HELD_WORDS", "BLOCK_WINDOWS"):
            monkeypatch.setattr(ct, name, 7)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1.0, "x") for r in rows], "doc_id long, text string, score double, row string")
    got = ct.scored(docs.repartition(3), F.col("doc_id") % 3 != 0)
    assert got.columns == ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    known = [(i, t) for i, t in rows if i is not None and i % 3]
    tree = PlainTree([t for _, t in known])
    counts = Counter(w for _, t in known for w in [*lower_words(t), None])
    total = sum(counts.values())
    want = sorted((i is not None, i or 0, len(lower_words(t)) + 1, sum(counts[w] > 0 for w in [*lower_words(t), None]), total,
                   sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*lower_words(t), None]),
                   tree.score(t)) for i, t in rows)
    found = sorted((r.doc_id is not None, r.doc_id or 0, *r[2:]) for r in got.collect())
    assert len(found) == len(want)
    for a, b in zip(found, want, strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], abs=1e-6)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in ct.scored(docs, F.lit(None).cast("boolean")).collect()}
    assert got[1].score == pytest.approx(4 * 8 * math.log10(.5)) and got[2].score == pytest.approx(8 * math.log10(.5))
    assert all(r.base_score == 0 and r.n_known == 0 and r.train_tokens == 0 for r in got.values())
    assert ct.scored(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_documents_beat_word_counts(spark, sf_large):
    got = ct.document_scores(spark, sf_large).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]
