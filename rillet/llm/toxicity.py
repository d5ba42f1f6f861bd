"""Toxicity from subword embeddings and a linear softmax.

A word is the bag of its character n-grams (three to five letters, word borders included),
so a misspelling shares most vectors with the word it stands for. The vectors of a
passage are averaged and go into a linear softmax over clean and toxic. A text is as
toxic as its most toxic passage, so an insult weighs the same in a long text.

Vectors and softmax are trained together by gradient descent in numpy. As the softmax is
linear, an n-gram's vector counts only through its product with the softmax weights; these
products are all that scoring needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.characters import Piece, pieces, sampled_rows
from rillet.llm.texts import read_table

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
PASSAGE_WORDS = 16
SAMPLE_ROWS = 1200
SAMPLE_CHARS = 6000
FEWEST_TEXTS = 5
DIMENSIONS = 8
STEPS = 60
RATE = 0.05
DECAY = 2e-5
GAIN = 40.0


class ToxicityModel(NamedTuple):
    """Toxic minus clean logit: `weights` by n-gram bucket, averaged, times GAIN, plus `bias`."""

    weights: np.ndarray
    bias: float


def subwords(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the bucket of the n-gram at each position and whether it is in one word."""
    blanks = np.cumsum(letters == 0, dtype=np.int32)
    with np.errstate(over="ignore"):
        for n in SIZES:
            last = len(letters) - n + 1
            if last <= 0:
                continue
            code = np.full(last, n, np.uint32)
            for k in range(n):
                code *= np.uint32(0x01000193)
                code ^= letters[k:k + last]
            code *= np.uint32(0x9E3779B1)
            inside = blanks[n - 2:n - 2 + last] == blanks[:last]
            # From the second to the last but one letter there is no blank.
            yield code >> np.uint32(14), inside & (letters[1:1 + last] != 0)


def passages(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Where each passage starts, and its text; every text starts one.

    A passage starts at the blank before its first word, as that word's n-grams do.
    """
    letters = piece.letters
    begins = np.append((letters[1:] != 0) & (letters[:-1] == 0), False)
    words = np.cumsum(begins)
    within = words - piece.spread(words[piece.borders] - begins[piece.borders])
    cuts = begins & (within > 1) & (within % PASSAGE_WORDS == 1)
    cuts[piece.borders] = True
    return np.flatnonzero(cuts), piece.spread(piece.rows)[cuts]


def passage_logits(letters: np.ndarray, cuts: np.ndarray, model: ToxicityModel) -> np.ndarray:
    total, count = np.zeros(len(letters), np.float32), np.zeros(len(letters), np.int32)
    for bucket, inside in subwords(letters):
        total[: len(bucket)] += model.weights[bucket] * inside
        count[: len(bucket)] += inside
    sizes = np.add.reduceat(count, cuts)
    logits = GAIN * np.add.reduceat(total, cuts) / np.maximum(sizes, 1) + model.bias
    return np.where(sizes > 0, logits, -np.inf)


def scores(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """Probability of being toxic for every whole text; without a word it is next to 0."""
    logits = np.full(len(texts), -np.inf)
    for piece in pieces(texts):
        cuts, text = passages(piece)
        np.maximum.at(logits, text, passage_logits(piece.letters, cuts, model))
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class Bags(NamedTuple):
    """Entries (passage, n-gram) of the training texts, ordered by passage."""

    passage: np.ndarray
    gram: np.ndarray
    text: np.ndarray


def collect_bags(texts: list[str]) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Bags over the n-grams that several texts hold, their buckets, and all bags' sizes."""
    owners, grams, texts_of, first = [], [], [], 0
    for piece in pieces(texts):
        cuts, text = passages(piece)
        passage = np.repeat(np.arange(len(cuts)), np.diff(np.append(cuts, len(piece.letters))))
        for bucket, inside in subwords(piece.letters):
            owners.append((first + passage[: len(bucket)][inside]).astype(np.int32))
            grams.append(bucket[inside])
        texts_of.append(text)
        first += len(cuts)
    owner, gram, text = (np.concatenate(x) for x in (owners, grams, texts_of))
    pairs = np.unique(gram.astype(np.int64) * len(texts) + text[owner]) // len(texts)
    spread = np.bincount(pairs, minlength=BUCKETS) >= FEWEST_TEXTS
    counts = np.maximum(np.bincount(owner, minlength=first), 1)
    keep = spread[gram]
    order = np.argsort(owner[keep], kind="stable")
    kept = np.flatnonzero(spread)
    place = np.zeros(BUCKETS, np.int64)
    place[kept] = np.arange(len(kept))
    return Bags(owner[keep][order], place[gram[keep][order]], text), kept, counts


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Joint training; `weight` gives each text's share of the population it stands for."""
    bags, kept, counts = collect_bags(texts)
    draw = np.random.default_rng(7)
    vectors = draw.normal(0, 0.1, (len(kept), DIMENSIONS))
    softmax = draw.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    params = [vectors, softmax, bias]
    mean, square = ([np.zeros_like(p) for p in params] for _ in range(2))
    target = np.stack([1 - toxic, toxic], 1)
    weight = weight / weight.sum()
    order = np.lexsort((np.arange(len(bags.text)), bags.text))
    first = np.searchsorted(bags.text[order], np.arange(len(texts)))
    for step in range(1, STEPS + 1):
        products = vectors @ softmax
        logits = np.stack([np.bincount(bags.passage, products[bags.gram, c], len(counts))
                           for c in (0, 1)], 1) * (GAIN / counts)[:, None] + bias
        margin = (logits[:, 1] - logits[:, 0])[order]
        peak = np.maximum.reduceat(margin, first)
        at_peak = np.flatnonzero(margin == np.repeat(peak, np.diff(np.append(first, len(margin)))))
        _, once = np.unique(bags.text[order][at_peak], return_index=True)
        chosen = order[at_peak[once]]  # the most toxic passage of each text
        odds = np.exp(logits[chosen] - logits[chosen].max(1, keepdims=True))
        slope = (odds / odds.sum(1, keepdims=True) - target) * weight[:, None]
        by_passage = np.zeros((len(counts), 2))
        by_passage[chosen] = slope * (GAIN / counts[chosen])[:, None]
        active = by_passage[bags.passage, 0] != 0
        passage, gram = bags.passage[active], bags.gram[active]
        by_gram = np.stack([np.bincount(gram, by_passage[passage, c], len(kept))
                            for c in (0, 1)], 1)
        slopes = [by_gram @ softmax.T + DECAY * vectors, vectors.T @ by_gram, slope.sum(0)]
        for p, g, m, s in zip(params, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-9)
    products = vectors @ softmax
    weights = np.zeros(BUCKETS, np.float32)
    weights[kept] = products[:, 1] - products[:, 0]
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on at most SAMPLE_ROWS rows of each class with doc_id, text and toxic (0 or 1).

    Both classes are drawn alike often and weighted back to their shares. Without rows
    of both classes nothing can be told apart, and every text scores 0.
    """
    rows = labelled.where("text is not null and toxic is not null").select("doc_id", "text", "toxic")
    shares = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    texts, toxic, weight = [], [], []
    for label in (0, 1):
        drawn = {r.text for r in sampled_rows(
            rows.where(F.col("toxic") == label), SAMPLE_ROWS, SAMPLE_CHARS)}
        texts += sorted(drawn)
        toxic += [label] * len(drawn)
        weight += [shares.get(label, 0) / max(1, len(drawn))] * len(drawn)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -30.0)
    return fit(texts, np.array(toxic, float), np.array(weight))


def toxicity_of(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Score from 0 to 1 of a whole text; null, empty and wordless texts score next to 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(scores(batch.to_pylist(), shared.value), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").distinct()
    model = train(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity_of(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
