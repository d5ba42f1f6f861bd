"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams (one to three letters, blank
included) that both hold, divided by the root of the product of their own numbers. A text is
described by its kernel values with a bounded set of landmark texts (Nyström), on which
one kernel ridge regression per language is fitted against the rest. Scoring a batch is two
matrix products: n-gram presence by landmarks, and kernel values by weights.

Only n-grams that landmarks hold can count, so they are all that is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.characters import folded_letters, pieces, sampled_rows
from rillet.llm.texts import read_table

SAMPLE_ROWS = 3000
SAMPLE_CHARS = 20_000
LANDMARKS = 160
ALPHABET = 96
SCRIPT_SIGNS = 32
SCRIPT_BLOCK = 128
RIDGE = 1e-3
BATCH_TEXTS = 128
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """`grams` leads from an n-gram's code to its column in `landmarks`, or to -1."""

    languages: list[str]
    alphabet: np.ndarray
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def gram_codes(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of the n-grams of one, two and three letters that start at each position."""
    one = letters.astype(np.int32)
    yield one
    two = (one[:-1] + 1) * ALPHABET + one[1:]
    yield two
    yield two[:-1] * ALPHABET + one[2:] + ALPHABET


def presence(texts: list[str | None], alphabet: np.ndarray, grams: np.ndarray,
             width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams each text holds, and which texts have a letter."""
    found = np.zeros((len(texts), width + 1), np.float32)  # the last column takes the unknown
    lettered = np.zeros(len(texts), bool)
    for piece in pieces(texts, overlap=2):
        letters = alphabet[piece.letters]
        row = piece.spread(piece.rows) * (width + 1)
        for codes in gram_codes(letters):
            found.reshape(-1)[row[: len(codes)] + grams[codes]] = 1
        lettered[piece.rows] |= np.logical_or.reduceat(letters > 0, piece.borders)
    return found[:, :-1], lettered


def kernel(found: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    own = np.maximum(found.sum(1), 1)
    return found @ landmarks.T / np.sqrt(own[:, None] * np.maximum(landmarks.sum(1), 1))


def fit(texts: list[str], languages: list[str]) -> LanguageModel | None:
    """Fit on labelled texts in drawn order; the first of each language become landmarks."""
    names = sorted(set(languages))
    if not names:
        return None
    fold = folded_letters()
    seen = np.zeros(len(fold), np.int64)
    for piece in pieces(texts):
        seen += np.bincount(piece.letters, minlength=len(fold))
    # Digits, fractions and the like say nothing about a language.
    letters = np.array([i for i in np.unique(fold) if i and chr(i).isalpha()])
    # Letters without a sign of their own share one with their neighbours, so scripts stay apart.
    alphabet = np.zeros(len(fold), np.uint8)
    alphabet[letters] = 1 + letters // SCRIPT_BLOCK % SCRIPT_SIGNS
    order = letters[np.argsort(-seen[letters], kind="stable")]
    common = order[: ALPHABET - 1 - SCRIPT_SIGNS]
    common = common[seen[common] > 0]
    alphabet[common] = 1 + SCRIPT_SIGNS + np.arange(len(common))

    each = max(1, LANDMARKS // len(names))
    chosen = [i for name in names
              for i in [k for k, x in enumerate(languages) if x == name][:each]]
    everything = np.zeros((ALPHABET + 2) * ALPHABET * ALPHABET, np.int32)
    for piece in pieces([texts[i] for i in chosen], overlap=2):
        for codes in gram_codes(alphabet[piece.letters]):
            everything[codes] = 1
    width = int(everything.sum())
    grams = np.where(everything > 0, np.cumsum(everything) - 1, width).astype(np.int32)

    landmarks, _ = presence([texts[i] for i in chosen], alphabet, grams, width)
    left = np.zeros((len(chosen), len(chosen)))
    right = np.zeros((len(chosen), len(names)))
    for at in range(0, len(texts), BATCH_TEXTS):
        found, _ = presence(texts[at:at + BATCH_TEXTS], alphabet, grams, width)
        k = kernel(found, landmarks).astype(np.float64)
        y = np.array([[1.0 if x == n else -1.0 for n in names]
                      for x in languages[at:at + BATCH_TEXTS]])
        left += k.T @ k
        right += k.T @ y
    between = kernel(landmarks, landmarks).astype(np.float64)
    left += RIDGE * len(texts) * (between + 1e-6 * np.eye(len(chosen)))
    return LanguageModel(names, alphabet, grams, landmarks.astype(np.uint8),
                         np.linalg.solve(left, right).astype(np.float32))


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit on a sample of at most SAMPLE_ROWS rows with doc_id, text and lang."""
    rows = sampled_rows(labelled.where("text is not null and lang is not null")
                        .select("doc_id", "text", "lang"), SAMPLE_ROWS, SAMPLE_CHARS)
    return fit([r.text for r in rows], [r.lang for r in rows])


def language_of(text: Column, model: LanguageModel | None, spark: SparkSession) -> Column:
    """Struct of `lang_pred` and `score` (0 to 1) of a whole text.

    Texts that are null or hold no letter are `und` with score 0, as are all texts when
    there was nothing to learn from. Equal scores go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        landmarks = None if m is None else m.landmarks.astype(np.float32)
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            for at in range(0, len(batch), BATCH_TEXTS):
                texts = batch.slice(at, BATCH_TEXTS).to_pylist()
                if m is None:
                    names += [UNKNOWN] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                found, lettered = presence(texts, m.alphabet, m.grams, m.landmarks.shape[1])
                margins = kernel(found, landmarks) @ m.weights
                best = margins.argmax(1)
                names += [m.languages[b] if ok else UNKNOWN
                          for b, ok in zip(best, lettered, strict=True)]
                sure = np.clip((margins.max(1) + 1) / 2, 0, 1)
                scores += np.where(lettered, sure, 0).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["lang_pred", "score"])

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language_of(F.col("text"), model, spark).alias("found")
                       ).select("doc_id", "held_out", "found.*")
