"""Steps that the text operators share: reading, bounded batches, chunked encoding."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 1024
BATCH_BYTES = 2 << 20
GENERATION = 75_000
LIBRARY_GENERATION = 450_000
LONGEST_CACHED = 48

# What the word tokenizer's rule file calls white space; str.split() also cuts at the
# four ASCII separators below, which that file treats as symbols.
NOT_SPACE = regex.compile(
    r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the collection, with Arrow batches bounded by bytes.

    Texts vary from nothing to megabytes, so a fixed number of rows says little about
    the memory a Python worker needs; the byte bound does.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once for each row.

    Spark computes an expression inside a lambda anew for each element, which is quadratic
    in a text's length if the expression is an array over the whole text.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def tokenizer_file(path: str | None = None) -> str:
    """The given tokenizer file, or the word tokenizer in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split_chunks(text: str) -> list[str]:
    """The runs of a text between white space, which no token ever crosses."""
    return NOT_SPACE.findall(text) if SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte value.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 upwards in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordRules:
    """Normalisation and word splitting of a lower-casing byte-level word tokenizer.

    Letters that Unicode gained after version 16 may be split off as symbols or not,
    depending on the version that each library knows.
    """

    def __init__(self, rules: dict):
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")")
        self.word = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk in the byte alphabet; special tokens stay as they are."""
        if "<|" in chunk:
            parts = self.special_pattern.split(chunk)
            return [w for p in parts for w in ([p] if p in self.special else self.plain_words(p))]
        return self.plain_words(chunk)

    def plain_words(self, part: str) -> list[str]:
        if part.isascii():
            part = part.lower()
        else:
            # Letters are lowered one by one, so a capital sigma never takes its final form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        if part.isalpha():
            words = [part]
        elif part[-1:].isascii() and part[:-1].isalpha():
            words = [part[:-1], part[-1]]
        else:
            words = self.word.findall(part)
        return words if part.isascii() and part.isprintable() else [
            w.encode("utf-8").decode("latin-1").translate(self.letters) for w in words]


class Remembered(dict):
    """A function's bytes by text, remembered within a worker.

    Most words of a collection repeat. The memory is bounded: two generations are kept,
    a full one replaces the older, and very long texts are never kept.
    """

    def __init__(self, compute: Callable[[str], bytes], generation: int = GENERATION):
        super().__init__()
        self.compute, self.generation = compute, generation
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        result = self.older.get(text)
        if result is None:
            result = self.compute(text)
        if len(text) <= LONGEST_CACHED:
            if len(self) >= self.generation:
                self.older = dict(self)
                self.clear()
            self[text] = result
        return result


class ChunkIds:
    """Texts to token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, rules: WordRules, encode_word: Callable[[str], Iterable[int]],
                 generation: int = GENERATION):
        special = rules.special
        words = Remembered(lambda w: array(
            "I", [special[w]] if w in special else encode_word(w)).tobytes(), generation)
        self.chunks = Remembered(lambda c: b"".join(map(words.__getitem__, rules.words(c))), generation)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        return b"".join(map(self.chunks.__getitem__, split_chunks(text or "")))


@lru_cache(maxsize=1)
def library_chunks(path: str) -> ChunkIds:
    """A chunk encoder whose words go through the tokenizers library's own model."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path).model
    with open(path, encoding="utf-8") as f:
        rules = WordRules(json.load(f))
    return ChunkIds(rules, lambda word: [t.id for t in model.tokenize(word)], LIBRARY_GENERATION)
