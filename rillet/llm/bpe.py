"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding merges the pair of lowest rank again and again. The same ids follow
from a left-to-right pass: every prefix of a word has exactly one encoding, so exactly one
last token. An automaton lists the vocabulary's tokens that end at a position; the last
token is the one that can stand beside the last token of the prefix before it, which means
that no merge across their border would have come first. Back-pointers give the ids.
The pass is linear in the word's length, also for words of a million letters.
"""

from __future__ import annotations

import json
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.texts import ChunkIds, WordRules, read_table, tokenizer_file

NEVER = 1 << 30
PAIRS_KEPT = 300_000


class PrefixEncoder:
    """Encodes words of the byte alphabet with a vocabulary that marks word ends."""

    def __init__(self, model: dict):
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.merged: dict[int, int] = {}
        # Merges are listed by rank and each makes one token, whose id rises with the rank.
        for merge in model["merges"]:
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, token = vocab[a], vocab[b], vocab[a + b]
            self.left[token], self.right[token] = x, y
            self.merged[x << 16 | y] = token
        self.base = {t: i for t, i in vocab.items() if i not in self.left}
        self.pairs: dict[int, bool] = {}
        self._build_automaton(vocab)

    def _symbols(self, token: str) -> list[int]:
        """Ids of the letters of a token; the last letter of a word is a symbol of its own."""
        if token.endswith(self.end) and len(token) > len(self.end):
            token = token[: -len(self.end)]
            return [self.base[c] for c in token[:-1]] + [self.base[token[-1] + self.end]]
        return [self.base[c] for c in token]

    def _build_automaton(self, vocab: dict[str, int]) -> None:
        """States are the prefixes of tokens; `shorter` leads to the longest proper suffix."""
        self.step: list[dict[int, int]] = [{}]
        self.token, self.length = [-1], [0]
        leaf: dict[int, int] = {}
        for text, token in vocab.items():
            if token in self.left and not self._neighbours(
                    self.left[token], self.right[token], token):
                continue  # its own letters encode differently, so it never occurs
            state = 0
            symbols = self._symbols(text)
            for s in symbols:
                following = self.step[state].get(s)
                if following is None:
                    if self.step[state] is leaf:
                        self.step[state] = {}
                    following = self.step[state][s] = len(self.token)
                    self.step.append(leaf)
                    self.token.append(-1)
                    self.length.append(0)
                state = following
            self.token[state], self.length[state] = token, len(symbols)
        self.shorter = [0] * len(self.token)
        self.ending = [0] * len(self.token)  # nearest state on the suffix path with a token
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for s, child in self.step[state].items():
                up = self.shorter[state]
                while up and s not in self.step[up]:
                    up = self.shorter[up]
                self.shorter[child] = self.step[up].get(s, 0) if state else 0
                above = self.shorter[child]
                self.ending[child] = above if self.token[above] >= 0 else self.ending[above]
                queue.append(child)

    def _neighbours(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether tokens a and b, side by side, form with no merge across their border.

        A part x at the right edge of a exists until the merge that swallows it; so does a
        part y at the left edge of b. If x and y merge at a rank before both ends, the
        border is lost. At equal ranks the leftmost pair merges first.
        """
        x, x_ends = a, until
        while True:
            y, y_ends = b, until
            while True:
                token = self.merged.get(x << 16 | y)
                if token is not None and token < x_ends and token <= y_ends and token != until:
                    return False
                if y not in self.left:
                    break
                y_ends, y = y, self.left[y]
            if x not in self.right:
                return True
            x_ends, x = x, self.right[x]

    def encode_word(self, word: str) -> list[int]:
        symbols = [self.base[c] for c in word[:-1]] + [self.base[word[-1] + self.end]]
        step, shorter, ending = self.step, self.shorter, self.ending
        tokens, lengths, pairs = self.token, self.length, self.pairs
        last, cut = [0], [0]
        state = i = 0
        for s in symbols:
            i += 1
            while s not in step[state]:
                state = shorter[state]
            state = step[state][s]
            match = state if tokens[state] >= 0 else ending[state]
            while True:
                token = tokens[match]
                start = i - lengths[match]
                if not start:
                    break
                key = last[start] << 16 | token
                fits = pairs.get(key)
                if fits is None:
                    if len(pairs) >= PAIRS_KEPT:
                        pairs.clear()
                    fits = pairs[key] = self._neighbours(last[start], token)
                if fits:
                    break
                match = ending[match]
            last.append(token)
            cut.append(start)
        ids = []
        while i:
            ids.append(last[i])
            i = cut[i]
        ids.reverse()
        return ids


class TextCodec:
    """Whole texts to ids and back."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        self.chunks = ChunkIds(WordRules(rules), PrefixEncoder(rules["model"]).encode_word)
        words = {i: t for t, i in rules["model"]["vocab"].items()}
        words |= {t["id"]: t["content"] for t in rules["added_tokens"]}
        self.written = [words.get(i, "") for i in range(max(words) + 1)]

    def decode(self, ids: bytes) -> str:
        """Tokens as the vocabulary writes them, joined by blanks: the file names no decoder."""
        return " ".join(map(self.written.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def text_codec(path: str) -> TextCodec:
    return TextCodec(path)


def encoded(text: Column, path: str | None = None) -> Column:
    """Struct of `token_ids` (little-endian unsigned 32-bit integers) and `decoded` text.

    Null, empty and all-blank texts have no ids and decode to the empty text.
    """
    file = tokenizer_file(path)

    @F.arrow_udf("struct<token_ids: binary, decoded: string>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = text_codec(file)
        for batch in texts:
            ids = [codec.chunks.encode(t) for t in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                ["token_ids", "decoded"])
        # Workers live on for other stages, which need the memory that Arrow holds back.
        pa.default_memory_pool().release_unused()

    return encode(text)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, token_ids and decoded for every row of docs; other columns are left out.

    Repeated rows and repeated ids each give a row, so an empty table gives none.
    """
    return docs.select("doc_id", encoded(F.col("text"), path).alias("e")).select("doc_id", "e.*")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    e = encode_documents(read_table(spark, tables_dir, "documents"))
    return e.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
