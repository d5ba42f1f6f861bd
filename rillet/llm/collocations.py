"""Phrases whose words stand together more often than their parts explain.

Each task cuts its texts into shards and builds an index over the word numbers of a shard:
the rows of its Burrows-Wheeler transform, sorted by the first words. All rows that start
with the same phrase form an interval, whose length is the phrase's count. Intervals are
extended by one word to the left through the transform, and to the right as parts of
themselves, for all phrases at once. The counts of all shards are then summed by Spark.

Phrases of the greatest length are hardly ever frequent, so they are only counted if both
phrases that they consist of are. Those are told by a bit table of fixed size. It may let
rare phrases pass, which are dropped after summing, but never stops a frequent one.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.llm.components import stored
from rillet.llm.texts import read_table

LONGEST = 3
SHARD_WORDS = 1 << 20
TABLE_BITS = 26
RANKED_PARTS = 16
BREAK = b"\xff"
BREAKS = re.compile(rb"[.,;:!?\x0a-\x0d]+")
PHRASES = "lang string, words int, phrase string, n long"


def pieces_of(text: str | None) -> list[bytes]:
    """The words of a text with a BREAK, which no text holds, between its pieces.

    Lower-casing and splitting bytes touches ASCII alone, as it should here.
    """
    return BREAKS.sub(b" \xff ", (text or "").encode("utf-8", "surrogatepass").lower()).split()


class ShardIndex:
    """Rows of the transform of a shard, given as word numbers with 0 for a break.

    `first` has the word that each row starts with, `rest` the row that starts one word
    later in the text. Breaks must stand at both ends.
    """

    def __init__(self, numbers: np.ndarray) -> None:
        ahead = np.append(numbers, np.zeros(LONGEST, numbers.dtype))
        order = np.lexsort([ahead[k:k + len(numbers)] for k in range(LONGEST - 1, -1, -1)])
        self.first = numbers[order]
        # The n-th row before which a word stands is the rest of the n-th row starting with it.
        self.rest = np.argsort(numbers[order - 1], kind="stable")

    def extended(self, intervals: np.ndarray) -> np.ndarray:
        """The interval of each row after all phrases grew by one word to the left."""
        tail = intervals[self.rest]
        new = (self.first[1:] != self.first[:-1]) | (tail[1:] != tail[:-1])
        return np.concatenate([[0], np.cumsum(new)])

    def words(self, rows: np.ndarray, length: int) -> np.ndarray:
        """The first words of some rows, one line for each place."""
        out = np.empty((length, len(rows)), self.first.dtype)
        for k in range(length):
            out[k], rows = self.first[rows], self.rest[rows]
        return out


def starts(intervals: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(intervals, prepend=-1))


def slots(parts: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase in the table, from the checksums of its words."""
    code = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        code = (code ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return (code * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def counted(lang: str, words: list[list[bytes]], frequent: np.ndarray | None
            ) -> Iterator[pa.RecordBatch]:
    """Phrases of a shard with their counts.

    Without a table of frequent phrases these are all phrases below the greatest length,
    and the empty one, which counts all words. With it, these are the longest ones alone.
    """
    number: dict[bytes, int] = defaultdict(count().__next__)
    number[BREAK]
    numbers = np.concatenate([np.fromiter(map(number.__getitem__, part), np.int64, len(part))
                              for part in ([BREAK], *words)])
    index = ShardIndex(np.append(numbers, 0))
    names = pa.array(list(number), pa.binary())

    def batch(rows: np.ndarray, length: int, counts: np.ndarray) -> pa.RecordBatch:
        parts = [names.take(pa.array(w)) for w in index.words(rows, length)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())).cast(pa.string())
        n = len(rows)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang, pa.string()), n), pa.repeat(pa.scalar(length, pa.int32()), n),
             phrases, pa.array(counts, pa.int64())], ["lang", "words", "phrase", "n"])

    intervals = np.zeros(len(index.first), np.int64)
    if frequent is None:
        yield pa.RecordBatch.from_pylist(
            [{"lang": lang, "words": 0, "phrase": "", "n": int(np.count_nonzero(index.first))}],
            pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())]))
    for length in range(1, LONGEST):
        intervals = index.extended(intervals)
        rows = starts(intervals)
        unbroken = (index.words(rows, length) > 0).all(0)
        if frequent is None:
            counts = np.diff(np.append(rows, len(intervals)))
            yield batch(rows[unbroken], length, counts[unbroken])
    if frequent is not None:
        sums = np.array([zlib.crc32(w) for w in number], np.uint32)
        slot = slots([np.full(len(rows), zlib.crc32(lang.encode()), np.uint32),
                      *sums[index.words(rows, LONGEST - 1)]])
        held = unbroken & (frequent[slot >> 3] >> (slot & 7) & 1).astype(bool)
        # Extended to the right, a row's own phrase has to be frequent; to the left, its rest.
        both = held[intervals] & held[intervals[index.rest]]
        longer = index.extended(intervals)
        rows = starts(longer)
        counts = np.diff(np.append(rows, len(longer)))
        yield batch(rows[both[rows]], LONGEST, counts[both[rows]])


def shard_phrases(docs: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """lang, words, phrase and n of the phrases of every shard; see `counted`."""
    table = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def enumerate_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[list[bytes]]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = pieces_of(text)
                held[lang] += [words, [BREAK]]
                size += len(words)
                if size >= SHARD_WORDS:
                    for name, parts in held.items():
                        yield from counted(name, parts, table and table.value)
                    held.clear()
                    size = 0
        for name, parts in held.items():
            yield from counted(name, parts, table and table.value)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        enumerate_phrases, PHRASES)


def summed(phrases: DataFrame, least: int) -> DataFrame:
    """Counts over all shards, without phrases rarer than `least`."""
    total = phrases.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return stored(total.where((F.col("n") >= least) | (F.col("words") == 0)), "phrases")


def bit_table(phrases: DataFrame) -> np.ndarray:
    """A table of 2^TABLE_BITS bits in which those of the given phrases are set."""
    @F.arrow_udf("long")
    def slot(lang: pa.Array, phrase: pa.Array) -> pa.Array:
        sums = [[zlib.crc32(w) for w in (name.encode(), *words.encode().split(b" "))]
                for name, words in zip(lang.to_pylist(), phrase.to_pylist(), strict=True)]
        return pa.array(slots(list(np.array(sums, np.uint32).reshape(len(sums), -1).T)))

    bits = (phrases.select(slot("lang", "phrase").alias("slot"))
            .groupBy(F.shiftright("slot", 5).alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 5), "<u4")
    table[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return table.view(np.uint8)


def part_of(phrase: str, first: Column | int, length: Column | int) -> Column:
    """Some words of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def collocations(docs: DataFrame, least: int = 10, share: int = 50, most: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the best phrases of each language.

    A phrase of two or three words that occurs a >= `least` times is cut where its parts,
    with l and r occurrences, explain it best; its score is a * a / (l * r) in millionths.
    It gives way to any longer phrase around it with `share` percent of its occurrences.
    A null lang counts as `und`; null and empty texts hold no words. Repeated rows count
    each time, and other columns are ignored. n is the number of words in the language.
    """
    docs = docs.select("lang", "text")
    short = summed(shard_phrases(docs), least)
    pairs = short.where(F.col("words") == LONGEST - 1)
    known = short.unionByName(summed(shard_phrases(docs, bit_table(pairs)), least).where("words > 0"))
    found = known.where("words > 1").withColumnRenamed("n", "a")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": part_of("phrase", F.lit(1), F.col("k")),
                             "right": part_of("phrase", F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)),
                         ["lang", side])
    score = F.expr("(cast(a as decimal(38, 0)) * a * 1000000) div (cast(l as decimal(38, 0)) * r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "words", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
              .select("lang", "words", "phrase", "a", "best.l", "best.r", "best.score"))

    inner = F.transform(F.array(F.lit(1), F.lit(2)), lambda at: part_of("phrase", at, F.col("words") - 1))
    around = (found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    # The best of each share of a language go on, so no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", "part").orderBy(*order)
    some = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).withColumn(
        "rank", F.row_number().over(part)).where(F.col("rank") <= most)
    best = Window.partitionBy("lang").orderBy(*order)
    ranked = some.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    words = known.where("words = 0").select("lang", "n")
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
