"""How far the words of each source are from those of other sources and of its language.

1. One pass over the texts counts in how many documents each term stands. Terms with enough
   of them are kept, so the rest of the work is on a far smaller vocabulary.
2. The kept terms are dealt to shards, and each shard gets a minimal perfect hash: a function
   that gives every one of its terms a slot of its own, without gaps. It also leads terms
   that were not kept to some slot, so the term stored there is compared byte by byte.
3. The shards are sent to all tasks, as many at a time as BROADCAST_BYTES holds. A second
   pass over the texts raises counters in plain arrays, one array for each group.
4. Smoothed shares in whole billionths and their differences follow from the counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.llm.components import stored
from rillet.llm.shingles import SPREAD, byte_values, mixed, powers
from rillet.llm.texts import read_table

LEAST_DOCUMENTS = 30
SMOOTHING = 5
BILLION = 1_000_000_000
SHARD_TERMS = 1 << 15
BROADCAST_BYTES = 64 << 20
HELD_TERMS = 300_000
HELD_COUNTERS = 8_000_000

# Terms are runs of ASCII letters and of all characters beyond ASCII.
IN_TERM = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
BLANKED = bytes(b if IN_TERM[b] else 32 for b in range(256))


def lowered(text: str) -> bytes:
    """UTF-8 with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower()


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """lang, term and documents of all terms in at least that many documents of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def counts() -> Iterator[pa.RecordBatch]:
            for lang, terms in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
                     pa.array(list(terms), pa.binary()).cast(pa.string()),
                     pa.array(list(terms.values()), pa.int64())], ["lang", "term", "documents"])
            held.clear()

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held[lang].update(set(lowered(text).translate(BLANKED).split()))
            if sum(map(len, held.values())) > HELD_TERMS:
                yield from counts()
        yield from counts()

    found = docs.select("lang", "text").mapInArrow(count, "lang string, term string, documents long")
    return found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= least)


def codes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, wherever it stands."""
    values, _ = byte_values()
    up, down = powers(1 << max(16, len(data).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * up[:len(data)])])
    return mixed((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def joined(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms in one array, with their begins and ends."""
    end = np.cumsum([len(t) for t in terms], dtype=np.int64)
    return np.frombuffer(b"".join(terms), np.uint8), np.append(0, end)[:-1], end


def shard_of(code: np.ndarray, shards: int) -> np.ndarray:
    return ((code >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def places(code: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    seed = np.uint64((level + 1) * int(SPREAD) % (1 << 64))
    return (mixed(code + seed) % np.asarray(size, np.uint64)).astype(np.int64)


def perfect_hash(code: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """The slot of each code, the size of each level, and the slots by place, -1 for none.

    A level places the codes that no other one meets and leaves the rest to the next level.
    """
    slots, sizes, tables = np.empty(len(code), np.int64), [], []
    left, taken = np.arange(len(code)), 0
    while len(left):
        if len(sizes) == 64:
            raise ValueError("two terms have the same 64-bit hash")
        size = 2 * len(left)
        at = places(code[left], len(sizes), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        placed = left[alone]
        slots[placed] = taken + np.arange(len(placed))
        table = np.full(size, -1, "<i4")
        table[at[alone]] = slots[placed]
        sizes.append(size)
        tables.append(table)
        left, taken = left[~alone], taken + len(placed)
    return slots, sizes, np.concatenate(tables)


def hashed_shards(terms: DataFrame) -> DataFrame:
    """lang, shards, shard, terms by slot, and the levels of the shard's perfect hash."""
    @F.arrow_udf("int")
    def dealt(term: pa.Array, shards: pa.Array) -> pa.Array:
        code = codes(*joined(term.cast(pa.binary()).to_pylist()))
        return pa.array(shard_of(code, shards.to_numpy()).astype(np.int32))

    @F.arrow_udf("struct<terms: array<string>, sizes: array<int>, places: binary>")
    def hashed(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups.to_pylist():
            slots, sizes, table = perfect_hash(codes(*joined([t.encode() for t in group])))
            by_slot = [group[k] for k in np.argsort(slots)]
            out.append({"terms": by_slot, "sizes": sizes, "places": table.tobytes()})
        return pa.array(out, pa.struct([("terms", pa.list_(pa.string())), ("sizes", pa.list_(pa.int32())),
                                        ("places", pa.binary())]))

    shards = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))
    return (terms.join(shards, "lang").withColumn("shard", dealt("term", "shards"))
            .groupBy("lang", "shards", "shard").agg(F.collect_list("term").alias("terms"))
            .select("lang", "shards", "shard", hashed("terms").alias("h")).select("lang", "shards", "shard", "h.*"))


class SlotIndex(NamedTuple):
    """The perfect hashes of some shards of a language, side by side.

    `sizes` and `starts` have a line for each shard and a column for each level; shards that
    are not here have no place. `first` is the first slot of each shard.
    """

    sizes: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, rows: list[dict]) -> SlotIndex:
        sizes = np.zeros((rows[0]["shards"], max(len(r["sizes"]) for r in rows)), np.int64)
        starts, first = np.zeros_like(sizes), np.zeros(len(sizes), np.int64)
        at = slot = 0
        for r in rows:
            k, n = r["shard"], len(r["sizes"])
            sizes[k, :n] = r["sizes"]
            starts[k, :n] = at + np.cumsum([0, *r["sizes"][:-1]])
            first[k] = slot
            at, slot = at + sum(r["sizes"]), slot + len(r["terms"])
        table = np.concatenate([np.frombuffer(r["places"], "<i4") for r in rows])
        return cls(sizes, starts, table, first, *joined([t.encode() for r in rows for t in r["terms"]]))

    def find(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The slot of each run of bytes that is a stored term, else -1."""
        code = codes(data, begin, end)
        shard = shard_of(code, len(self.sizes))
        slots = np.full(len(code), -1, np.int64)
        left = np.arange(len(code))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[shard[left], level] > 0]
            s = shard[left]
            found = self.places[self.starts[s, level] + places(code[left], level, self.sizes[s, level])]
            hit = found >= 0
            slots[left[hit]] = self.first[s[hit]] + found[hit]
            left = left[~hit]
        length = end - begin
        maybe = np.flatnonzero(slots >= 0)
        maybe = maybe[length[maybe] == (self.end - self.begin)[slots[maybe]]]
        out = np.full(len(code), -1, np.int64)
        if len(maybe):
            n = length[maybe]
            edges = np.cumsum(n) - n
            inside = np.arange(n.sum()) - np.repeat(edges, n)
            differs = (data[np.repeat(begin[maybe], n) + inside]
                       != self.keys[np.repeat(self.begin[slots[maybe]], n) + inside])
            same = ~np.logical_or.reduceat(differs, edges)
            out[maybe[same]] = slots[maybe[same]]
        return out


def recounted(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """lang, source, term and n, the occurrences of the terms of some shards in each group."""
    rows = defaultdict(list)
    for row in shards.toArrow().to_pylist():
        rows[row["lang"]].append(row)
    sent = docs.sparkSession.sparkContext.broadcast({lang: SlotIndex.of(r) for lang, r in rows.items()})

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], np.ndarray] = {}

        def counts() -> Iterator[pa.RecordBatch]:
            for (lang, source), counters in held.items():
                index, slots = sent.value[lang], np.flatnonzero(counters)
                terms = [index.keys[b:e].tobytes() for b, e in zip(index.begin[slots], index.end[slots])]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(slots)),
                     pa.repeat(pa.scalar(source, pa.string()), len(slots)),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counters[slots])],
                    ["lang", "source", "term", "n"])
            held.clear()

        for batch in batches:
            groups = defaultdict(list)
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if lang in sent.value:
                    groups[lang, source].append(lowered(text))
            for group, texts in groups.items():
                index = sent.value[group[0]]
                data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
                edges = np.flatnonzero(np.diff(IN_TERM[data])) + 1
                slots = index.find(data, edges[::2], edges[1::2])
                if group not in held:
                    if sum(map(len, held.values())) + len(index.begin) > HELD_COUNTERS:
                        yield from counts()
                    held[group] = np.zeros(len(index.begin), np.int64)
                np.add.at(held[group], slots[slots >= 0], 1)
        yield from counts()

    return docs.select("lang", "source", "text").mapInArrow(
        recount, "lang string, source string, term string, n long")


def group_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """lang, source, term and n > 0 for all terms, in as many passes as the shards need."""
    size = F.octet_length("places") + F.aggregate(
        "terms", F.lit(0).cast("long"), lambda a, t: a + F.octet_length(t) + 16)
    # One row for each shard of terms, so the running size stays small.
    running = F.sum(size).over(Window.orderBy("lang", "shard"))
    shards = stored(hashed_shards(terms).withColumn(
        "pass", F.floor(running / BROADCAST_BYTES).cast("int")), "term-shards")
    passes = [r[0] for r in shards.select("pass").distinct().orderBy("pass").collect()]
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, term string, n long")
    for k in passes:
        counts = counts.unionByName(recounted(docs, shards.where(F.col("pass") == k).drop("pass")))
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """One more than the smoothed share of a term in whole billionths, rounded down."""
    weight = (n + SMOOTHING).cast("decimal(28,0)") * BILLION
    whole = (total + SMOOTHING * terms).cast("decimal(28,0)")
    return F.when(terms > 0, F.call_function("div", weight, whole) + 1)


def distances(vectors: DataFrame) -> DataFrame:
    """lang, i, j and value: summed differences between the places of all vectors of a language.

    A row has a vector `base` and the places `at` where it differs from it, with `values`.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = defaultdict(list)
            for row in batch.to_pylist():
                rows[row["lang"]].append(row)
            for lang, some in rows.items():
                matrix = np.array([r["base"] for r in some], np.int64)
                for line, r in zip(matrix, some, strict=True):
                    line[r["at"]] = r["values"]
                total = totals.setdefault(lang, np.zeros((matrix.shape[1],) * 2, np.int64))
                for k, column in enumerate(matrix.T):
                    total[k] += np.abs(matrix - column[:, None]).sum(0)
        for lang, total in totals.items():
            i, j = np.nonzero(~np.eye(len(total), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(i)), pa.array(i), pa.array(j),
                 pa.array(total[i, j])], ["lang", "i", "j", "value"])

    parts = vectors.select("lang", "base", "at", "values").mapInArrow(
        compare, "lang string, i long, j long, value long")
    return parts.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, most: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank for each (lang, source) group of documents.

    Part `pair` lists the other sources of the language by how far their shares of all kept
    terms are from the group's. Part `term` lists up to `most` terms that the group has more
    of than its language. Null texts, languages and sources count as empty. Repeated rows
    count each time, and other columns are ignored. The result of `pair` has a row for every
    two sources of a language, so their number should be modest.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(kept_terms(docs, least), "kept-terms")
    counts = stored(group_counts(docs, terms), "group-counts")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(
        docs.select("lang", "source").distinct().join(sizes, "lang", "left")
        .join(totals, ["lang", "source"], "left").fillna(0, ["terms", "total"])
        .withColumn("place", place), "groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn(
        "p", share(F.col("n"), F.col("total"), F.col("terms")))
    nothing = F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0))
    bases = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", nothing.alias("p"))))["p"]
                                       .alias("base"))
    vectors = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("v"))
               .join(bases, "lang").select("lang", "base", F.col("v.place").alias("at"), F.col("v.p").alias("values")))
    # A vector without differences for each language, so those without terms have pairs too.
    even = bases.select("lang", F.transform("base", lambda _: F.lit(0).cast("long")).alias("base"),
                        F.array().cast("array<int>").alias("at"), F.array().cast("array<long>").alias("values"))
    names = groups.select("lang", "source", "place")
    pairs = (distances(vectors.unionByName(even))
             .join(names.withColumnRenamed("place", "i"), ["lang", "i"])
             .join(names.select("lang", F.col("source").alias("item"), F.col("place").alias("j")), ["lang", "j"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    all_terms = whole.groupBy("lang").agg(F.sum("n").alias("total")).join(sizes, "lang")
    expected = whole.join(all_terms, "lang").select(
        "lang", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    higher = (shares.join(expected, ["lang", "term"]).where("p > q")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      (F.col("p") - F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [found.withColumn("rank", F.row_number().over(order)) for found in (pairs, higher)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= most))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of all documents are from each other and from their language."""
    return divergence(read_table(spark, tables_dir, "documents"))
