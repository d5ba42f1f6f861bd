"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

1. Every text becomes a set of word shingles. Documents with equal sets are one node, so
   thousands of copies cost no more than one.
2. Bands of the sketch's registers are bucket keys. The bands are chosen so that a pair at
   the threshold misses all of them less than once in a million.
3. Nodes of a bucket belong to one neighbourhood. A pair that is alone in its bucket is
   dropped when the estimate, corrected for chance collisions, is far below the threshold.
4. Within a neighbourhood the exact similarities are computed on whole sets. Large
   neighbourhoods are split into blocks, and each pair of blocks is a unit of work, so no
   task holds more than two blocks and no pair is left out.
5. Links join nodes to components, whose smallest doc_id stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import components, stored
from rillet.llm.shingles import MANTISSA, REGISTERS, shingle_set, sketch
from rillet.llm.texts import read_table

MISSED = 1e-6
DEVIATIONS = 6
BLOCK_SHINGLES = 1_000_000


def band_rows(threshold: float) -> int:
    """The longest bands that miss a pair at the threshold less often than MISSED."""
    return max(r for r in range(1, 13)
               if r == 1 or (1 - threshold ** r) ** (REGISTERS // r) < MISSED)


def described(text: Column, words: int) -> Column:
    """Struct of the set's size, a digest of the whole set and its sketch."""
    @F.arrow_udf("struct<n_shingles: long, digest: binary, registers: binary>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from hashlib import blake2b

        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch.to_pylist():
                hashes = shingle_set(text, words)
                sizes.append(len(hashes))
                digests.append(blake2b(hashes.tobytes(), digest_size=16).digest())
                sketches.append(sketch(hashes).tobytes() if len(hashes) else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.binary())], ["n_shingles", "digest", "registers"])

    return describe(text)


def chance(size: int) -> float:
    """How often registers of two unrelated sets agree: equal zeros and equal mantissa."""
    each = max(1.0, size / REGISTERS)
    z = np.arange(64)
    p = (1 - 0.5 ** (z + 1)) ** each - (1 - 0.5 ** z) ** each
    return float((p ** 2).sum()) / (1 << MANTISSA)


def estimated(left: Column, right: Column, size: Column) -> Column:
    """Jaccard similarity by the share of equal registers, without chance collisions."""
    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array, n: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), "<u2").reshape(-1, REGISTERS) for v in (a, b))
        c = np.array([chance(k) for k in n.to_pylist()])
        return pa.array(((x == y).mean(1) - c) / (1 - c), pa.float64())

    return estimate(left, right, size)


def neighbourhoods(nodes: DataFrame, threshold: float) -> DataFrame:
    """node and neighbourhood of all nodes that share a bucket with another one."""
    rows = band_rows(threshold)
    keys = F.array(*[F.xxhash64(F.lit(b), F.expr(f"substring(registers, {2 * rows * b + 1}, {2 * rows})"))
                     for b in range(REGISTERS // rows)])
    # A set that is smaller than this can only be linked with an equal one.
    smallest = int(threshold / (1 - threshold)) if threshold < 1 else 1 << 62
    banded = nodes.where(F.col("n_shingles") >= smallest).select("node", F.explode(keys).alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("members")
                                       ).where("members > 1")
    pairs = (banded.join(shared, "key").where("node != first").groupBy("node", "first")
             .agg(F.max("members").alias("members")))
    pairs = stored(pairs, "bucket-pairs")
    registers = nodes.select("node", "registers", "n_shingles")
    alone = (pairs.where("members = 2").join(registers, "node")
             .join(registers.select(F.col("node").alias("first"), F.col("registers").alias("other")), "first"))
    margin = DEVIATIONS * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    alone = alone.where(estimated(F.col("registers"), F.col("other"), F.col("n_shingles"))
                        >= threshold - margin)
    edges = pairs.where("members > 2").select("node", "first").union(alone.select("node", "first"))
    return components(edges.toDF("a", "b")).withColumnRenamed("component", "neighbourhood")


def links_among(nodes: list[int], sets: list[np.ndarray], threshold: Fraction
                ) -> Iterator[tuple[int, int]]:
    """Links that join all nodes which chains of similar sets connect, and no others.

    Each set is compared with all that no chain has reached yet, in one pass over their
    shingles.
    """
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    own = np.split(places, np.cumsum(sizes)[:-1])
    marks = np.zeros(int(places.max()) + 1, np.int32)
    up, down = threshold.numerator, threshold.denominator
    left, alive, queue = np.arange(len(sets)), np.ones(len(sets), bool), []
    pool, starts = places, np.cumsum(sizes) - sizes
    while alive.any():
        if not queue:
            seed = int(alive.argmax())
            alive[seed] = False
            queue.append(int(left[seed]))
        if 2 * np.count_nonzero(alive) < len(left):
            left = left[alive]
            if not len(left):
                return
            alive = np.ones(len(left), bool)
            pool = np.concatenate([own[i] for i in left])
            starts = np.cumsum(sizes[left]) - sizes[left]
        i = queue.pop()
        marks[own[i]] = 1
        common = np.add.reduceat(marks[pool], starts)
        marks[own[i]] = 0
        similar = alive & (down * common >= up * (sizes[i] + sizes[left] - common))
        alive &= ~similar
        for j in left[similar].tolist():
            queue.append(j)
            yield nodes[i], nodes[j]


def confirmed_links(texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Links (a, b) from rows of node, neighbourhood, n_shingles and text."""
    total = texts.groupBy("neighbourhood").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # One block meets itself; of several, each meets every other one.
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, F.col("block")).alias("i"), F.greatest(k, F.col("block")).alias("j")))
    units = F.filter(others, lambda u: (F.col("blocks") == 1) | (u["i"] != u["j"]))
    work = (texts.join(total.withColumn("blocks", blocks).drop("total"), "neighbourhood")
            .withColumn("block", block).withColumn("unit", F.explode(units))
            .select(F.xxhash64("neighbourhood", "unit").alias("unit"), "node", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = list(links_among(nodes, sets, threshold)) if len(nodes) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for u, node, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if u != unit:
                    if len(nodes) > 1:
                        yield links()
                    unit, nodes, sets = u, [], []
                nodes.append(node)
                sets.append(shingle_set(text, words))
        if len(nodes) > 1:
            yield links()

    return work.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long")


def row_components(docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id for every row of docs.

    Texts without words (null, empty, blank) have no shingle and stay on their own, as do
    rows without doc_id, whose component is null. Nodes are 64-bit digests of whole sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              described(F.col("text"), words).alias("d"))
                  .select("doc_id", "text_hash", F.xxhash64("d.digest").alias("node"),
                          "d.n_shingles", "d.registers"), "shingle-sets")
    grouped = F.expr("n_shingles > 0 and doc_id is not null")
    nodes = stored(sets.where(grouped).groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("r"), F.max("n_shingles").alias("n_shingles"),
        F.max("registers").alias("registers")).select("node", "r.*", "n_shingles", "registers"),
        "distinct-sets")
    near = nodes.drop("registers").join(neighbourhoods(nodes, float(threshold)), "node")
    # One text for each node, also where a row is repeated many times.
    texts = (docs.withColumn("text_hash", F.xxhash64("text")).join(near, ["doc_id", "text_hash"])
             .select("neighbourhood", "node", "n_shingles", "text").dropDuplicates(["node"]))
    joined = components(confirmed_links(texts, words, threshold))
    known = nodes.select("node", "doc_id").join(joined, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    owner = known.join(smallest, "component").select("node", "component_id")
    return (sets.select("doc_id", "text_hash", "n_shingles", F.when(grouped, F.col("node")).alias("node"))
            .join(owner, "node", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates(docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs.

    `component_id` is the smallest doc_id that chains of similar documents reach; that
    document is kept. Repeated rows each give a row. Other columns are left out.
    """
    return row_components(docs, words, threshold).drop("text_hash").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_duplicates(docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """One row of each component, with all its columns.

    Rows without doc_id or words are components of their own. Rows that repeat both doc_id
    and text count as one.
    """
    found = stored(row_components(docs, words, threshold), "row-components")
    grouped = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    gone = found.where(grouped & (F.col("doc_id") != F.col("component_id"))).select(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    kept = docs.join(gone, (F.col("doc_id") == F.col("gone_id"))
                     & (F.xxhash64("text") == F.col("gone_hash")), "left_anti")
    # Ids hardly ever repeat, so the texts are only moved to find repeats if there are any.
    repeated = found.groupBy("doc_id", "text_hash").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 3, Fraction(85, 100))
