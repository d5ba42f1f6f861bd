"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import scratch_path

CONTRACTED = 1_000_000


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame, written to shared storage and read back, so its lineage starts anew."""
    path = f"{scratch_path(frame.sparkSession, purpose)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def to_smallest(edges: DataFrame) -> DataFrame:
    """Of edges (a, b), lead each b and its a to the smallest b of that a.

    Minima are taken before the join back, so a node with very many edges is combined
    within tasks, and the join can split it.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(smallest, "a")


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of some edges and the smallest node that each is connected with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.split(place, 2)
    label = np.arange(len(nodes))
    while (label[x] != label[y]).any():
        low = np.minimum(label[x], label[y])
        np.minimum.at(label, label[x], low)
        np.minimum.at(label, label[y], low)
        while (label[label] != label).any():
            label = label[label]
    return nodes, nodes[label]


def contracted(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the same components: each task leads its nodes to their smallest one.

    A task takes up to CONTRACTED edges at a time as they come, so nothing is shuffled.
    """
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def stars() -> pa.RecordBatch:
            a, b = (np.concatenate([h.column(k).to_numpy() for h in held]) for k in (0, 1))
            nodes, low = smallest_reachable(a, b)
            led = nodes != low
            return pa.RecordBatch.from_arrays([pa.array(nodes[led]), pa.array(low[led])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(h.num_rows for h in held) >= CONTRACTED:
                yield stars()
                held.clear()
        if held:
            yield stars()

    return edges.select("a", "b").mapInArrow(contract, "a long, b long")


def finished(edges: DataFrame) -> bool:
    """Whether every node has one edge to a node that has none of its own."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("leads")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("leads")))
    node = ends.groupBy("node").agg(F.sum("leads").alias("leads"), F.min("leads").alias("least"))
    return node.where("leads > 1 or (leads = 1 and least = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for all nodes of edges (a, b) of longs.

    Alternates two steps that keep all components: larger neighbours are led to a node's
    smallest neighbour, then smaller ones. The number of rounds grows with the logarithm
    of the graph, also for long chains. Before each round, tasks contract what they hold,
    which leaves little to do unless connected edges are spread over many tasks.
    """
    pairs = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "graph")
    while True:
        pairs = stored(contracted(pairs), "graph")
        if finished(pairs):
            break
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = to_smallest(large.where("a != b").distinct())
        pairs = stored(small.select("a", F.col("low").alias("b")).union(
            small.select("b", "low")).where("a != b").distinct(), "graph")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
