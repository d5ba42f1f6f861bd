"""Token-id files: a range asymmetric numeral system over interleaved lanes.

A file is a Parquet table with one row per segment. A segment holds whole documents in
ascending doc_id order, one frequency table counted over all its tokens, and blocks that
are coded independently with that table. Within a block, token i belongs to lane
i mod LANES; each lane is a coder of its own, so a step codes LANES tokens at once.
A block keeps the lanes' states and its place in the stream at every checkpoint, so a
reader can start there, and a checksum of its ids.

Coding keeps a 64-bit state per lane in [2^31, 2^63) and moves 32 bits at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rillet.llm.texts import library_chunks, read_table, tokenizer_file
from rillet.session import scratch_path

END_ID = 1
LANES = 512
BLOCK_TOKENS = 1 << 17
CHECKPOINT_STEPS = 128
SEGMENT_TOKENS = 1 << 20
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)

BLOCK = pa.struct([("n_docs", pa.int32()), ("n_tokens", pa.int64()), ("words", pa.binary()),
                   ("states", pa.binary()), ("places", pa.binary()), ("crc32", pa.int64())])
SEGMENT = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("symbols", pa.binary()), ("counts", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(BLOCK))])
SEGMENT_DDL = ("part int, start long, symbols binary, counts binary, doc_ids array<long>, "
               "lengths array<long>, blocks array<struct<n_docs: int, n_tokens: long, "
               "words: binary, states: binary, places: binary, crc32: long>>")


def scaled_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, scaled to sum up to 2^SCALE_BITS, none below 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    scaled = np.maximum(1, counts * (total - len(symbols)) // counts.sum())
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


def encode_block(places: np.ndarray, freq: np.ndarray, begin: np.ndarray) -> dict:
    """Code the tokens of a block, given as places in the segment's table.

    The last token is coded first, so that reading runs forwards.
    """
    n = len(places)
    steps = -(-n // LANES)
    state = np.full(LANES, LOW, np.uint64)
    out: list[np.ndarray] = []
    written, states, marks = 0, [], []
    for step in range(steps - 1, -1, -1):
        p = places[step * LANES:(step + 1) * LANES]
        f, s = freq[p], state[: len(p)]
        full = s >= f << np.uint64(63 - SCALE_BITS)
        if full.any():
            out.append(s[full].astype("<u4")[::-1])
            written += len(out[-1])
            s[full] >>= WORD
        state[: len(p)] = (s // f << np.uint64(SCALE_BITS)) + begin[p] + s % f
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            marks.append(written)
    words = np.concatenate(out)[::-1] if out else np.zeros(0, "<u4")
    return {"words": words.tobytes(), "states": b"".join(s.tobytes() for s in states[::-1]),
            "places": (written - np.array(marks[::-1], "<i8")).tobytes()}


def decode_block(block: dict, symbols: np.ndarray, freq: np.ndarray, begin: np.ndarray,
                 slots: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """Ids of a block from a checkpoint on; `slots` leads from a slot to a table place."""
    words = np.frombuffer(block["words"], "<u4")
    state = np.frombuffer(block["states"], "<u8").reshape(-1, LANES)[checkpoint].copy()
    at = int(np.frombuffer(block["places"], "<i8")[checkpoint])
    first = checkpoint * CHECKPOINT_STEPS * LANES
    places = np.empty(block["n_tokens"] - first, np.int32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for i in range(0, len(places), LANES):
        s = state[: len(places) - i]
        slot = s & mask
        p = slots[slot]
        s[:] = freq[p] * (s >> np.uint64(SCALE_BITS)) + slot - begin[p]
        low = s < LOW
        n = np.count_nonzero(low)
        if n:
            s[low] = s[low] << WORD | words[at:at + n]
            at += n
        places[i:i + LANES] = p
    return symbols[places]


def table_of(symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    freq = counts.astype(np.uint64)
    return freq, np.cumsum(freq) - freq


def encode_segment(part: int, start: int, docs: list[tuple[int, np.ndarray]]) -> dict:
    """One row of the file. Blocks end with the document that fills them."""
    ids = np.concatenate([d for _, d in docs])
    symbols, counts = scaled_counts(ids)
    freq, begin = table_of(symbols, counts)
    place_of = np.zeros(int(symbols[-1]) + 1, np.int64)
    place_of[symbols] = np.arange(len(symbols))
    places = place_of[ids]
    ends = np.cumsum([len(d) for _, d in docs])
    blocks, first, at = [], 0, 0
    for k, end in enumerate(ends):
        if end - at >= BLOCK_TOKENS or k == len(docs) - 1:
            blocks.append(encode_block(places[at:end], freq, begin) | {
                "n_docs": k + 1 - first, "n_tokens": int(end) - at,
                "crc32": zlib.crc32(ids[at:end].astype("<u4").tobytes())})
            first, at = k + 1, int(end)
    return {"part": part, "start": start, "symbols": symbols.tobytes(),
            "counts": counts.tobytes(), "doc_ids": [i for i, _ in docs],
            "lengths": [len(d) for _, d in docs], "blocks": blocks}


def decode_segment(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of every document of a row; a damaged block raises an error."""
    symbols, counts = (np.frombuffer(row[k], "<u4") for k in ("symbols", "counts"))
    freq, begin = table_of(symbols, counts)
    slots = np.repeat(np.arange(len(symbols), dtype=np.int32), counts)
    documents = zip(row["doc_ids"], row["lengths"], strict=True)
    for block in row["blocks"]:
        ids = decode_block(block, symbols, freq, begin, slots)
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"checksum of a token block differs in part {row['part']}")
        at = 0
        for _ in range(block["n_docs"]):
            doc_id, length = next(documents)
            yield doc_id, ids[at:at + length]
            at += length


def write_token_file(docs: DataFrame, path: str, tokenizer: str | None = None,
                     partitions: int | None = None) -> None:
    """Encode the texts and write their ids in ascending doc_id order, nulls first.

    Each document ends with END_ID, so null and empty texts have that id alone. Rows of
    the same doc_id follow each other by text. Other columns are ignored.
    """
    spark, file = docs.sparkSession, tokenizer_file(tokenizer)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, part = library_chunks(file), TaskContext.get().partitionId()
        start, size, held = 0, 0, []
        end = np.array([END_ID], "<u4")

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([encode_segment(part, start, held)], SEGMENT)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append((doc_id, np.append(np.frombuffer(chunks.encode(text), "<u4"), end)))
                size += len(held[-1][1])
                if size >= SEGMENT_TOKENS:
                    yield flush()
                    start, size, held = start + size, 0, []
        if held:
            yield flush()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SEGMENT_DDL).write.parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and token_ids of every document."""
    segments = spark.read.parquet(path)
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    # One row per written partition, so the running total stays small.
    totals = segments.groupBy("part").agg(F.sum(tokens).alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("token_ids", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, at = list(decode_segment(row)), row["start"] + row["before"]
                starts = at + np.cumsum([0, *row["lengths"][:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in ids], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array([x.tobytes() for _, x in ids], pa.binary())],
                    ["doc_id", "start", "token_ids"])

    return segments.join(F.broadcast(totals), "part").mapInArrow(decode, schema)


def stored_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token file, read it back and describe what it holds."""
    path = f"{scratch_path(spark, 'token-file')}/ids"
    write_token_file(read_table(spark, tables_dir, "documents"), path)
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
