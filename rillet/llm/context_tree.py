"""How probable texts are, by context-tree weighting over their bytes.

A text is its lower-case words, each followed by a space, and an end sign. Every byte is
eight yes-or-no decisions. For each decision there is a tree of contexts, which are the up to
DEPTH bytes before. A context's own estimate comes from its counts (Krichevsky-Trofimov), and
it is mixed with those of its longer contexts by how well either explains the training
texts. A context that training has not seen leaves the decision to the longest one it has.

1. Windows of DEPTH + 1 bytes are counted over all texts. As the estimate of a byte depends
   on its window alone, a window is weighted once, however often it occurs.
2. Contexts of TOP and more bytes are weighted in tasks that each hold all windows below
   some context of TOP bytes, at most 256^(DEPTH - TOP + 1) of them. The shorter contexts
   are summed by Spark, one length after the other.
3. The most used windows, HOT_WINDOWS at most, are sent to all tasks, which add up the
   texts. Windows that are not among them are joined. Words are looked up in the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import stored
from rillet.llm.texts import read_table

DEPTH = 6
TOP = 4
END = b"\xff"
HELD_BYTES = 3 << 20
HELD_WORDS = 300_000
BLOCK_WINDOWS = 500_000
HOT_WINDOWS = 3_000_000
HOT_WORDS = 400_000
HOT_WORD_BYTES = 64


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def windows(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of some texts, given as words, its window and the number of its text."""
    before = b"\0" * DEPTH
    parts = [b"".join((before, b" ".join([*words, END]))) for words in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    keys, length = data.astype(np.int64), 1
    while length <= DEPTH:
        more = min(length, DEPTH + 1 - length)
        keys[length:] |= (keys[:-length] & ((1 << 8 * more) - 1)) << 8 * length
        length += more
    sizes = np.array([len(p) for p in parts])
    rows = np.repeat(np.arange(len(parts)), sizes)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= DEPTH
    return keys[inside], rows[inside]


def window_counts(docs: DataFrame) -> DataFrame:
    """window, n (in training texts) and uses (in all texts) from rows of text and training."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], []), 0

        def counts() -> Iterator[pa.RecordBatch]:
            for training, texts in enumerate(held):
                if texts:
                    keys, uses = np.unique(windows(texts)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses * training), pa.array(uses)],
                                                     ["window", "n", "uses"])
                texts.clear()

        for batch in batches:
            for text, training in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held[training].append(words_of(text))
                size += len(text or "")
                if size >= HELD_BYTES:
                    yield from counts()
                    size = 0
        yield from counts()

    found = docs.select("text", "training").mapInArrow(count, "window long, n long, uses long")
    return found.groupBy("window").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def word_counts(docs: DataFrame) -> DataFrame:
    """word and c, its count over all texts. The end of a text is the word "" here."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()).cast(pa.string()),
                                               pa.array(list(held.values()), pa.int64())], ["word", "c"])

        for batch in batches:
            held[b""] += batch.num_rows
            for text in batch.column(0).to_pylist():
                held.update(words_of(text))
                if len(held) > HELD_WORDS:
                    yield counts()
                    held.clear()
        yield counts()

    return docs.select("text").mapInArrow(count, "word string, c long").groupBy("word").agg(
        F.sum("c").alias("c")).where("c > 0")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted to where it is exact to about 1e-13."""
    product = x.copy()
    for k in range(1, 8):
        product *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + (
        1 / (1260 * y ** 5)) - np.log(product)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of some decisions."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weighted(window: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Weight the contexts of TOP and more bytes, given all windows below some of them.

    Returns each window's chance of a one in its eight decisions, NaN where training has
    seen none of these contexts, and the nodes at TOP: their zeros, ones and weighted
    probability. A node is a context followed by the decisions so far, after a leading one.
    """
    chance = np.full((8, len(window)), np.nan)
    nodes = []
    order, key = {}, {}
    for d in range(TOP, DEPTH + 1):
        short = window & ((1 << 8 * (d + 1)) - 1)
        order[d] = np.argsort(short)
        key[d] = short[order[d]]
    for i in range(8):
        ones = n * (window >> (7 - i) & 1)
        for d in range(DEPTH, TOP - 1, -1):
            prefix = key[d] >> (8 - i)
            begin = np.flatnonzero(np.diff(prefix, prepend=-1))
            node = np.empty(len(window), np.int64)
            node[order[d]] = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(window))))
            total, one = (np.add.reduceat(x[order[d]], begin).astype(float) for x in (n, ones))
            own = log_estimate(total - one, one)
            if d == DEPTH:
                log_weighted, stop = own, np.ones(len(begin))
            else:
                below = np.bincount(node[first], log_weighted, len(begin))
                log_weighted = np.logaddexp(own, below) - np.log(2)
                stop = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
            first = order[d][begin]
            here = np.where(total > 0, (one + 0.5) / (total + 1), np.nan)[node]
            mixed = stop[node] * here + (1 - stop[node]) * chance[i]
            chance[i] = np.where(np.isnan(chance[i]), here, mixed)
        nodes.append({"node": (window[first] >> 8 & ((1 << 8 * TOP) - 1)) << 8 | 1 << i | (window[first] & 255) >> (8 - i),
                      "zeros": total - one, "ones": one, "log_weighted": log_weighted})
    return chance, {k: np.concatenate([x[k] for x in nodes]) for k in nodes[0]}


def long_contexts(counts: DataFrame) -> DataFrame:
    """Rows of two kinds: window, uses and chances, or node, zeros, ones and log_weighted."""
    above = F.shiftright("window", 8).bitwiseAND((1 << 8 * TOP) - 1)
    names = ["window", "uses", "chances", "node", "zeros", "ones", "log_weighted"]
    types = [pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.int64(), *[pa.float64()] * 3]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(block: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            _, window, n, uses = block
            chance, nodes = weighted(window, n)
            flat = pa.array(chance.T.ravel(), from_pandas=True)
            chances = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.__len__() + 1, 8, np.int32)), flat)
            for columns in ({"window": window, "uses": uses, "chances": chances}, nodes):
                size = len(next(iter(columns.values())))
                for at in range(0, size, 1 << 16):
                    n_rows = min(size - at, 1 << 16)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[c][at:at + n_rows]) if c in columns and c != "chances"
                         else columns[c].slice(at, n_rows) if c in columns else pa.nulls(n_rows, t)
                         for c, t in zip(names, types, strict=True)], names)

        held: list[list[np.ndarray]] = []
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            if sum(len(h[0]) for h in held) >= BLOCK_WINDOWS:
                block = [np.concatenate(c) for c in zip(*held, strict=True)]
                # The last context may go on in the next batch.
                cut = int(np.searchsorted(block[0], block[0][-1]))
                if cut:
                    yield from rows([c[:cut] for c in block])
                held = [[c[cut:] for c in block]]
        if held:
            yield from rows([np.concatenate(c) for c in zip(*held, strict=True)])

    return (counts.select(above.alias("above"), "window", "n", "uses").repartition("above")
            .sortWithinPartitions("above").mapInArrow(weigh, "window long, uses long, chances array<double>, "
                                                      "node long, zeros double, ones double, log_weighted double"))


def short_contexts(nodes: DataFrame) -> DataFrame:
    """Per context of TOP - 1 bytes and decision, how it completes a chance from longer ones.

    The chance of a one is `sure` + `rest` * the chance by longer contexts, or `last` where
    training has seen none of those.
    """
    @F.arrow_udf("double")
    def estimate(zeros: pa.Array, ones: pa.Array) -> pa.Array:
        return pa.array(log_estimate(zeros.to_numpy(), ones.to_numpy()))

    levels = []
    for d in range(TOP - 1, -1, -1):
        nodes = (nodes.groupBy(F.col("node").bitwiseAND((1 << 8 * (d + 1)) - 1).alias("node"))
                 .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("log_weighted").alias("below"))
                 .withColumn("own", estimate("zeros", "ones")))
        high, low = F.greatest("own", "below"), F.least("own", "below")
        nodes = stored(nodes.select(
            "node", "zeros", "ones", (high + F.log1p(F.exp(low - high)) - F.log(F.lit(2.0))).alias("log_weighted"),
            (1 / (1 + F.exp(F.least(F.col("below") - F.col("own"), F.lit(700.0))))).alias("stop")), "contexts")
        levels.append(nodes)
    done = None
    for d, level in enumerate(reversed(levels)):
        seen = F.col("zeros") + F.col("ones") > 0
        here = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        if done is None:
            level = level.withColumns({"sure": F.lit(0.0), "rest": F.lit(1.0), "last": F.lit(0.5)})
        else:
            level = level.withColumn("parent", F.col("node").bitwiseAND((1 << 8 * d) - 1)).join(
                done.withColumnRenamed("node", "parent"), "parent")
        stop = F.when(seen, F.col("stop")).otherwise(0.0)
        done = level.select("node", (F.col("sure") + F.col("rest") * stop * here).alias("sure"),
                            (F.col("rest") * (1 - stop)).alias("rest"),
                            F.when(seen, here).otherwise(F.col("last")).alias("last"))
    return done


def window_scores(docs: DataFrame) -> DataFrame:
    """window, uses and score, the log10 probability of its last byte, for rows as above."""
    weighed = stored(long_contexts(window_counts(docs)), "long-contexts")
    @F.arrow_udf("array<double>")
    def spread(nodes: pa.Array) -> pa.Array:
        """All `sure`, then all `rest` and all `last`, each by the decisions so far."""
        table, flat = np.full((len(nodes), 3, 256), np.nan), nodes.flatten()
        rows = np.repeat(np.arange(len(nodes)), nodes.value_lengths().to_numpy())
        place = flat.field("node").to_numpy() & 255
        for k, name in enumerate(("sure", "rest", "last")):
            table[rows, k, place] = flat.field(name).to_numpy()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * 768), pa.array(table.ravel()))

    short = (short_contexts(weighed.where("node is not null").select("node", "zeros", "ones", "log_weighted"))
             .groupBy(F.shiftright("node", 8).alias("context"))
             .agg(F.collect_list(F.struct("node", "sure", "rest", "last")).alias("nodes"))
             .select("context", spread("nodes").alias("short")))
    found = weighed.where("window is not null").select(
        "window", "uses", "chances", F.shiftright("window", 8).bitwiseAND((1 << 8 * (TOP - 1)) - 1).alias("context"))

    def decision(i: int) -> Column:
        byte = F.col("window").bitwiseAND(255)
        place = (F.shiftright(byte, 8 - i) + (1 << i)).cast("int")
        longer = F.coalesce(F.get("chances", F.lit(i)), F.get("short", place + 512))
        one = F.get("short", place) + F.get("short", place + 256) * longer
        return F.log10(F.abs(1 - F.shiftright(byte, 7 - i).bitwiseAND(1) - one))

    return found.join(short, "context").select("window", "uses", sum(map(decision, range(8))).alias("score"))


def most_used(table: DataFrame, uses: str, most: int) -> DataFrame:
    """The rows above a power of two of uses, chosen so that they are `most` or fewer."""
    power = F.floor(F.log2(F.col(uses) + 0.5)).cast("int")
    rows = table.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 63, 0
    for row in rows:
        total += row["count"]
        if total > most:
            break
        least = row["power"]
    return table.where(power >= least)


def scored(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, training, n_tokens, n_known, train_tokens, base_score and score of all texts.

    The model learns from the rows where `training` holds; null counts as false. n_tokens
    counts words and one end, n_known those that occur in training texts. base_score adds
    the smoothed shares of the tokens, score is the model's log10 probability of the text.
    Null texts count as empty; repeated rows each give a row; other columns are ignored.
    Without training texts, every decision has the probability one half.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    scores = stored(window_scores(docs), "window-scores")
    words = stored(word_counts(docs.where("training")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    hot = most_used(scores, "uses", HOT_WINDOWS).select("window", "score").toArrow().sort_by("window")
    frequent = most_used(words.where(F.octet_length("word") <= HOT_WORD_BYTES), "c", HOT_WORDS).toArrow()
    sent = docs.sparkSession.sparkContext.broadcast((
        np.append(hot["window"].to_numpy(), np.int64(1 << 62)), np.append(hot["score"].to_numpy(), 0.0),
        dict(zip(frequent["word"].cast(pa.binary()).to_pylist(), frequent["c"].to_pylist(), strict=True))))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values, counts = sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            keys, owner = windows(texts)
            distinct_keys, inverse = np.unique(keys, return_inverse=True)
            at = np.searchsorted(known, distinct_keys)
            found = known[at] == distinct_keys
            score = np.bincount(owner, np.where(found, values[at], 0.0)[inverse], len(texts))
            rare = ~found[inverse]
            rare_windows = np.split(keys[rare], np.searchsorted(owner[rare], np.arange(1, len(texts))))
            logs, sure, rare_words = [], [], []
            for words in texts:
                c = [counts.get(w) for w in (*words, b"")]
                rare_words.append([w.decode("utf-8", "replace") for w, k in zip((*words, b""), c, strict=True) if k is None])
                seen = np.array([k for k in c if k is not None], float)
                logs.append(float(np.log10((seen + 1) / (total + distinct + 1)).sum()))
                sure.append(len(seen))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(texts))), batch.column("doc_id"), batch.column("training"),
                 pa.array([len(w) + 1 for w in texts], pa.int64()), pa.array(sure, pa.int64()), pa.array(logs),
                 pa.array(score), pa.array(rare_words, pa.list_(pa.string())),
                 pa.array(rare_windows, pa.list_(pa.int64()))],
                ["row", "doc_id", "training", "n_tokens", "sure", "logs", "score", "rare_words", "rare_windows"])
            row += len(texts)

    parts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "training").mapInArrow(
        add_up, "row long, doc_id long, training boolean, n_tokens long, sure long, logs double, score double, "
        "rare_words array<string>, rare_windows array<long>"), "text-scores")
    share = F.log10((F.coalesce("c", F.lit(0)) + 1) / F.lit(float(total + distinct + 1)))
    by_word = (parts.select("row", F.explode("rare_words").alias("word")).join(words, "word", "left").groupBy("row")
               .agg(F.count("c").alias("more_known"), F.sum(share).alias("more_logs")))
    by_window = (parts.select("row", F.explode("rare_windows").alias("window"))
                 .join(scores.select("window", F.col("score").alias("one")), "window").groupBy("row")
                 .agg(F.sum("one").alias("more_score")))
    none = F.lit(0)
    return parts.join(by_word, "row", "left").join(by_window, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("sure") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", none)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", none)).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from six of seven by the checksum of their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = scored(read_table(spark, tables_dir, "documents"), ~held_out)
    return found.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
