"""Token totals by source, language and tokenizer version, kept up by signed deltas.

The store has two Parquet folders with one sub-folder per committed batch:

* `ledger`: the signed entries of single documents (+1 for a count that became valid, -1
  for one that ceased to be), so a later batch knows what to take back;
* `deltas`: the same entries summed by source, language and version.

Totals are the sum of all deltas. Inserts, deletes and revised counts are all additions,
so batches commute. A folder counts once it is written to the end and is never changed
after that, so a batch id that is committed again changes nothing, whatever came after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.texts import library_chunks, read_table, tokenizer_file
from rillet.session import scratch_path

KEYS = ["source", "lang", "tokenizer_version"]
LEDGER = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long, sign int"
DONE = "_SUCCESS"
DELTAS = ("source string, lang string, tokenizer_version string, documents long, tokens long")


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of a whole text; null and empty texts have none."""
    file = tokenizer_file(tokenizer)

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = library_chunks(file)
        for batch in texts:
            yield pa.array([len(chunks.encode(t)) // 4 for t in batch.to_pylist()], pa.int64())

    return count(text)


def count_documents(docs: DataFrame, version: str, tokenizer: str | None = None) -> DataFrame:
    """One count per row of docs; other columns are left out."""
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"),
                       token_count(F.col("text"), tokenizer).alias("n_tokens"))


class TokenRollup:
    """The stored totals under a folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _exists(self, path: str) -> bool:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(place)

    def _stored(self, part: str, schema: str) -> DataFrame:
        """All batches of a part that are written to the end."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
        batches = []
        if self._exists(f"{self.path}/{part}"):
            files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
            batches = [b.getPath().toString() for b in files.listStatus(folder)]
        whole = [b for b in batches if self._exists(f"{b}/{DONE}")]
        return self.spark.read.schema(schema).parquet(*whole) if whole else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)

    def valid_counts(self) -> DataFrame:
        """What the ledger holds as valid."""
        return (self._stored("ledger", LEDGER).groupBy("doc_id", *KEYS, "n_tokens")
                .agg(F.sum("sign").alias("copies")).where("copies != 0"))

    def commit(self, batch: str, inserted: DataFrame | None = None,
               deleted: DataFrame | None = None) -> None:
        """Commit counts that became valid and doc_ids whose stored counts ceased to be.

        A document with a revised count, source, language or text is in both. Rows of
        `inserted` that repeat are counted as often as they occur; deleting an id takes
        back all its valid counts, and deleting an unknown id changes nothing.
        """
        # The ledger goes first: a batch that fails before its deltas are written gets them
        # from its ledger when it is committed again.
        ledger, deltas = (f"{self.path}/{part}/batch={batch}" for part in ("ledger", "deltas"))
        if not self._exists(f"{ledger}/{DONE}"):
            self._write(self._entries(inserted, deleted), ledger)
        if not self._exists(f"{deltas}/{DONE}"):
            self._write(self.spark.read.schema(LEDGER).parquet(ledger).groupBy(*KEYS)
                        .agg(F.sum("sign").alias("documents"),
                             F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")), deltas)

    def _entries(self, inserted: DataFrame | None, deleted: DataFrame | None) -> DataFrame:
        """The signed entries of a new batch."""
        columns = ["doc_id", *KEYS, "n_tokens"]
        entries = self.spark.createDataFrame([], LEDGER)
        if inserted is not None:
            entries = entries.unionByName(inserted.select(*columns, F.lit(1).alias("sign")))
        if deleted is not None:
            gone = self.valid_counts().join(
                deleted.select("doc_id").distinct(), "doc_id", "left_semi")
            entries = entries.unionByName(
                gone.select(*columns, (-F.col("copies")).cast("int").alias("sign")))
        return entries

    def totals(self) -> DataFrame:
        """Valid documents and tokens by key; keys whose documents are all gone are left out."""
        return (self._stored("deltas", DELTAS).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all documents, committed as one batch to a new rollup."""
    rollup = TokenRollup(spark, scratch_path(spark, "token-rollup"))
    docs = read_table(spark, tables_dir, "documents")
    rollup.commit("documents", inserted=count_documents(docs, "word_bpe_49k"))
    return rollup.totals()
