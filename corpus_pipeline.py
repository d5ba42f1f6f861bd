"""A corpus for language-model training, built from the documents table in five stages.

Each stage takes the rows that the one before it kept, and its result is written as Parquet
and read again, so a failed stage starts from stored rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.bpe import encoded
from rillet.llm.components import stored
from rillet.llm.decontamination import without_leaks
from rillet.llm.language import UNKNOWN, language_of
from rillet.llm.language import train as train_language
from rillet.llm.near_duplicates import without_duplicates
from rillet.llm.pii import masked, spans_of
from rillet.llm.pii import train as train_tagger
from rillet.llm.texts import read_table

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
LEAST_SURE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those that no learned language claims."""
    found = language_of(F.col("text"), train_language(docs), spark)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= LEAST_SURE))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_duplicates(docs, SHINGLE_WORDS, SIMILARITY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other names or numbers."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; n_chars follows the new text."""
    text = masked(F.col("text"), spans_of(F.col("text"), train_tagger(docs), spark))
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source, n_tokens and token_ids of every text."""
    ids = docs.select("doc_id", "lang", "source", encoded(F.col("text"))["token_ids"].alias("token_ids"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
