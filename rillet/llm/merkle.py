"""Merkle fingerprints of texts: equal roots mean equal texts, differing branches show edits.

Leaves are sentences, each with its ending, so that the leaves in a row are the text itself.
They are hashed into paragraphs (lines), paragraphs into sections of SECTION each, and
sections into the root. A fingerprint is written as `root:leaf,leaf,...`, with 32
hexadecimal digits for the root and eight for each leaf, so two stored fingerprints tell
how much of their texts is the same and where they differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.llm.texts import bound, read_table

SECTION = 8
LEAF_DIGITS = 8


def digest(parts: Column) -> Column:
    return F.md5(F.array_join(parts, ""))


def leaves_by_paragraph(text: Column) -> Column:
    """Digests of the sentences of each paragraph; a null text is the empty text."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "(?<=\n)"),
                       lambda p: F.transform(F.split(p, r"(?<=[.!?] )"), F.md5))


def root(paragraphs: Column) -> Column:
    """The digest over all sections, from the digests of the paragraphs."""
    sections = F.transform(F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION)),
                           lambda i: digest(F.slice(paragraphs, i, SECTION)))
    return digest(sections)


def fingerprint(text: Column) -> Column:
    """The written fingerprint of a whole text."""
    def written(leaves: Column) -> Column:
        short = F.transform(F.flatten(leaves), lambda x: F.substring(x, 1, LEAF_DIGITS))
        return F.concat(bound(F.transform(leaves, digest), root), F.lit(":"), F.array_join(short, ","))

    return bound(leaves_by_paragraph(text), written)


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct leaves that two fingerprints have in common, from 0 to 1."""
    a, b = (F.array_distinct(F.split(F.substring_index(x, ":", -1), ",")) for x in (left, right))
    return F.when(left == right, 1.0).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def differing(left: Column, right: Column) -> Column:
    """Places (from 0) of the leaves of `left` that `right` does not have at the same place."""
    a, b = (F.split(F.substring_index(x, ":", -1), ",") for x in (left, right))
    return bound(F.struct(a.alias("a"), b.alias("b")), lambda t: F.filter(
        F.sequence(F.lit(0), F.size(t["a"]) - 1),
        lambda i: ~F.get(t["a"], i).eqNullSafe(F.get(t["b"], i))))


def with_following(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next_<column>` of the row that follows by doc_id; the first one follows the last.

    Rows without doc_id come first; rows that share a doc_id follow each other by text.
    Rows are dealt to ranges of ids. The row that starts a range is also dealt to the range
    before it, so each range finds all followers by itself.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    shares = [k / n for k in range(n)]
    starts = docs.agg(F.percentile_approx(order, shares, 100 * n)).first()[0] or []
    low = docs.agg(F.min(order)).first()[0]
    if low is None:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    starts = sorted({low, *starts})
    known = F.array(*map(F.lit, starts))
    own = F.size(F.filter(known, lambda s: s <= F.col("order"))) - 1
    ranges = F.when(F.array_contains(known, F.col("order")), F.array(
        F.struct(own.alias("range"), F.lit(False).alias("guest")),
        F.struct(F.pmod(own - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("guest")))
    ).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    within = Window.partitionBy("at.range").orderBy("at.guest", "order", "text")
    return (docs.withColumn("order", order).withColumn("at", F.explode(ranges))
            .select("*", *[F.lead(c).over(within).alias(f"next_{c}") for c in columns])
            .where("not at.guest").drop("order", "at"))


def edited(text: Column, following: Column) -> Column:
    """The text with its second half replaced by as much of the following text's start."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half),
                    F.substring(following, F.lit(1), half))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = (with_following(docs, ["text"])
             .withColumn("edited", edited(F.col("text"), F.col("next_text")))
             .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                     F.sha2("edited", 256).alias("edited_sha256"),
                     fingerprint(F.col("text")).alias("fingerprint"),
                     fingerprint(F.col("edited")).alias("edited_fingerprint"),
                     fingerprint(F.col("next_text")).alias("next_fingerprint")))
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
