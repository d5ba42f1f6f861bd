"""Fingerprints and followers against plain computations on small rows."""

import hashlib

from pyspark.sql import functions as F

from rillet.llm import merkle

TEXTS = {4: "One. Two! Three?\nFour.", 7: "One. Two! Three?\nFour.", 9: "", 12: None,
         15: "\U0001f600" * 9, 20: "One. Two! Changed.\nFour.", 31: "\n\n", 40: "x" * 100_000}


def test_edited_text_and_fingerprints_of_every_row(spark, tmp_path):
    rows = [(i, t, "x") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, next_text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in merkle.document_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(TEXTS)
    for k, i in enumerate(ids):
        text, following = TEXTS[i] or "", TEXTS[ids[(k + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)
        assert 0 <= got[i].near_edited <= 1 and (got[i].near_next == 1) == (text == following)
    assert got[4].fingerprint == got[7].fingerprint


def test_followers_with_repeated_and_missing_ids(spark):
    rows = [(None, "n"), (1, "b"), (1, "a"), (1, "a"), *[(k, str(k)) for k in range(2, 300)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = merkle.with_following(docs, ["text"]).collect()
    order = ["n", "a", "a", "b", *map(str, range(2, 300))]
    assert sorted((r.text, r.next_text) for r in got) == sorted(zip(order, order[1:] + order[:1]))
    assert merkle.with_following(docs.limit(0), ["text"]).count() == 0


def test_differing_leaves_locate_an_edit(spark):
    row = spark.createDataFrame([(TEXTS[4], TEXTS[20])], "a string, b string").select(
        merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    got = row.select(merkle.differing(F.col("a"), F.col("b")), merkle.likeness(F.col("a"), F.col("b"))).first()
    assert got[0] == [2] and got[1] == 0.75
