"""Language identification on made-up sentences and on held-out documents."""

import numpy as np
from pyspark.sql import functions as F

from rillet.llm import language

WORDS = {"xa": "kala mana sota riku", "xb": "zwrp dfgh bnkt prst", "xc": "éole çuié àvou ùlei"}


def sentences(n):
    draw = np.random.default_rng(3)
    return [(int(i), " ".join(draw.choice(w.split(), 12)), name)
            for i in range(n) for name, w in WORDS.items()]


def test_presence_counts_each_gram_once_and_across_pieces(monkeypatch):
    texts = ["abab", None, "ba" * 50, "12 !"]
    model = language.fit(["abab ab", "baba"], ["x", "y"])
    width = model.landmarks.shape[1]
    whole, lettered = language.presence(texts, model.alphabet, model.grams, width)
    assert whole.max() == 1 and lettered.tolist() == [True, False, True, False]
    monkeypatch.setattr("rillet.llm.characters.pieces.__defaults__", (0, 7))
    small, _ = language.presence(texts, model.alphabet, model.grams, width)
    assert np.array_equal(whole[[0, 3]], small[[0, 3]])


def test_defined_results_for_odd_rows(spark):
    rows = [*sentences(30), (1, None, "xa"), (2, "", None), (3, "12 - 3", "xa"), (None, "kala", "xa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labelled = docs.withColumnRenamed("score", "lang")
    for model in (language.train(labelled), language.train(labelled.limit(0))):
        got = docs.withColumn("r", language.language_of(F.col("text"), model, spark)).collect()
        assert len(got) == len(rows)
        for r in got:
            known = model is not None and r.text and any(c.isalpha() for c in r.text)
            assert r.r.lang_pred == (r.score if known else "und") and 0 <= r.r.score <= 1


def test_numbers_hold_no_letter_and_long_texts_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_CHARS", 40)  # all labelled texts are longer
    docs = spark.createDataFrame(sentences(30), "doc_id long, text string, lang string")
    model = language.train(docs)
    odd = spark.createDataFrame([("\u00bd 12",), ("\u2167",), ("kala mana",)], "text string")
    got = [r[0] for r in odd.select(language.language_of(F.col("text"), model, spark)["lang_pred"]).collect()]
    assert got == ["und", "und", "xa"]


def test_scripts_stay_apart(spark):
    # Made-up letters of five scripts, more than have a sign of their own.
    draw = np.random.default_rng(1)
    blocks = {"ru": 0x430, "el": 0x3b1, "he": 0x5d0, "ar": 0x627, "ka": 0x10d0, "th": 0xe01}
    rows = [(i, "".join(chr(b + int(k)) for k in draw.integers(0, 24, 60)), n) for i in range(20) for n, b in blocks.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 10"))
    got = docs.where("doc_id >= 10").select("lang", language.language_of(F.col("text"), model, spark)["lang_pred"])
    assert all(a == b for a, b in got.collect())


def test_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = language.document_languages(spark, sf_mid).join(docs, "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
