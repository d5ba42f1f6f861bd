"""Toxicity on made-up insults and on held-out documents."""

import numpy as np

from rillet.llm import toxicity

# Made-up insults and neutral syllables.
INSULTS = ["blargwit", "snotgrobe"]
PLAIN = ["tala", "mirosa", "vendi", "opal", "kurim", "seta", "landor", "fien"]


def made_up(n, seed=1):
    draw = np.random.default_rng(seed)
    texts = [list(draw.choice(PLAIN, draw.integers(5, 200))) for _ in range(n)]
    for t in texts[::3]:
        t[draw.integers(len(t))] = draw.choice(INSULTS)
    return [" ".join(t) for t in texts], np.array([i % 3 == 0 for i in range(n)], float)


def test_insults_and_their_misspellings_score_high_in_texts_of_any_length():
    texts, toxic = made_up(300)
    model = toxicity.fit(texts, toxic, np.ones(300))
    fresh, labels = made_up(150, seed=2)
    assert np.mean((toxicity.scores(fresh, model) >= 0.5) == labels) > 0.95
    odd = [None, "", " !! ", "tala vendi blargwitt opal", "opal " * 100_000 + "blargwit"]
    got = toxicity.scores(odd, model)
    assert (got[:3] < 0.01).all() and (got[3:] >= 0.5).all()


def test_without_labels_nothing_is_toxic(spark):
    rows = spark.createDataFrame([(1, "a b", None), (2, None, 1), (3, "c", 0)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.train(rows)
    assert toxicity.scores(["anything", None], model).max() < 1e-9


def test_held_out_documents(spark, sf_large):
    labels = spark.read.parquet(f"{sf_large}/labels.parquet").dropDuplicates(["doc_id"])
    found = toxicity.document_toxicity(spark, sf_large)
    assert found.count() == spark.read.parquet(f"{sf_large}/documents.parquet").count()
    held = found.where("held_out").join(labels, "doc_id").toPandas()
    high, low = held[held.toxic == 1].score, held[held.toxic == 0].score
    ranks = np.mean([(h > low).mean() for h in high])
    assert ranks > 0.9
