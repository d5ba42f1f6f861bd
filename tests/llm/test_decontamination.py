"""Leaks of made-up benchmark items: verbatim, re-parameterised and merely similar."""

from rillet.llm.decontamination import leaks, without_leaks

ITEMS = [
    (1, "A train leaves Berlin at 8.30 and drives 120 km to Hamburg. How long does the train from Berlin need?"),
    (2, "Sort these seven words by length and then read them aloud to the whole class twice"),
    (3, "count all the red apples"),
    (3, "count all the red apples"),
    (4, None), (5, "too short"), (6, ""),
]
LEAD = "some words that come first and " * 3


def test_leaks(spark):
    texts = {
        10: LEAD + ITEMS[0][1] + " and then more follows",
        11: LEAD + "A train leaves Madrid at 9.15 and drives 350 miles to Lisbon. How long does the train from Madrid need?",
        12: LEAD + "A train leaves Madrid at 9.15 and drives 350 km to Lisbon. How long does the train from Paris need?",
        13: "one word more " + ITEMS[1][1].upper(),
        14: "Sort these seven words by length and put them into a drawer for the rest of the year",
        15: "please count all the red apples now", 16: None, 17: "", 18: "km @ # % 5",
        19: ITEMS[0][1] + " " + ITEMS[1][1],
    }
    docs = [(i, t, 0) for i, t in texts.items()] + [(10, texts[10], 1), (None, ITEMS[1][1], 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, doc_id string")
    got = sorted((r.doc_id or 0, r.item_id, r.reworded) for r in leaks(docs, items).collect())
    assert got == [(0, 2, False), (10, 1, False), (11, 1, True), (13, 2, False), (15, 3, False),
                   (19, 1, False), (19, 2, False)]
    long_items = items.where("item_id < 3")
    assert {(r.doc_id or 0, r.item_id) for r in leaks(docs, long_items).collect()} == {
        (d, i) for d, i, _ in got if i < 3}
    assert leaks(docs.limit(0), items).count() == 0 and leaks(docs, items.limit(0)).count() == 0


def test_an_inconsistent_passage_leaves_other_passages_alone(spark):
    exact = ITEMS[0][1]
    mixed = "A train leaves Madrid at 9.15 and drives 350 km to Lisbon. How long does the train from Paris need?"
    texts = [LEAD + exact + " and then " + mixed, mixed + " " + LEAD + exact, mixed + " " + LEAD + mixed]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    assert {(r.doc_id, r.reworded) for r in leaks(docs, items).collect()} == {(0, False), (1, False)}


def test_items_without_telling_windows_are_found_word_by_word(spark):
    texts = ["What is 12 + 34 * 56?", "Who Wrote The Old Song Of Bern And Rome", "Name three rivers", "7 + 8"]
    items = spark.createDataFrame([*enumerate(texts), (9, "?!"), (0, texts[0])], "item_id long, text string")
    docs = [*(LEAD + t + " and more" for t in texts), texts[0], texts[1].upper(), "What is 12 + 34 * 57?",
            "Who Wrote The Old Song Of Bern And Paris", "Rename three rivers", "17 + 8", "7 + 88", None, ""]
    docs = spark.createDataFrame([*enumerate(docs), (0, docs[0])], "doc_id long, text string")
    found = [(r.doc_id, r.item_id, r.share, r.reworded) for r in leaks(docs, items).collect()]
    assert sorted(found) == [(d, i, 1.0, False) for d, i in [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0), (5, 1)]]


def test_items_in_capitals_and_small_letters(spark):
    item = ("Esci is a town in Italy. Bern is older than Esci. Anna walks 12 km from Esci to Bern. "
            "Die Straße ist lang.")
    texts = [item.upper(), item.lower(), item, item.replace("Esci", "Rome"), "Bern is a town. " + LEAD]
    docs = spark.createDataFrame([(i, LEAD + t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {(r.doc_id, r.n_windows == r.matched, r.reworded) for r in leaks(docs, items).collect()}
    assert got == {(0, True, False), (1, True, False), (2, True, False), (3, True, True)}


def test_items_are_found_wherever_they_start(spark):
    # A made-up item whose plain words stand in one small cluster among names.
    names = "Anna Bruno Carla David Emil Frank Gina Hans Ida Jan"
    items = spark.createDataFrame([(1, f"{names} walked home {names}"), (2, ITEMS[1][1])], "item_id long, text string")
    docs = spark.createDataFrame([(k, "and " * k + i.text) for k in range(6) for i in items.collect()],
                                 "doc_id long, text string")
    for asked in (items, items.where("item_id = 1"), items.where("item_id = 2")):
        want = {(k, i.item_id) for k in range(6) for i in asked.collect()}
        assert {(r.doc_id, r.item_id) for r in leaks(docs, asked).collect()} == want


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, ITEMS[1][1], 5), (2, "clean text", 6)], "doc_id long, text string, row int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert [tuple(r) for r in without_leaks(docs, items).collect()] == [(2, "clean text", 6)]


def test_whole_items_planted_in_documents(spark, sf_mid):
    from rillet.llm.decontamination import document_leaks

    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()}
    planted = {(r.doc_id, i) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()
               for i, t in items.items() if t in r.text}
    found = {(r.doc_id, r.item_id) for r in document_leaks(spark, sf_mid).collect()}
    assert planted and planted <= found
    assert len(found - planted) <= 0.1 * len(planted)
