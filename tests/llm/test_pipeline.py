"""The corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_stages_drop_and_mask_what_they_name(spark, tmp_path, sf_mid):
    stored = spark.read.parquet(f"{sf_mid}/documents.parquet").where("n_chars between 500 and 1500")
    rows = [tuple(r) for r in stored.orderBy("doc_id").limit(60).collect()]
    text = rows[0][1]
    item = "Which of these nine lanterns burns longest when the wind comes from the harbour side"
    # Made-up rows: a near copy, an exact repeat, a leak, an address, and texts without letters.
    odd = [(9001, text + " indeed"), (9001, text + " indeed"), (9002, rows[1][1] + " " + item),
           (9003, "the one and only letter from anna@post.example.com that was ever for the office"),
           (9004, None), (9005, ""), (9006, "12 + 5"), (None, rows[2][1] + " that was all")]
    rows += [(i, t, "en", "made-up", len(t or "")) for i, t in odd]
    spark.createDataFrame(rows, stored.schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), f"test-{name}")
        assert docs.columns == stored.columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert not kept.keys() & {9001, 9002, 9004, 9005, 9006} and None in kept and rows[0][0] in kept
    assert "[EMAIL]" in kept[9003] and "anna" not in kept[9003]
    final = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert final.count() == docs.count() and final.where("n_tokens = 0").isEmpty()
