"""Signed batches against totals that are counted anew."""

from rillet.llm.token_rollup import TokenRollup, count_documents

SCHEMA = "doc_id long, text string, source string, lang string, tokens string"


def totals(rollup):
    return {(r.source, r.lang, r.tokenizer_version): (r.documents, r.tokens)
            for r in rollup.totals().collect()}


def test_inserts_deletes_revisions_and_replays(spark, tmp_path):
    def counts(rows, version="v1"):
        return count_documents(spark.createDataFrame(rows, SCHEMA), version)

    first = [(1, "a b c", "web", "en", ""), (2, None, "web", None, ""), (3, "", None, "en", ""),
             (4, "one two", "web", "en", ""), (4, "one two", "web", "en", "")]
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    assert totals(rollup) == {}
    for _ in range(2):  # a batch that is committed again changes nothing
        rollup.commit("b1", inserted=counts(first))
        assert totals(rollup) == {("web", "en", "v1"): (3, 7), ("web", None, "v1"): (1, 0),
                                  (None, "en", "v1"): (1, 0)}
    revised = [(1, "a b c d e", "book", "en", "")]
    gone = spark.createDataFrame([(1,), (3,), (99,), (3,)], "doc_id long")
    for _ in range(2):
        rollup.commit("b2", inserted=counts(revised, "v2"), deleted=gone)
        assert totals(rollup) == {("web", "en", "v1"): (2, 4), ("web", None, "v1"): (1, 0),
                                  ("book", "en", "v2"): (1, 5)}
    rollup.commit("b3", deleted=spark.createDataFrame([(1,), (2,), (4,)], "doc_id long"))
    assert totals(rollup) == {}


def test_a_replay_after_later_batches_changes_nothing(spark, tmp_path):
    def counts(text):
        return count_documents(spark.createDataFrame([(1, text, "web", "en", "")], SCHEMA), "v1")

    rollup, one = TokenRollup(spark, str(tmp_path / "rollup")), spark.createDataFrame([(1,)], "doc_id long")
    rollup.commit("b1", inserted=counts("a b"))
    rollup.commit("b2", inserted=counts("a b c"), deleted=one)
    # As if the second batch had stopped before its deltas were written to the end.
    (tmp_path / "rollup/deltas/batch=b2/_SUCCESS").unlink()
    rollup.commit("b3", inserted=counts("a b c d e"), deleted=one)
    for _ in range(2):
        rollup.commit("b2", inserted=counts("a b c"), deleted=one)
        assert totals(rollup) == {("web", "en", "v1"): (1, 5)}


def test_empty_batch(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    rollup.commit("b1", inserted=count_documents(spark.createDataFrame([], SCHEMA), "v1"))
    assert totals(rollup) == {}
