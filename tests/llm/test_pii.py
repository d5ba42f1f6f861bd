"""Personal data: patterns against plain regular expressions, the tagger on unseen texts."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.llm import pii, tagger

# All names, numbers and addresses here are made up for the tests.
BACKGROUND = "the order went out in spring and nobody at the office asked about it again".split()
DATA = ["anna.b{d}@mail{d}.example.com", "+1 ({d}{d}6) 555-{d}{d}{d}4", "4111 1111 1111 1111",
        "10.{d}.{d}{d}.7"]


def plain_search(text):
    spans = []
    for kind, pattern, test in (
            (0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             lambda m: all(int(p) <= 255 for p in m.split("."))),
            (2, r"[0-9]([ -]?[0-9])+", pii.is_card),
            (3, r"\+[0-9][ ().0-9-]+[0-9]", pii.is_phone)):
        spans += [(kind, *m.span()) for m in re.finditer(pattern, text) if test(m[0])]
    return spans


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text("a@.-_1", max_size=14), st.text("15.+ (", max_size=24), st.text(max_size=20)))
def test_patterns_equal_a_plain_search(text):
    assert pii.pattern_spans(text) == plain_search(text)


@pytest.mark.parametrize("text", ["a" * 200_000 + "@", "1" * 200_000, "@" * 200_000,
                                  "1." * 100_000, "+1" + " " * 200_000])
def test_long_runs_are_read_in_linear_time(text):
    pii.pattern_spans(text)


def made_up(n, seed):
    draw = np.random.default_rng(seed)
    texts = []
    for i in range(n):
        words = list(draw.choice(BACKGROUND, 40))
        data = re.sub(r"\{d\}", lambda _: str(draw.integers(1, 10)), DATA[i % 4])
        words.insert(int(draw.integers(1, 40)), data)
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def weights():
    return tagger.fit(*pii.examples(made_up(80, 1)), pii.CHARACTERS, pii.allowed_moves())


def test_slopes_equal_differences():
    ids, tags = (x[:3].T for x in pii.examples(made_up(8, 4)))
    allowed = pii.allowed_moves()
    w = {k: v.astype(np.float64) for k, v in tagger.new_weights(pii.CHARACTERS, 3, pii.TAGS).items()}
    _, slopes = tagger.slopes_of(w, ids, tags, allowed)
    for name, place in (("emit", (1, 2)), ("back_state", (0, 4)), ("ahead_in", (ids[5, 0], 3)),
                        ("move", (0, 1)), ("tag", (0,))):
        ends = []
        for step in (0.05, -0.05):
            w[name][place] += step
            ends.append(tagger.slopes_of(w, ids, tags, allowed)[0])
            w[name][place] -= step
        assert (ends[0] - ends[1]) / 0.1 == pytest.approx(slopes[name][place], rel=0.1, abs=0.02)


def test_tagger_finds_unseen_data_wherever_windows_cut(weights):
    texts = made_up(80, 2)
    found = pii.tagged_spans(texts, weights)
    wanted = [pii.pattern_spans(t) for t in texts]
    hits = sum(len(set(f) & set(w)) for f, w in zip(found, wanted, strict=True))
    assert hits >= 0.9 * sum(map(len, wanted))


def test_learned_spans_add_to_the_plain_ones(weights):
    text = "nobody asked about (456) 555-2186 again"
    (plain, more), = pii.found_spans([text], weights)
    assert plain == [] and [text[a:b] for _, a, b in more] == ["(456) 555-2186"]


@pytest.mark.parametrize("address", [
    "anna [at] mail.example.com", "ben.k(at)post.example.org", "carla [AT] mail[.]example[.]com"])
def test_addresses_with_a_bracketed_at_sign(weights, address):
    text = f"nobody asked, so write to {address}. Then wait"
    for w in (weights, None):
        (plain, more), = pii.found_spans([text], w)
        assert plain == [] and [text[a:b] for _, a, b in more] == [address]


def test_the_tagger_reads_and_learns_at_before_a_dotted_host(weights):
    text = "nobody at the office asked, so write to ben.k at mail.example.com about the order again"
    assert [text[a:b] for _, a, b in next(pii.found_spans([text], weights))[1]] == ["ben.k at mail.example.com"]
    assert list(pii.windows(["look at mail.example.com"])) and not list(pii.windows(["look at the office"]))


def test_odd_rows_and_masking(spark, weights):
    rows = [(1, None, 1), (2, "", 2), (2, "", 2), (3, "no data", 3), (None, "\U0001f600 a@b.co, 10.0.0.1", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    for w in (weights, pii.train(docs.limit(0))):
        spans = docs.select("doc_id", "text", pii.spans_of(F.col("text"), w, spark).alias("spans"))
        got = spans.withColumn("masked", pii.masked(F.col("text"), F.col("spans"))).collect()
        assert sorted((str(r.masked), len(r.spans)) for r in got) == sorted(
            [("None", 0), ("", 0), ("", 0), ("no data", 0), ("\U0001f600 [EMAIL], [IP]", 2)])


def test_counts_and_digest_of_stored_documents(spark, odd_dir):
    import hashlib

    texts = {}
    for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect():
        texts.setdefault(r.doc_id, []).append(r.text or "")
    seen = 0
    for r in pii.document_spans(spark, odd_dir).collect():
        plain = [sorted(plain_search(t)) for t in texts[r.doc_id]]
        digests = [hashlib.sha256(",".join(f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in p).encode()).hexdigest()
                   for p in plain]
        spans = plain[digests.index(r.base_sha256)]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        seen += len(spans)
    assert seen
