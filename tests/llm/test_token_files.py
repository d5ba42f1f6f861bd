"""Token files: exact round trips, checkpoints, checksums and order."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillet.llm import token_files as tf
from rillet.llm.texts import tokenizer_file


@pytest.mark.parametrize("n, distinct", [(1, 1), (511, 2), (300_000, 1), (300_000, 40_000)])
def test_blocks_round_trip_from_every_checkpoint(n, distinct):
    draw = np.random.default_rng(n)
    ids = np.minimum(draw.geometric(0.001, n), distinct).astype("<u4")
    row = tf.encode_segment(0, 0, [(7, ids)])
    assert np.array_equal(next(tf.decode_segment(row))[1], ids)
    symbols, counts = (np.frombuffer(row[k], "<u4") for k in ("symbols", "counts"))
    freq, begin = tf.table_of(symbols, counts)
    slots = np.repeat(np.arange(len(symbols)), counts)
    for k in range(len(row["blocks"][0]["places"]) // 8):
        tail = tf.decode_block(row["blocks"][0], symbols, freq, begin, slots, k)
        assert np.array_equal(tail, ids[k * tf.CHECKPOINT_STEPS * tf.LANES:])


def test_damaged_block_is_noticed():
    row = tf.encode_segment(0, 0, [(1, np.arange(5000, dtype="<u4"))])
    words = bytearray(row["blocks"][0]["words"])
    words[10] ^= 1
    row["blocks"][0]["words"] = bytes(words)
    with pytest.raises(ValueError, match="checksum"):
        list(tf.decode_segment(row))


def test_file_holds_all_documents_in_order(spark, tmp_path):
    texts = [None, "", "  ", "same text", "same text", "Ünï 漢字 \U0001f600", "word " * 30_000]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(3, "b", ""), (3, "a", ""), (3, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    tf.write_token_file(docs, str(tmp_path / "ids"), partitions=3)
    got = tf.read_token_file(spark, str(tmp_path / "ids")).orderBy("start").collect()
    library, at = Tokenizer.from_file(tokenizer_file()), 0
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, tf.END_ID]
        assert (r.doc_id, r.start, len(r.token_ids)) == (doc_id, at, 4 * len(ids))
        assert zlib.crc32(r.token_ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_empty_table_gives_an_empty_file(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_file(docs, str(tmp_path / "ids"))
    assert tf.read_token_file(spark, str(tmp_path / "ids")).count() == 0
