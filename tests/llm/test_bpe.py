"""Prefix encoding against the tokenizers library on whole texts."""

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillet.llm.bpe import document_token_digests, encode_documents, text_codec
from rillet.llm.texts import library_chunks, tokenizer_file

# Made-up texts that mix scripts, symbols, white space of all kinds and special tokens.
ODD_TEXTS = [
    None, "", "   ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab", "The the THE's we'll 1234 12.5",
    "café café ΟΔΟΣ İstanbul", "a\x1cb \x1f c\x85d　e",
    "x<|endoftext|>y <|startoftext|>Z<|end", "\U0001f600\U0001f600 漢字 \x00 �", "ab" * 50_000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_ids_and_decoded_text_equal_the_library(library, text):
    codec = text_codec(tokenizer_file())
    want = library.encode(text or "", add_special_tokens=False).ids
    assert codec.chunks.encode(text) == packed(want)
    assert codec.decode(packed(want)) == library.decode(want, skip_special_tokens=False)
    assert library_chunks(tokenizer_file()).encode(text) == packed(want)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(st.characters(exclude_categories=["Cn", "Cs"]), max_size=60),
                 st.text("abtheionrs' .,\n", max_size=80)))
def test_any_text_equals_the_library(library, text):
    codec = text_codec(tokenizer_file())
    assert codec.chunks.encode(text) == packed(library.encode(text, add_special_tokens=False).ids)


def test_every_row_is_kept_with_clashing_columns(spark):
    rows = [(1, t, "x") for t in ODD_TEXTS] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    assert encode_documents(docs).count() == len(rows)
    assert encode_documents(docs.limit(0)).count() == 0


def test_digests_of_stored_documents(spark, sf_small, library):
    import hashlib

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for r in document_token_digests(spark, sf_small).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(packed(ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
