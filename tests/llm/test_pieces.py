"""Pieces against the SentencePiece library, and exact round trips."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from turnolog.llm import pieces as p

ODD = ["Hello  world", " lead", "trail ", "a\n\n b\tc", "   \n   x", "é ü ß ñ 日本語 ❤ 🙂", " ​\x00\x7f", "x" * 500, " ", "    ",
       "1234 12,5% (a) 'b' \"c\"", "aaaaaaaaaaaaa bbbbb", "http://example.org/a?b=c"]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return p.default_model()


def test_same_pieces_as_the_library(spark, sf001, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text").union(
        spark.createDataFrame([(t,) for t in ODD], "text string"))
    for r in p.encoded(docs).collect():
        assert r.pieces == library.encode(r.text), r.text[:80]


def test_round_trip_and_odd_rows(spark, model):
    texts = [*ODD, "▁", "a▁b ▁", None, ""]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, pieces int")
    out = p.decoded(p.encoded(docs))
    assert out.columns == ["text", "pieces", "decoded"]
    assert [(r.text or "") == r.decoded for r in out.collect()] == [True] * len(texts)
    assert p.decoded(p.encoded(docs.limit(0))).collect() == []


def test_memory_is_linear_in_the_length_of_a_word():
    vocabulary = p.Vocabulary({"a": 256, "b": 257, "ab": 258}, {"a": -2.0, "b": -3.0, "ab": -1.0}, list(range(256)), [])
    tracemalloc.start()
    found = p.encoded_words(["aab日" * 2500], vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    one = b"".join(i.to_bytes(4, "little") for i in (256, 258, *"日".encode()))
    assert found == {"aab日" * 2500: one * 2500}
    assert peak < 10_000_000


def test_joined_pieces_keep_what_is_no_text():
    table = np.frombuffer(b" a\xffbc", np.uint8), np.array([0, 2, 3, 5])
    ids = pa.array([[0, 2], None, [], [0, 1, 0], [2]], pa.list_(pa.int32()))
    assert p.joined_pieces(ids.slice(0, 3), *table).to_pylist() == ["abc", "", ""]
    assert p.joined_pieces(ids, *table).to_pylist() == ["abc", "", "", "a� a", "c"]
    assert p.joined_pieces(ids.slice(1), *table).to_pylist() == ["", "", "a� a", "c"]
