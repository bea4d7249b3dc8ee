"""The stages one after the other on a small corpus."""

import os

import pytest

import corpus_pipeline as pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = []
    for name, stage in pipeline.STAGES[:3]:
        out = stage(spark, docs, sf001).cache()
        assert out.columns == docs.columns, name
        sizes.append(out.count())
        docs = out
    assert docs.select("doc_id").distinct().count() == sizes[-1]
    assert 200 > sizes[0] > sizes[1] >= sizes[2] > 100
    out = pipeline.run(spark, sf001)
    assert out.filter("size(pieces) = 0 AND text != ''").isEmpty()
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} <= kept


def test_odd_rows_and_an_empty_table(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up texts of 40 words; documents 1 and 2 are equal, 3 is a near copy, and 9 stands twice.
    words = [[f"w{i}x{k}" for k in range(40)] for i in range(12)]
    text = [" ".join(w) for w in words]
    near = " ".join([*words[1][:-1], "other"])
    rows = [(1, text[1], "en", "a"), (2, text[1], "en", "a"), (3, near, None, None), (4, None, "en", "a"), (5, "", "en", "a"), (6, "too short", None, "a"),
            (7, text[7], None, None), (8, text[8], "de", "b"), (9, text[9], "en", "b"), (9, text[9], "en", "b")]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, lang string, source string, _ORDER int, Kept string")
    for name, table in (("odd", docs), ("empty", docs.limit(0))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
    kept = docs
    for _, stage in pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]
    out = pipeline.run(spark, str(tmp_path / "odd"))
    assert out.columns == [*docs.columns, "pieces"] and {r.doc_id for r in out.collect()} <= {2, 7, 8, 9}
    assert pipeline.run(spark, str(tmp_path / "empty")).collect() == []
