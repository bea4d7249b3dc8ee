"""Exact copies against a plain grouping, also where fingerprints clash."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest

from turnolog.llm import exact_dedup as x

TEXTS = [None, "", "a", "b", "ab", "ba", "a", "é" * 50_000, "é" * 50_000, "é" * 49_999 + "é", "a ", "A",
         "x" * 70_000 + "y", "x" * 70_000 + "z", "x" * 70_000 + "y", "ab", None]


def test_fingerprints_do_not_depend_on_blocks():
    column = pa.array(TEXTS)
    whole = x.text_fingerprints(column)
    for size in (1, 7, 4096):
        short = pa.array([t and t[:300] for t in TEXTS])
        assert [p.tolist() for p in x.text_fingerprints(short, size)] == [p.tolist() for p in x.text_fingerprints(short)]
    assert [p.tolist() for p in x.text_fingerprints(column, 1 << 15)] == [p.tolist() for p in whole]
    assert len(set(zip(*map(list, whole)))) == len({t or "" for t in TEXTS})


@pytest.mark.parametrize("bits", [64, 1, 0])
def test_groups_match_plain_grouping(spark, bits):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, keep_id int")
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = x.duplicate_groups(docs, bits).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(TEXTS)


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "t", "s1"), (2, "t", "s2"), (2, "t", "s2"), (None, "t", "s3"), (None, "u", None), (4, None, "s"), (5, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = x.keep_one_of_each_text(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == [(2, "t", "s2"), (5, "", "s"), (None, "u", None)]
    assert x.keep_one_of_each_text(docs.limit(0)).collect() == []


def test_digest_of_the_query(spark, sf001):
    for r in x.exact_duplicate_documents(spark, sf001).limit(3).collect():
        text = spark.read.parquet(f"{sf001}/documents.parquet").filter(f"doc_id = {r.doc_id}").first().text
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
