"""Held-out accuracy of the language and quality models, and the chain against all paths."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from turnolog.llm import language_id as lang
from turnolog.llm import quality_classifier as quality


def test_forward_backward_matches_all_paths():
    pick = np.random.default_rng(1)
    scores, moves = pick.normal(size=(9, 3)), pick.normal(size=(3, 3))
    first = np.array([0, 4, 4, 5, 9])
    got, changes = lang.forward_backward(scores, first, moves)
    want, want_changes = np.zeros_like(scores), np.zeros_like(moves)
    for low, high in zip(first, first[1:]):
        paths = list(itertools.product(range(3), repeat=high - low))
        mass = np.array([np.exp(sum(scores[low + i, k] for i, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])))
                         for p in paths])
        for p, m in zip(paths, mass / mass.sum()):
            for i, k in enumerate(p):
                want[low + i, k] += m
            for a, b in zip(p, p[1:]):
                want_changes[a, b] += m
    assert np.allclose(got, want) and np.allclose(changes, want_changes)


def test_languages_of_held_out_documents(spark, sf01):
    out = lang.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    right, n = out.filter("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                                              F.count("*")).first()
    assert n > 250 and right > 0.97


def test_rare_languages_are_learned(spark):
    # Made-up words; two of 30,000 labelled texts are in the rare language.
    common = spark.range(30_000).selectExpr("id AS doc_id", "concat('the word ', id % 50) AS text", "'common' AS lang")
    rare = spark.createDataFrame([(-1, "zuq xaq", "rare"), (-2, "xaq vuq", "rare")], common.schema)
    model = lang.learned(common.union(rare))
    assert model.languages == ["common", "rare"]
    out = lang.with_languages(rare.select("doc_id", "text"), model)
    assert [r.lang_pred for r in out.collect()] == ["rare", "rare"]


def test_code_switched_text_and_odd_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = lang.learned(docs)
    one, two = (next(r.text for r in docs.filter(F.col("lang") == x).collect() if len(r.text.split()) > 60) for x in ("de", "es"))
    text = " ".join([*one.split()[:40], *two.split()[:30]])
    rows = [(1, text, 7), (2, None, 7), (3, "123 ... \n", 7), (4, "", 7), (5, "\u00bd \u00b2", 7), (6, "\u2167", 7)]
    out = {r.doc_id: r for r in lang.with_languages(spark.createDataFrame(rows, "doc_id long, text string, Score int"), model).collect()}
    assert out[1].lang_pred == "de" and sum(out[1].run_words) == 70
    assert out[1].run_langs[0] == "de" and abs(out[1].run_words[0] - 40) < 5 and out[1].run_langs[-1] == "es"
    assert [(out[i].lang_pred, out[i].score) for i in range(2, 7)] == [("und", 0.0)] * 5
    assert lang.learned(docs.limit(0)) is None
    assert lang.with_languages(docs.limit(2), None).first().lang_pred == "und"


def test_quality_of_held_out_documents(spark, sf01):
    out = quality.document_quality(spark, sf01)
    rows = (out.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").filter("held_out")
            .select("score", "quality", "predicted").collect())
    good, bad = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    above = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert above > 0.95 and np.mean([r.quality == r.predicted for r in rows]) > 0.93
    assert out.filter("score IS NULL OR score < 0 OR score > 1").isEmpty()


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "x " * 100_000)], "doc_id long, text string")
    stats = quality.with_statistics(docs)
    assert [r.score for r in quality.scored(stats, quality.learned(stats.withColumn("label", F.lit(None)))).collect()] == [0.5] * 4
    model = quality.learned(stats.withColumn("label", F.lit(1)))
    assert all(0 <= r.score <= 1 for r in quality.scored(stats, model).collect())
    assert quality.scored(stats.limit(0), model).collect() == []


def test_isotonic_rises():
    at, level = quality.isotonic(np.arange(5.0), np.full(5, 10.0), np.array([1.0, 5, 3, 8, 9]))
    assert (np.diff(level) > 0).all() and (np.diff(at) > 0).all() and len(at) == 4
