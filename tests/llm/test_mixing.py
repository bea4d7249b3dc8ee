"""Replication rates, the drawn distribution, and the order of the mixture."""

import math

from pyspark.sql import functions as F

from turnolog.llm import mixing as m


def test_distribution_is_poisson():
    for rate in (0.0, 0.3, 1.0, 7.5, 2000.0):
        cdf = m.poisson_cdf(rate)
        assert abs(cdf[-1] - 1) < 1e-9
        if rate < 100:
            assert abs(cdf[2] - sum(math.exp(-rate) * rate**k / math.factorial(k) for k in range(3))) < 1e-12


def corpus(spark):
    return spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
        F.when(F.col("id") % 6 == 0, "rare").when(F.col("id") % 6 == 1, None).otherwise("hot").alias("source"))


def test_mixture_meets_the_weights(spark):
    docs = corpus(spark)
    weights = {"rare": 0.5, None: 0.25, "hot": 0.25}
    out = m.mixed_to_weights(docs, m.source_rates(docs, weights)).cache()
    total = out.count()
    assert abs(total - 12_000) < 600
    for r in out.groupBy("source").count().collect():
        assert abs(r["count"] / total - weights[r.source]) < 0.03
    copies = out.groupBy("doc_id").agg(F.max("copy").alias("top"), F.count("copy").alias("n"))
    assert copies.filter("top != n").isEmpty()
    ids = [r.doc_id for r in out.select("doc_id").limit(200).collect()]
    assert ids != sorted(ids)


def test_same_seed_same_mixture(spark):
    docs = corpus(spark).limit(500)
    rates = m.source_rates(docs)
    a, b, c = (sorted(map(tuple, m.mixed_to_weights(docs.repartition(n), rates, seed).select("doc_id", "copy").collect()))
               for n, seed in ((1, 3), (5, 3), (5, 4)))
    assert a == b and a != c


def test_odd_rows(spark):
    rows = [(1, None, None, 5), (1, None, None, 5), (2, "", "s", 6), (None, "t", "s", 7), (None, "u", "s", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    out = m.mixed_to_weights(docs, m.source_rates(docs, epochs=50))
    assert out.columns == ["doc_id", "text", "source", "copy"]
    assert {(r.doc_id, r.text) for r in out.collect()} == {r[:2] for r in rows}
    assert m.mixed_to_weights(docs.limit(0), m.source_rates(docs.limit(0))).collect() == []
    assert m.mixed_to_weights(docs, m.source_rates(docs, {})).collect() == []


def test_all_other_columns_are_kept(spark):
    docs = spark.createDataFrame([(1, "t", "s", 1, 2, 3, 4)], "doc_id long, text string, source string, _order int, _draw int, _cdf int, Copy int")
    out = m.mixed_to_weights(docs, m.source_rates(docs, epochs=50))
    assert out.columns == ["doc_id", "text", "source", "_order", "_draw", "_cdf", "copy"] and out.first()[3:6] == (1, 2, 3)
