"""Components of chains, stars and odd edges, against a plain union-find."""

import random

from pyspark.sql import functions as F

from turnolog.operators.graph import connected_components, crews


def plain_components(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_random_graph(spark):
    random.seed(5)
    edges = [(random.randrange(400), random.randrange(400)) for _ in range(260)] + [(7, 7), (None, 3), (4, None)]
    edges += [(1000, x) for x in range(1001, 1200)] + [(5, 9), (9, 5), (5, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == plain_components(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_long_chain_of_crews(spark):
    """1,000 operators, each sharing one day with the next, are one crew."""
    rows = [(f"op{i + k:04}", "CNC-01", f"{2000 + i // 336}-{i // 28 % 12 + 1:02}-{i % 28 + 1:02}")
            for i in range(999) for k in (0, 1)] + [("alone", "CNC-02", "2025-01-01"), ("undated", "CNC-02", "ayer")]
    got = {r.Operador: (r.crew, r.tamano) for r in
           crews(spark.createDataFrame(rows, "Operador string, Maquina string, Fecha string").withColumn("x", F.lit(1))).collect()}
    assert len(got) == 1001 and got["alone"] == ("alone", 1)
    assert {v for k, v in got.items() if k != "alone"} == {("op0000", 1000)}
