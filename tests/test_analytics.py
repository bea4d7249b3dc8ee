"""Sketches, samples, crews and name resolution checked against brute force on small tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from turnolog.operators import analytics, graph, matching
from turnolog.plans.landing import Landing


@pytest.fixture(scope="module")
def master(spark, sf001):
    return Landing(spark, sf001).master.cache()


@pytest.fixture(scope="module")
def mpd(master):
    return master.toPandas()


def test_quantiles_within_rank_error(master, mpd):
    got = analytics.approx_quantiles_by_machine(master).toPandas()
    for _, r in got.iterrows():
        vals = sorted(mpd.loc[mpd["Maquina"] == r["Maquina"], "Cantidad"].tolist())
        n = len(vals)
        assert r["Registros"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ok = [vals[k - 1] for k in range(1, n + 1) if abs(k / n - q) <= 0.01]
            exact = vals[max(0, min(n - 1, int(-(-q * n // 1)) - 1))]
            assert r[col] in ok or r[col] == exact, (r["Maquina"], col)


def test_heavy_hitters(master, mpd):
    n = len(mpd)
    counts = mpd["Operador"].dropna().value_counts()
    got = dict(analytics.heavy_hitter_operators(master).select("Operador", "filas_estimadas").collect())
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[o] >= 0.009 * n and abs(got[o] - counts[o]) <= 0.001 * n for o in got)


def test_sample_per_label(master, mpd):
    k = 5
    s1 = analytics.sample_per_label(master, k).toPandas()
    s2 = analytics.sample_per_label(master.repartition(3), k).toPandas()
    sizes = mpd.groupby("Origen").size()
    got = s1.groupby("Origen").size()
    assert (got == sizes.clip(upper=k).reindex(got.index)).all() and set(got.index) == set(sizes.index)
    key = list(mpd.columns)
    assert not s1.duplicated().any()
    assert len(s1.merge(mpd, on=key, how="inner")) == len(s1)
    assert sorted(map(tuple, s1.fillna("").values.tolist())) == sorted(map(tuple, s2.fillna("").values.tolist()))


def test_crews_match_union_find(spark, master):
    mem = graph.memberships(master).toPandas()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_slot = defaultdict(list)
    for op, slot in zip(mem["Operador"], mem["slot"]):
        by_slot[(slot["Maquina"], slot["Fecha"])].append(op)
        find(op)
    for ops in by_slot.values():
        for o in ops[1:]:
            a, b = find(ops[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for op in parent:
        comp[find(op)].append(op)
    expected = {op: (min(ms), len(ms)) for ms in comp.values() for op in ms}
    got = {r["Operador"]: (r["crew"], r["tamano"]) for r in graph.crews(master).collect()}
    assert got == expected


def test_outliers_and_forecast_shapes(master):
    out = analytics.quantity_outliers(master)
    assert {"Maquina", "Producto", "mediana", "mad", "motivo"} <= set(out.columns)
    fc = analytics.monthly_forecast_by_machine(master).toPandas()
    assert (fc["piezas_pronostico"] >= 0).all() and fc["Maquina"].is_unique


def test_name_resolution_keys(spark):
    # Made-up spellings of one product and two people.
    df = spark.createDataFrame(
        [("Tornillo  10 mm", "Ana Soto Perez", 1), ("TORNILLO 10MM", "ana soto", 2),
         ("10mm tornilo", " Ana  Sotto", 3), ("Buje", "Luis Mora", 4)],
        "Producto string, Operador string, Cantidad long")
    keys = df.select(matching.product_key(F.col("Producto")).alias("p"),
                     matching.operator_key(F.col("Operador")).alias("o")).collect()
    assert len({r["p"] for r in keys[:3]}) == 1 and keys[3]["p"] != keys[0]["p"]
    assert [r["o"] for r in keys] == ["ANA SOTO PEREZ", "ANA SOTO", "ANA SOTO", "LUIS MORA"]
    people = matching.operator_identities(df.withColumn("Fecha", F.lit("x"))).toPandas()
    assert people["persona"].nunique() == 2


def test_outliers_and_forecasts_of_small_groups(spark):
    # Made-up quantities: one typing error each in a long and a short history, and a machine with one month.
    rows = ([("M", "Eje", f"2026-01-{d:02}", 100 + d) for d in range(1, 21)] + [("M", "Eje", "2026-02-01", 9000)]
            + [("N", "Eje", "2026-01-05", 10), ("N", "Eje", "2026-01-06", 10), ("N", "Eje", "2026-02-06", 1000)]
            + [("O", "Eje", "2026-01-05", 10), ("O", "Eje", "2026-01-06", 11), ("O", "Eje", "2026-01-07", 14)])
    master = (spark.createDataFrame(rows, "Maquina string, Producto string, Fecha string, Cantidad long")
              .withColumns({"Operador": F.lit("ANA"), "Origen": F.lit("Enero 2026")}))
    assert {(r.Maquina, r.Cantidad, r.motivo) for r in analytics.quantity_outliers(master).collect()} == {
        ("M", 9000, "alta"), ("N", 1000, "alta")}
    found = {r.Maquina: (r.mes_pronostico, round(r.piezas_pronostico)) for r in
             analytics.monthly_forecast_by_machine(master).collect()}
    assert found == {"M": ("2026-03", 15790), "N": ("2026-03", 1980), "O": ("2026-03", 35)}
