"""Merges into a stored master, restart safety, and delivery monitoring."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from turnolog.operators import merge
from turnolog.plans import jobs
from turnolog.plans.landing import Landing
from turnolog.plans.reference_sql import MASTER_CONSOLIDATION_SQL

# Records below are made up for the tests.
SCHEMA = "Fecha STRING, Producto STRING, Cantidad BIGINT, Maquina STRING, Operador STRING, Origen STRING"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_replaces_only_reloaded_labels(spark):
    prior = spark.createDataFrame([("d", "p", 1, "m", "o", "L1"), ("d", "p", 2, "m", "o", "L2"),
                                   ("d", "p", 2, "m", "o", "L2")], SCHEMA)
    new = spark.createDataFrame([("d", "p", 9, "m", "o", "L2"), ("d", None, 3, None, "o", "L3")], SCHEMA)
    once = merge.upsert_by_source(prior, new)
    assert rows(once) == sorted([("d", "p", 1, "m", "o", "L1"), ("d", "p", 9, "m", "o", "L2"),
                                 ("d", None, 3, None, "o", "L3")], key=repr)
    assert rows(merge.upsert_by_source(once, new)) == rows(once)


def test_new_records_are_null_safe(spark):
    prior = spark.createDataFrame([("d", None, 1, "m", "o", "L1")], SCHEMA)
    new = spark.createDataFrame([("d", None, 1, "m", "o", "L1"), ("d", None, 1, "m", "o", "L2")], SCHEMA)
    assert rows(merge.new_records(prior, new)) == [("d", None, 1, "m", "o", "L2")]


def test_diff_on_shared_labels(spark):
    new = spark.createDataFrame([("a", "p", 1, "m", "o", "L1"), ("b", "p", 1, "m", "o", "L2")], SCHEMA)
    prior = spark.createDataFrame([("a", "p", 1, "m", "o", "L1"), ("c", "p", 1, "m", "o", "L1"),
                                   ("z", "p", 1, "m", "o", "L9")], SCHEMA)
    got = rows(merge.diff_on_shared_labels(new, prior))
    assert got == [("c", "p", 1, "m", "o", "L1", "anterior")]


def test_append_twice_appends_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "appended")
    first = jobs.append_new_records(spark, sf001, store)
    assert first.count() > 0
    stored = spark.read.parquet(store)
    prior = Landing(spark, sf001).master_prior
    assert stored.count() == prior.count() + first.count()
    extra = spark.createDataFrame([("d", "p", 1, "m", "o", "Otra etiqueta")], SCHEMA)
    extra.write.mode("append").parquet(store)
    assert jobs.append_new_records(spark, sf001, store).count() == 0
    assert spark.read.parquet(store).filter("Origen = 'Otra etiqueta'").count() == 1


def test_upsert_keeps_labels_that_are_not_reloaded(spark, sf001, tmp_path):
    store = str(tmp_path / "by_label")
    first = jobs.master_upsert_by_source(spark, sf001, store).count()
    extra = spark.createDataFrame([("d", "p", 1, "m", "o", "Otra etiqueta")], SCHEMA)
    extra.write.mode("append").partitionBy("Origen").parquet(store)
    again = jobs.master_upsert_by_source(spark, sf001, store)
    assert again.count() == first + 1 and again.filter("Origen = 'Otra etiqueta'").count() == 1


def test_incremental_load_is_rerunnable(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    a = rows(jobs.incremental_master_load(spark, sf001, store))
    b = rows(jobs.incremental_master_load(spark, sf001, store))
    assert a == b
    fresh = rows(jobs.incremental_master_load(spark, sf001, str(tmp_path / "other")))
    assert a == fresh


def test_master_consolidation_writes_ordered_master(spark, sf001, tmp_path):
    out = str(tmp_path / "master")
    master = jobs.master_consolidation(spark, sf001, out)
    cols, ref = duckdb_rows(sf001, MASTER_CONSOLIDATION_SQL)
    assert diff([tuple(r[c] for c in cols) for r in master.collect()], ref) == ([], [])
    fechas = [r["Fecha"] for r in spark.read.parquet(out).select("Fecha").collect()]
    non_null = [f for f in fechas if f is not None]
    assert non_null == sorted(non_null) and fechas[len(non_null):] == [None] * (len(fechas) - len(non_null))


def test_csv_export_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "csv")
    back = jobs.master_csv_export(spark, sf001, out)
    master = Landing(spark, sf001).master
    expected = master.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                               if c != "Cantidad" else F.col(c) for c in master.columns])
    assert rows(back) == rows(expected)
    first = sorted(p for p in os.listdir(out) if p.endswith(".csv"))[0]
    with open(os.path.join(out, first), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"


@pytest.mark.parametrize("name", ["strict_master", "quarantine_bad_rows"])
def test_written_side_tables(spark, sf001, tmp_path, name):
    out = getattr(jobs, name)(spark, sf001, str(tmp_path / name))
    assert out.count() >= 0 and os.path.isdir(tmp_path / name)
