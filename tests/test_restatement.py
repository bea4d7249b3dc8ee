"""Restating the master from hand-made files, copies and corrections."""

from datetime import datetime

import pytest

from turnolog.operators.restate import merged_periods
from turnolog.plans import restatement
from turnolog.sources.layouts import LAYOUT_C

A = "Fecha,Producto,Cantidad,Maquina,Operador"
B = "Dia de Produccion;Item;Qty;Machine_ID;Responsable"
C = ",".join(LAYOUT_C.required)


def day(n):
    return datetime(2026, 3, n)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up exports: 2 is a copy of 1 under another label, 3 lacks a column, 4 is never corrected, 6 is legacy."""
    root = tmp_path_factory.mktemp("tables")

    def table(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    listing = "file_id long, file_name string, layout string, source_label string, arrived_at timestamp_ntz, byte_size long, header string"
    table("export_files", listing, [
        (1, "PL1/a.csv", "A", "Enero 2026", day(1), 9, A), (2, "PL1/a_reenvio.csv", "A", "Febrero 2026", day(2), 9, A),
        (3, "PL1/b.csv", "B", "Enero 2026", day(1), 9, "Dia de Produccion;Item;Qty;Machine_ID"),
        (4, "PL1/d.csv", "A", "Enero 2026", day(1), 9, A), (5, "PL1/e.csv", "A", "Enero 2026", None, None, None),
        (6, "PL1/c.csv", "C", "Marzo 2026", day(1), 9, C)])
    fields = "file_id long, line_no long, fecha string, producto string, cantidad string, maquina string, operador string"
    rows = [(2, "2026-01-05", "eje", "7", "M-1", "ANA"), (3, "2026-01-06", "perno", "5 pzas", "M-2", None)]
    table("layout_a_rows", fields, [(f, *r) for f in (1, 2) for r in rows] + [(4, 2, "2026-01-09", "tuerca", "1", "M-1", "EVA")])
    table("layout_b_rows", "file_id long, line_no long, dia_de_produccion string, item string, qty string, machine_id string, "
          "responsable string", [(3, 2, "06/01/2026", "EJE", "4", "M 3", None)])
    table("layout_c_lines", "file_id long, line_no long, line string", [
        (6, 1, "Titulo,,"), (6, 2, ",,"), (6, 3, ""), (6, 4, C), (6, 5, "2026-03-02,Eje,10,1,M-4,LUIS"), (6, 6, "2026-03-02,Eje,10,1,M-4,LUIS")])
    table("corrections", "correction_id long, file_id long, arrived_at timestamp_ntz", [
        (1, 2, day(5)), (2, 1, day(4)), (3, 3, day(6)), (4, 4, None), (5, 99, day(6)), (6, 6, day(7)), (7, 6, day(7)), (8, 6, day(9))])
    table("correction_rows", "correction_id long, line_no long, fecha string, producto string, cantidad string, rechazada string, "
          "maquina string, operador string", [
              (1, 2, "2026-01-05", "eje", "8", None, "M-1", "ANA"), (2, 2, "2026-01-05", "eje", "9", None, "M-1", "ANA"),
              (3, 2, "06/01/2026", "EJE", "4", None, "M 3", "LUIS"), (4, 2, "2026-01-09", "tuerca", "2", None, "M-1", "EVA"),
              (5, 2, "2026-01-09", "tuerca", "3", None, "M-1", "EVA"), (6, 5, "2026-03-02", "Eje", "1", "0", "M-4", "LUIS"),
              (7, 5, "2026-03-02", "Eje", "12", "2", "M-4", "LUIS"), (7, 6, "2026-03-03", "Eje", "5", "x", None, "LUIS")])
    return str(root)


RESTATED = {
    # The last correction of file 1 came under its copy, file 2.
    ("2026-01-05", "Eje", 8, "M-1", "ANA", "Enero 2026"), ("2026-01-06", "Eje", 4, "M-3", "LUIS", "Enero 2026"),
    ("2026-01-09", "Tuerca", 1, "M-1", "EVA", "Enero 2026"), ("2026-03-02", "Eje", 10, "M-4", "LUIS", "Marzo 2026"),
    ("2026-03-03", "Eje", 5, None, "LUIS", "Marzo 2026")}


def test_each_report_counts_once_in_its_latest_version(spark, tables, tmp_path):
    rows = restatement.restated_master(spark, tables, str(tmp_path / "out")).collect()
    assert len(rows) == len(RESTATED) and {tuple(r) for r in rows} == RESTATED
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out/copies")).collect()] == [(2, 1)]
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out/replaced")).collect()} == {(1, 1), (3, 3), (6, 7)}


def test_master_as_it_stood_on_an_earlier_day(spark, tables):
    rows = {tuple(r) for r in restatement.restated_master(spark, tables, as_of=day(4)).collect()}
    assert rows == {("2026-01-05", "Eje", 9, "M-1", "ANA", "Enero 2026"), ("2026-01-09", "Tuerca", 1, "M-1", "EVA", "Enero 2026"),
                    ("2026-03-02", "Eje", 9, "M-4", "LUIS", "Marzo 2026")}


def test_changed_figures(spark, tables):
    assert {tuple(r) for r in restatement.restatement_impact(spark, tables).collect()} == {
        ("Enero 2026", "M-1", 8, 9, 2, 2, 1), ("Enero 2026", "M-2", 5, 0, 1, 0, -5), ("Enero 2026", "M-3", 0, 4, 0, 1, 4),
        ("Febrero 2026", "M-1", 7, 0, 1, 0, -7), ("Febrero 2026", "M-2", 5, 0, 1, 0, -5),
        ("Marzo 2026", "M-4", 9, 10, 1, 1, 1), ("Marzo 2026", None, 0, 5, 0, 1, 5)}


def test_drift_counts_lost_and_new_values(spark, tables):
    found = {(r.layout, r.source_label, r.Columna): tuple(r)[3:] for r in restatement.file_content_drift(spark, tables).collect()}
    assert len(found) == 15
    assert found["C", "Marzo 2026", "Fecha"] == (1, 2, 2, 0, 0, 1, 1, 0.5)
    assert found["C", "Marzo 2026", "Cantidad"] == (1, 2, 2, 0, 0, 2, 2, 1.0)
    assert found["C", "Marzo 2026", "Maquina"] == (1, 2, 2, 0, 1, 1, 1, 0.5)
    assert found["C", "Marzo 2026", "Producto"] == (1, 2, 2, 0, 0, 0, 0, 0.0)
    # Of file 1, the correction under its own id; of its copy, the one under the copy's.
    assert found["A", "Enero 2026", "Operador"] == (1, 2, 1, 1, 0, 1, 0, 1 / 3)
    assert found["A", "Febrero 2026", "Cantidad"] == (1, 2, 1, 0, 0, 2, 1, 1.0)


def test_history_gives_back_every_state(spark, tables):
    history = restatement.master_history(spark, tables).cache()
    assert {tuple(r)[:6] for r in history.filter("Hasta IS NULL").collect()} == RESTATED
    for moment in (day(1), day(2), day(4), day(6), day(30)):
        then = [tuple(r) for r in restatement.master_as_of(history, moment).collect()]
        assert sorted(then, key=str) == sorted(map(tuple, restatement.restated_master(spark, tables, as_of=moment).collect()), key=str)
    # A row that a correction keeps has one period without a break.
    rows = [("a", day(1), day(3)), ("a", day(3), day(5)), ("a", day(7), None), ("a", day(8), day(9)), (None, day(1), day(2)), (None, day(1), day(2))]
    found = merged_periods(spark.createDataFrame(rows, "k string, Desde timestamp_ntz, Hasta timestamp_ntz"), ["k"]).collect()
    assert {tuple(r) for r in found} == {("a", day(1), day(5)), ("a", day(7), None), (None, day(1), day(2))} and len(found) == 3
