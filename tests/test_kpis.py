"""KPI rules on a hand-made master: ties, nulls, ordering and partition independence."""

import pytest
from pyspark.sql import functions as F

from turnolog.operators import kpis
from turnolog.operators.consolidate import count_duplicates, distinct_records, duplicate_records

# Made-up production records for the tests; names and labels are invented.
SCHEMA = "Fecha STRING, Producto STRING, Cantidad BIGINT, Maquina STRING, Operador STRING, Origen STRING"
ROWS = [
    ("2026-01-02", "Eje", 100, "CNC-01", "Ana", "Enero 2026"),
    ("2026-01-03", "Eje", 50, "CNC-02", "Ana", "Enero 2026"),
    ("2026-02-03", "Eje", 50, "CNC-02", "Ana", "Febrero 2026"),
    ("2026-01-02", "Buje", 150, "CNC-01", "Luis", "Enero 2026"),
    ("2026-01-04", "Buje", 50, None, "Luis", "Enero 2026"),
    ("ayer", None, 0, "CNC-03", "Eva", "Enero 2026"),
    ("2026-03-01", "Buje", -10, "CNC-03", None, "Marzo 2026"),
    ("2026-03-01", "Buje", 20, "cnc-01", "eva ", "Otro lote"),
]


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_machine_report(master):
    got = {r["Maquina"]: r for r in kpis.machine_production_report(master).collect()}
    assert set(got) == {"CNC-01", "CNC-02", "CNC-03", "cnc-01"}
    assert got["CNC-01"]["Total_Piezas"] == 250 and got["CNC-01"]["Escala"] == 30
    assert got["CNC-02"]["Total_Piezas"] == 100 and got["CNC-02"]["Escala"] == 12
    assert got["CNC-03"]["Total_Piezas"] == -10 and got["CNC-03"]["Escala"] == -1
    assert got["CNC-03"]["Registros"] == 2 and got["CNC-03"]["Promedio"] == -5.0
    assert abs(sum(r["Porcentaje"] for r in got.values()) - 100.0) < 1e-9
    assert [m for m, _ in sorted(((m, r["Posicion"]) for m, r in got.items()), key=lambda x: x[1])] == [
        "CNC-01", "CNC-02", "cnc-01", "CNC-03"]
    assert kpis.machine_grand_total(master).first()["Total_General"] == 360


def test_operator_ranking_tie_and_top(master, spark):
    # Ana and Luis both made 200 pieces: positions are not shared and the smaller name wins.
    rank = {r["Operador"]: (r["Posicion"], r["Podio"], r["Total_Piezas"])
            for r in kpis.operator_ranking(master).collect()}
    assert rank == {"Ana": (1, True, 200), "Luis": (2, True, 200), "eva ": (3, True, 20),
                    "Eva": (4, False, 0)}
    assert [(r["Operador"], r["Total_Piezas"]) for r in kpis.top_operator(master).collect()] == [("Ana", 200)]
    more = master.unionByName(spark.createDataFrame(
        [("2026-01-09", "Eje", 50, "CNC-09", "Luis", "Enero 2026")], SCHEMA))
    assert [(r["Operador"], r["Total_Piezas"]) for r in kpis.top_operator(more).collect()] == [("Luis", 250)]


def test_top_operator_breakdowns(master):
    by = [(r["Origen"], r["Piezas"], r["Registros"], r["Orden"])
          for r in kpis.top_operator_by_source(master).orderBy("Orden").collect()]
    assert by == [("Enero 2026", 150, 2, 1), ("Febrero 2026", 50, 1, 2)]
    best = kpis.top_operator_best_machine(master).collect()
    assert [(r["Operador"], r["Maquina"], r["Piezas"]) for r in best] == [("Ana", "CNC-01", 100)]


def test_best_machine_tie_goes_to_smaller_name(spark):
    m = spark.createDataFrame([
        ("2026-01-01", "Eje", 10, "B", "Ana", "Enero 2026"),
        ("2026-01-01", "Eje", 10, "A", "Ana", "Enero 2026"),
    ], SCHEMA)
    assert kpis.top_operator_best_machine(m).first()["Maquina"] == "A"


def test_duplicates_count_nulls_as_equal(spark):
    rows = [("d", None, 1, None, "o", "L")] * 3 + [("d", None, 1, None, "o", "M")]
    u = spark.createDataFrame(rows, SCHEMA)
    assert count_duplicates(u).first()["duplicados"] == 2
    assert distinct_records(u).count() == 2
    assert [r["copias"] for r in duplicate_records(u).collect()] == [3]


def test_name_conflicts(master):
    got = {r["clave"]: r for r in kpis.name_conflicts(master, "Maquina", kpis.machine_fold_key).collect()}
    assert got["CNC01"]["nombres"] == ["CNC-01", "cnc-01"] and got["CNC01"]["filas"] == 3
    ops = {r["clave"]: r for r in kpis.name_conflicts(master, "Operador", kpis.name_fold_key, True).collect()}
    assert ops["EVA"]["nombres"] == ["Eva", "eva "] and ops["EVA"]["piezas"] == 20


@pytest.mark.parametrize("fn", [kpis.machine_production_report, kpis.operator_ranking, kpis.machine_by_source,
                                kpis.top_operators_per_machine, kpis.cumulative_production_by_machine,
                                kpis.daily_production, kpis.production_by_product])
def test_results_do_not_depend_on_partitioning(master, fn):
    one = sorted(map(tuple, fn(master.repartition(1)).collect()), key=repr)
    many = sorted(map(tuple, fn(master.repartition(7, F.col("Cantidad"))).collect()), key=repr)
    assert one == many
