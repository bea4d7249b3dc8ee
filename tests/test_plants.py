"""Idle machines, rejection trends and people, on rows made up for the tests."""

from datetime import date

import pytest

from turnolog.operators import matching, plants

FILES = [(1, "PL001/2026-01/a.csv"), (2, "PL002/b.csv"), (3, "c.csv")]


@pytest.fixture
def files(spark):
    return spark.createDataFrame(FILES, "file_id long, file_name string")


def test_idle_spans(spark, files):
    rows = [(1, "CNC-01", "2026-01-30"), (1, "cnc 01", "2026-02-02"), (1, "CNC-01", "2026-02-03"), (1, "CNC-01", "2026-02-03"),
            (1, "CNC-01", "2026-02-05"), (1, "CNC-01", "2026-02-30"), (1, "CNC-01", None), (1, None, "2026-02-04"),
            (2, "CNC-01", "2026-01-31"), (3, "M", "2025-12-31"), (3, "M", "2026-01-02")]
    found = plants.idle_spans(spark.createDataFrame(rows, "file_id long, Maquina string, Fecha string"), files)
    assert {tuple(r) for r in found.collect()} == {
        ("PL001", "CNC01", date(2026, 1, 31), date(2026, 2, 1), 2),
        ("PL001", "CNC01", date(2026, 2, 4), date(2026, 2, 4), 1),
        ("c.csv", "M", date(2026, 1, 1), date(2026, 1, 1), 1)}


def test_rejection_trend(spark, files):
    rows = [(1, "M", "2026-01-30", 8, 1), (1, "M", "2026-01-31", 8, 3), (1, "M", "2026-03-01", 4, 2), (1, "M", "2026-04-01", 0, 2),
            (1, "M", "2026-05-01", 4, 1), (1, "M", "ayer", 9, 9), (1, None, "2026-01-30", 9, 9), (2, "M", "2026-03-01", 10, 0)]
    found = plants.rejection_trend(
        spark.createDataFrame(rows, "file_id long, Maquina string, Fecha string, aprobada long, rechazada long"), files)
    assert {tuple(r) for r in found.collect()} == {
        ("PL001", "M", "2026-01", 16, 4, 2, 0.25, None), ("PL001", "M", "2026-03", 4, 2, 1, 0.5, 0.25),
        ("PL001", "M", "2026-04", 0, 2, 1, None, None), ("PL001", "M", "2026-05", 4, 1, 1, 0.25, None),
        ("PL002", "M", "2026-03", 10, 0, 1, 0.0, None)}


def test_people(spark):
    rows = [("Ana Soto Peña", 5), ("ana  soto", 7), (" ANA SOTO PEÑA", 1), ("ANA SOTO PEÑA", 1), ("ANA SOTO PEÑA", 2), ("Luis Mora", 9),
            ("Luis Mora Díaz", 1), ("LUIS MORA DIAZ", 1), ("Luis Mora Gil", 3), ("Luis", 2), ("", 1), (None, 50)]
    master = spark.createDataFrame(rows, "Operador string, Cantidad long")
    found = [tuple(r) for r in matching.operator_productivity_per_person(master).orderBy("Posicion").collect()]
    assert found == [("ANA SOTO PEÑA", 4, 16, 5, 3.2, 1, False), ("Luis Mora", 1, 9, 1, 9.0, 2, True),
                     ("Luis Mora Gil", 1, 3, 1, 3.0, 3, False), ("LUIS MORA DIAZ", 2, 2, 2, 1.0, 4, False),
                     ("Luis", 1, 2, 1, 2.0, 5, False), ("", 1, 1, 1, 1.0, 6, False)]


def test_people_with_other_surnames_stay_apart(spark):
    names = ["MARTA DELEGANO", "MARTA DELEGÓN FERARDO", "MARTA DELEGÓN URRINO", "MARTA DELEGON", "MARTA  DELEGANNO"]
    found = matching.operator_identities(spark.createDataFrame([(n, 1) for n in names], "Operador string, Cantidad long"))
    people = {r.Operador: (r.clave, r.ambiguo) for r in found.collect()}
    assert len({k for k, _ in people.values()}) == 4 and people["MARTA DELEGON"] == ("MARTA DELEGON", True)
    assert people["MARTA DELEGANO"] == people["MARTA  DELEGANNO"]
