"""File classification, CSV line parsing and conform on small hand-made tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnolog.operators.conform import conform_layout_a, conform_layout_b, conform_layout_c
from turnolog.plans import jobs
from turnolog.sources.csvlines import parse_records, split_fields
from turnolog.sources.files import NoLoadableFiles, classify_files, load_outcomes, require_some_loadable
from turnolog.sources.layouts import LAYOUT_C

# File listings and rows below are made up for the tests.
FILES_SCHEMA = ("file_id BIGINT, file_name STRING, layout STRING, source_label STRING, "
                "arrived_at TIMESTAMP_NTZ, byte_size BIGINT, header STRING")
T = dt.datetime(2026, 2, 3, 10, 0)


def listing(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


@pytest.fixture(scope="module")
def files(spark):
    return listing(spark, [
        (1, "a.csv", "A", "Enero 2026", T, 10, "Fecha,Producto,Cantidad,Maquina,Operador"),
        (2, "b.csv", "B", "Enero 2026", T, 10, " dia de produccion ; ITEM;Qty;Machine_ID;Responsable;Turno"),
        (3, "b2.csv", "B", "Enero 2026", T, 10, "Dia de Produccion;Item;Qty;Machine_ID"),
        (4, "c.csv", "C", "Febrero 2026", T, 10,
         "FECHA,PRODUCTO,Turno,CANT_APROBADA,CANT_RECHAZADA,MAQUINA,OPERADOR"),
        (5, "never.csv", "A", "Enero 2026", None, None, None),
        (6, "empty.csv", "C", "Enero 2026", T, 0, None),
        (7, "nohdr.csv", "A", "Enero 2026", T, 5, None),
        (8, "x.csv", "Z", "Enero 2026", T, 5, "Fecha"),
    ])


def test_classify_files(files):
    got = {r["file_id"]: (r["estado"], r["faltantes"], r["extras"], r["loadable"])
           for r in classify_files(files).collect()}
    assert got[1] == ("loaded", [], [], True)
    assert got[2] == ("loaded", [], ["Turno"], True)
    assert got[3] == ("missing_column", ["Responsable"], [], False)
    assert got[4] == ("loaded", [], ["Turno"], True)
    assert got[5] == ("missing", None, None, False)
    assert got[6] == ("empty", None, None, False)
    assert got[7][0] == "missing_column" and got[7][1] == ["Fecha", "Producto", "Cantidad", "Maquina",
                                                           "Operador"]
    assert got[8][0] == "missing_column" and not got[8][3]


def test_no_loadable_file_raises(spark):
    only_missing = listing(spark, [(1, "a.csv", "A", "Enero 2026", None, None, None)])
    with pytest.raises(NoLoadableFiles):
        require_some_loadable(classify_files(only_missing))


def test_load_outcomes(files):
    assert {r["source"]: (r["status"], r["reason"]) for r in load_outcomes(classify_files(files)).collect()} == {
        "a.csv": ("loaded", None), "b.csv": ("loaded", None), "c.csv": ("loaded", None),
        "b2.csv": ("skipped", "missing_column: Responsable"), "never.csv": ("skipped", "missing"),
        "empty.csv": ("skipped", "empty"), "x.csv": ("skipped", "unknown_layout"),
        "nohdr.csv": ("skipped", "missing_column: Fecha, Producto, Cantidad, Maquina, Operador")}


def test_ingest_loads_what_it_can_and_fails_when_nothing_loads(spark, sf001, tmp_path):
    loaded = str(tmp_path / "loaded")
    outcomes = jobs.ingest_skip_failed(spark, sf001, loaded)
    assert outcomes.columns == ["source", "status", "reason"]
    assert outcomes.count() == spark.read.parquet(f"{sf001}/export_files.parquet").count()
    assert spark.read.parquet(loaded).count() == jobs.union_sources(spark, sf001).count()
    listing(spark, [(1, "a.csv", "A", "Enero 2026", None, None, None)]).write.parquet(f"{tmp_path}/export_files.parquet")
    with pytest.raises(NoLoadableFiles):
        jobs.ingest_skip_failed(spark, str(tmp_path), str(tmp_path / "nothing"))
    assert not (tmp_path / "nothing").exists()


SPLIT_CASES = [
    ("a,b,c", ["a", "b", "c"]),
    (",a", ["", "a"]),
    ("a,", ["a", ""]),
    ("a,,b", ["a", "", "b"]),
    ('"x,y",z', ["x,y", "z"]),
    ('2025-05-30,"Junta de Acero 5/8""",194', ["2025-05-30", 'Junta de Acero 5/8"', "194"]),
    ('""', [""]),
    (' "q" ,b', [' "q" ', "b"]),
    ("  spaced  ,\ttab", ["  spaced  ", "\ttab"]),
    ('"long ' + "x" * 5000 + '"', ["long " + "x" * 5000]),
    (",a,,", ["", "a", "", ""]),
    ("a\nb,c", ["a\nb", "c"]),
    ('"a\nb,c",d', ["a\nb,c", "d"]),
    ('"open,b"x,"c"', ['"open', 'b"x', "c"]),
]


def test_split_fields(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SPLIT_CASES)], "i int, s string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(F.col("s")).alias("f")).collect()}
    bad = [(s, exp, got[i]) for i, (s, exp) in enumerate(SPLIT_CASES) if got[i] != exp]
    assert bad == []


def test_parse_records_binds_by_header(spark):
    # Made-up legacy export lines: reordered header, an extra column, short and long rows.
    lines = spark.createDataFrame([
        (1, 1, "TITLE,,,"), (1, 2, "by x,,,"), (1, 3, ""),
        (1, 4, "operador,Turno, fecha ,PRODUCTO,CANT_APROBADA,CANT_RECHAZADA,MAQUINA"),
        (1, 5, 'Ana,T1,2026-01-02,"Eje 1""",10,2,CNC 01'),
        (1, 6, ""),
        (1, 7, "Luis,T2,2026-01-03"),
        (1, 8, "Eva,T1,2026-01-04,Buje,NA,,M1,extra,more"),
        (2, 1, "only one line"),
    ], "file_id BIGINT, line_no BIGINT, line STRING")
    heads = lines.filter("line_no = 4").select("file_id", F.col("line").alias("header"))
    recs = parse_records(lines, heads, LAYOUT_C.required, 3)
    got = {r["line_no"]: r.asDict() for r in recs.collect()}
    assert sorted(got) == [5, 7, 8]
    assert got[5]["fecha"] == "2026-01-02" and got[5]["producto"] == 'Eje 1"'
    assert got[5]["operador"] == "Ana" and got[5]["maquina"] == "CNC 01"
    assert got[7]["producto"] is None and got[7]["cant_aprobada"] is None
    assert got[8]["cant_aprobada"] is None and got[8]["cant_rechazada"] is None and got[8]["maquina"] == "M1"


def test_conform_keeps_repeats_and_drops_unloadable(spark, files):
    a_rows = spark.createDataFrame([
        (1, 2, "2026-01-05", "TUERCA HEX", "78 pzas", "CNC 01", " Ana "),
        (1, 3, "2026-01-05", "TUERCA HEX", "78 pzas", "CNC 01", " Ana "),
        (5, 2, "2026-01-05", "x", "1", "m", "o"),
        (7, 2, "2026-01-05", "x", "1", "m", "o"),
    ], "file_id BIGINT, line_no BIGINT, fecha STRING, producto STRING, cantidad STRING, "
       "maquina STRING, operador STRING")
    out = conform_layout_a(files, a_rows).collect()
    assert len(out) == 2
    assert {(r["Fecha"], r["Producto"], r["Cantidad"], r["Maquina"], r["Operador"], r["Origen"])
            for r in out} == {("2026-01-05", "Tuerca Hex", 78, "CNC-01", " Ana ", "Enero 2026")}


def test_conform_b_and_c(spark, files):
    b_rows = spark.createDataFrame([
        (2, 2, "05/02/2026", 'PERNO M8X20 1/2"', "12,5", "Fresadora B", "NA"),
        (2, 2, "05/02/2026", 'PERNO M8X20 1/2"', "12,5", "Fresadora B", "NA"),
        (3, 2, "05/02/2026", "x", "1", "m", None),
    ], "file_id BIGINT, line_no BIGINT, dia_de_produccion STRING, item STRING, qty STRING, "
       "machine_id STRING, responsable STRING")
    out = conform_layout_b(files, b_rows).collect()
    assert [(r["Fecha"], r["Producto"], r["Cantidad"], r["Maquina"], r["Operador"]) for r in out] == [
        ("2026-02-05", "Perno M8X20 1/2", 0, "Fresadora-B", None)] * 2
    c_lines = spark.createDataFrame([
        (4, 1, "T,,,"), (4, 2, "x,,,"), (4, 3, ""),
        (4, 4, "FECHA,PRODUCTO,Turno,CANT_APROBADA,CANT_RECHAZADA,MAQUINA,OPERADOR"),
        (4, 5, "2026-02-01,placa de acero,T1,5,9,Torno A,Eva"),
        (4, 6, "2026-02-01,placa,T1,1e3,12d,Torno,Eva"),
    ], "file_id BIGINT, line_no BIGINT, line STRING")
    got = {r["line_no"]: r for r in conform_layout_c(files, c_lines).collect()}
    assert got[5]["Cantidad"] == -4 and got[5]["Producto"] == "Placa de Acero"
    assert got[5]["Maquina"] == "Torno-A" and got[5]["Origen"] == "Febrero 2026"
    assert got[6]["Cantidad"] == 1000
