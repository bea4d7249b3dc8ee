"""A layout described only by a source_specs row is conformed without new code."""

import datetime as dt

import pytest

from turnolog.plans import jobs
from turnolog.sources.layouts import LayoutSpec, specs_from_table

SPEC_SCHEMA = ("layout STRING, delimiter STRING, preamble_lines INT, preferred_date_format STRING, "
               "quantity_rule STRING, column_map ARRAY<STRUCT<source_name: STRING, canonical_name: STRING>>")


def test_new_pipe_layout(spark, tmp_path):
    # Made-up tables: one pipe-delimited export of a fourth layout and its spec.
    folder = str(tmp_path / "tables")
    t = dt.datetime(2026, 4, 2, 8, 0)
    spark.createDataFrame(
        [(1, "PL001/2026-03/x.csv", "D", "Marzo 2026", t, 100, "Dia|Pieza|Unidades|Equipo|Turnista"),
         (2, "PL001/2026-03/y.csv", "E", "Marzo 2026", t, 100, "whatever")],
        "file_id BIGINT, file_name STRING, layout STRING, source_label STRING, arrived_at TIMESTAMP_NTZ, "
        "byte_size BIGINT, header STRING").write.parquet(f"{folder}/export_files.parquet")
    spark.createDataFrame(
        [(1, 2, "03.31.2026", "eje  del motor", "12 pzas", "Torno B", "Eva")],
        "file_id BIGINT, line_no BIGINT, dia STRING, pieza STRING, unidades STRING, equipo STRING, "
        "turnista STRING").write.parquet(f"{folder}/layout_d_rows.parquet")
    spark.createDataFrame(
        [("D", "|", 0, "%m.%d.%Y", "strip_units",
          [("Dia", "Fecha"), ("Pieza", "Producto"), ("Unidades", "Cantidad"), ("Equipo", "Maquina"),
           ("Turnista", "Operador")])], SPEC_SCHEMA).write.parquet(f"{folder}/source_specs.parquet")
    rows = jobs.spec_driven_conform(spark, folder).collect()
    assert [(r["layout"], r["Fecha"], r["Producto"], r["Cantidad"], r["Maquina"], r["Operador"], r["Origen"])
            for r in rows] == [("D", "2026-03-31", "Eje  del Motor", 12, "Torno-B", "Eva", "Marzo 2026")]


def test_invalid_spec_is_rejected(spark):
    bad = spark.createDataFrame(
        [("X", ",", 0, None, "strip_units", [("a", "Fecha"), ("b", "Producto")])], SPEC_SCHEMA)
    with pytest.raises(ValueError):
        specs_from_table(bad)
    with pytest.raises(ValueError):
        LayoutSpec(layout="Y", delimiter=",", preamble_lines=0, quantity_rule="strip_units",
                   column_map=(("a", "Fecha"), ("b", "Producto"), ("c", "Cantidad"), ("d", "Maquina"),
                               ("e", "Operador")), preferred_date_format="%H").validate()
