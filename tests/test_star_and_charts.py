"""Star schemas with lasting keys, control charts and resolved dates on hand-made rows."""

from datetime import date

import pytest

from turnolog.operators import plants, star
from turnolog.plans import jobs
from turnolog.plans.star import publish

SCHEMA = "Fecha STRING, Producto STRING, Cantidad BIGINT, Maquina STRING, Operador STRING, Origen STRING"


def test_keys_last_from_load_to_load(spark, tmp_path):
    # Made-up rows; the second load lacks M-1 and brings M-0 and a missing operator.
    one = spark.createDataFrame([("d1", "p", 1, "M-1", "ANA", "o"), ("d1", "p", 1, "M-1", "ANA", "o"), ("d2", None, 5, "M-2", "ANA", "o")], SCHEMA)
    two = spark.createDataFrame([("d2", None, 5, "M-2", "ANA", "o"), ("d3", "p", 7, "M-0", None, "o")], SCHEMA)
    first = publish(spark, one, str(tmp_path / "1"))
    second = publish(spark, two, str(tmp_path / "2"), str(tmp_path / "1"))
    again = publish(spark, two, str(tmp_path / "3"), str(tmp_path / "2"))
    keys = [{c: {r.Valor: r.Clave for r in d.collect()} for c, d in load.items()} for load in (first, second, again)]
    assert keys[1] == keys[2] and all(keys[1][c][v] == k for c in star.DIMENSIONS for v, k in keys[0][c].items())
    assert all(len({*members.values()}) == len(members) for members in keys[1].values())
    rows = {(r.Dimension, r.Valor): (r.Nuevo, r.Registros, r.Piezas) for r in star.member_report(
        spark.read.parquet(str(tmp_path / "2/facts")), second, first).collect()}
    assert {v: n for (c, v), n in rows.items() if c == "Maquina"} == {"M-1": (False, 0, 0), "M-2": (False, 1, 5), "M-0": (True, 1, 7)}
    assert {v: n for (c, v), n in rows.items() if c == "Operador"} == {"ANA": (False, 1, 5), None: (True, 1, 7)}


def test_control_limits(spark):
    counts = [(1, "M 1", "2026-01-01", 100, 10), (1, "m-1", "2026-01-02", 60, 3), (1, "M-1", "2026-01-02", 40, 3), (1, "M-1", "2026-01-05", 100, 60),
              (1, "M-1", "2026-01-06", 0, 5), (1, "M-1", "ayer", 9, 9), (1, "M-2", "2026-01-01", 5, 1), (1, None, "2026-01-01", 5, 1),
              (1, "M-3", "2026-01-01", 5, 0), (1, "M-3", "2026-01-02", 5, 0)]
    files = spark.createDataFrame([(1, "PL7/a.csv")], "file_id long, file_name string")
    out = plants.control_chart(spark.createDataFrame(counts, "file_id long, Maquina string, Fecha string, aprobada long, rechazada long"), files)
    found = {(r.Clave, r.Dia): r for r in out.collect()}
    assert len(found) == 6 and {r.Planta for r in found.values()} == {"PL7"}
    centre = 76 / 300
    s = (centre * (1 - centre) / 100) ** 0.5
    reach = 3 * s * ((0.04 + 0.54) / s / 2) / 1.128
    last = found["M1", date(2026, 1, 5)]
    assert (last.Aprobadas, last.Rechazadas, last.Limite_Inferior, last.Fuera) == (100, 60, 0.0, False)
    assert last.Limite_Superior == pytest.approx(centre + reach) and last.Centro == pytest.approx(centre)
    assert all(found[k, date(2026, 1, 1)].Limite_Superior is None and not found[k, date(2026, 1, 1)].Fuera for k in ("M2", "M3"))


def test_dates_that_fit_the_label_only_month_first(spark, tmp_path):
    dates = ["08/05/2026", "05/08/2026", "03/04/2026", " 08/05/2026 ", "2026-08-05", "08/13/2026", "ayer", None]
    head = "Fecha,Producto,Cantidad,Maquina,Operador"
    listing = [(1, "a", "A", "Agosto 2026", None, 9, head), (2, "b", "A", "Otro", None, 9, head)]
    tables = {
        "export_files": spark.createDataFrame(listing, "file_id long, file_name string, layout string, source_label string, arrived_at timestamp_ntz, "
                                              "byte_size long, header string").selectExpr("* except (arrived_at)", "timestamp_ntz'2026-09-01' AS arrived_at"),
        "layout_a_rows": spark.createDataFrame([(f, k, d, "p", "1", "M", "O") for f in (1, 2) for k, d in enumerate(dates, 2)],
                                               "file_id long, line_no long, fecha string, producto string, cantidad string, maquina string, operador string"),
        "layout_b_rows": spark.createDataFrame([], "file_id long, line_no long, dia_de_produccion string, item string, qty string, machine_id string, responsable string"),
        "layout_c_lines": spark.createDataFrame([], "file_id long, line_no long, line string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = jobs.master_dates_resolved(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r.Fecha for r in rows if r.Origen == "Agosto 2026"} == {"2026-08-05", "2026-04-03", "2026-08-13", "ayer", None}
    assert {r.Fecha for r in rows if r.Origen == "Otro"} == {"2026-05-08", "2026-08-05", "2026-04-03", "2026-08-13", "ayer", None}
    assert len(rows) == 11
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out/redated")).collect()} == {
        (1, 2, "2026-05-08", "2026-08-05"), (1, 5, "2026-05-08", "2026-08-05")}
