"""The continuous ingest: what one batch of announced files leaves behind."""

import datetime as dt

from turnolog.streaming.ingest import NOTICE_SCHEMA, IngestPaths, current_machine_totals, merge_batch

LABELS = ["Enero 2026", "Febrero 2026", "Marzo 2026"]


def test_a_batch_writes_few_files_for_each_label(spark, tmp_path):
    # Files and records are made up for the test.
    a = "fecha STRING, producto STRING, cantidad STRING, maquina STRING, operador STRING"
    b = "dia_de_produccion STRING, item STRING, qty STRING, machine_id STRING, responsable STRING"
    records = [(f, n, "2026-01-05", "Perno", str(n), "CNC-01", "Ana") for f in range(3) for n in range(200)]
    tables = {"layout_a_rows": (records, a), "layout_b_rows": ([], b), "layout_c_lines": ([], "line STRING")}
    for name, (rows, fields) in tables.items():
        (spark.createDataFrame(rows, f"file_id BIGINT, line_no BIGINT, {fields}")
         .write.parquet(str(tmp_path / f"{name}.parquet")))
    notices = spark.createDataFrame(
        [(f, f"PL000/{f}.csv", "A", label, dt.datetime(2026, 4, 1), 1000, "Fecha,Producto,Cantidad,Maquina,Operador")
         for f, label in enumerate(LABELS)], NOTICE_SCHEMA)
    paths = IngestPaths(str(tmp_path / "ingest"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # Large tables keep many partitions, small ones only this way.
    try:
        merge_batch(spark, notices, 0, str(tmp_path), paths)
    finally:
        spark.conf.unset(setting)
    written = [p.parent.parent.name for p in (tmp_path / "ingest" / "master").rglob("*.parquet")]
    assert sorted(written) == sorted(f"Origen={label}" for label in LABELS)
    assert [tuple(r) for r in current_machine_totals(spark, paths).collect()] == [("CNC-01", 3 * sum(range(200)), 600)]
