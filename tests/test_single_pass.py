"""Expensive columns are made once per row, however often a job reads them."""

import pytest
from pyspark.sql import functions as F

from turnolog.operators import analytics, graph, kpis, matching, plants, restate, star
from turnolog.operators.consolidate import distinct_records, distinct_stored_records
from turnolog.plans.landing import Landing
from turnolog.sources.tables import spread_thin_scan


@pytest.fixture(scope="module")
def master(spark):
    """Records whose names and dates are made by ``initcap``, which is easy to find in a plan."""
    rows = spark.createDataFrame([("2026-01-02", "eje", 5, "cnc", "ana", "Enero 2026"), ("2026-01-03", "eje", 7, "cnc", "eva", "Enero 2026"),
                                  ("2026-02-30", "EJE ", 1, "cnc", "ana", "Enero 2026"), (None, None, 2, None, None, "Enero 2026")],
                                 "Fecha string, Producto string, Cantidad long, Maquina string, Operador string, Origen string")
    made = {c: F.initcap(c) for c in ("Fecha", "Producto", "Maquina", "Operador")}
    return distinct_records(rows.repartition(2).withColumns(made))


def times_made(df, function="initcap("):
    return df._jdf.queryExecution().optimizedPlan().toString().count(function)


def test_tables_that_are_joined_to_their_own_figures_are_made_once(master):
    assert times_made(analytics.quantity_outliers(master)) == 0
    assert times_made(matching.product_catalog(master)) == 0
    assert times_made(matching.operator_identities(master)) == 0
    versions = master.withColumn("file_id", F.lit(1))
    files = master.sparkSession.sql("SELECT 1 AS file_id, 'A' AS layout, 'Enero 2026' AS source_label")
    assert times_made(restate.content_drift(versions, versions.filter("Cantidad > 1"), files)) == 0


def test_facts_give_the_master_back_only_if_every_row_agrees(master):
    dimensions = {c: star.grown(None, master, c) for c in star.DIMENSIONS}
    facts = star.fact_table(master, dimensions)
    assert star.gives_back(facts, dimensions, master)
    assert sorted(map(str, star.with_values(facts, dimensions).collect())) == sorted(map(str, master.collect()))
    assert not star.gives_back(facts.filter("Cantidad != 7"), dimensions, master)
    assert not star.gives_back(facts.unionByName(facts.limit(1)), dimensions, master)
    twice = dimensions["Maquina"].unionByName(dimensions["Maquina"].limit(1))
    assert not star.gives_back(facts, dimensions | {"Maquina": twice}, master)



def test_tasks_that_read_exports_hold_no_rows_to_find_copies(spark):
    land = Landing(spark, "not read")
    land.union = spark.sql("""SELECT '2026-01-02' AS Fecha, 'eje' AS Producto, id % 5 AS Cantidad, 'cnc' AS Maquina, 'ana' AS Operador,
        'Enero 2026' AS Origen FROM range(20)""")
    plan = land.master._jdf.queryExecution().executedPlan().toString()
    reading = plan[plan.rindex("Exchange"):]
    assert "Range" in reading and "Aggregate" not in reading
    assert land.master.count() == 5


def test_null_names_are_left_out_without_making_names_twice(master):
    found = kpis.production_by_product(master)
    assert times_made(found) <= 4
    assert {(r["Producto"], r["Total_Piezas"], r["Maquinas"]) for r in found.collect()} == {("Eje", 12, 1), ("Eje ", 1, 1)}
    found = kpis.name_conflicts(master, "Producto", kpis.name_fold_key)
    assert times_made(found) <= 4
    assert [tuple(r) for r in found.collect()] == [("EJE", ["Eje", "Eje "], 3)]
    found = kpis.monthly_production_by_machine(master)
    assert times_made(found) <= 4
    assert [tuple(r) for r in found.collect()] == [("Cnc", "2026-01", 12, 2)]


def test_totals_leave_out_null_names_without_making_names_twice(master):
    for found, rows in ((kpis.operator_totals(master), [("Ana", 6, 2, 3.0), ("Eva", 7, 1, 7.0)]),
                        (kpis.machine_totals(master), [("Cnc", 13, 3)]), (kpis.machine_grand_total(master), [(13,)]),
                        (kpis.operator_by_machine(master), [("Ana", "Cnc", 6, 2), ("Eva", "Cnc", 7, 1)]),
                        (graph.memberships(master).select("Operador", "slot.Fecha"), [("Ana", "2026-01-02"), ("Ana", "2026-02-30"), ("Eva", "2026-01-03")])):
        assert times_made(found) <= 4
        assert sorted(map(tuple, found.collect())) == rows


def test_totals_per_plant_leave_out_null_machines_without_making_names_twice(master):
    files = master.sparkSession.sql("SELECT 1 AS file_id, 'PL001/a.csv' AS file_name")
    rows = master.withColumn("file_id", F.lit(1))
    found = kpis.production_by_plant_machine(rows, files)
    assert times_made(found) <= 4
    assert [tuple(r) for r in found.collect()] == [("PL001", "Cnc", 13, 3)]
    assert times_made(plants.idle_spans(rows, files)) <= 4


def test_rows_of_a_stored_table_are_dealt_out_before_copies_are_sought(spark, master):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/stored-records"
    master.unionByName(master).write.mode("overwrite").parquet(path)
    found = distinct_stored_records(spark.read.parquet(path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted(map(str, found.collect())) == sorted(map(str, master.collect()))


def test_only_scans_that_leave_most_cores_idle_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    path = f"{spark.conf.get('spark.checkpoint.dir')}/scans"
    for files, splits in ((1, cores), (cores - 1, cores - 1)):
        spark.range(100).repartition(files).write.mode("overwrite").parquet(f"{path}-{files}")
        assert spread_thin_scan(spark.read.parquet(f"{path}-{files}")).rdd.getNumPartitions() == splits


def test_periods_of_rows_are_merged_in_one_shuffle(master):
    rows = master.selectExpr("*", "explode(array(1, 1, 2, 5)) AS d").selectExpr(
        "Producto", "Operador", "make_timestamp_ntz(2026, 1, d, 0, 0, 0) AS Desde", "make_timestamp_ntz(2026, 1, d + 1, 0, 0, 0) AS Hasta")
    rows = rows.filter("Operador = 'Eva'").coalesce(1).localCheckpoint()
    found = restate.merged_periods(rows, ["Producto", "Operador"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r["Desde"].day, r["Hasta"].day) for r in found.collect()) == [(1, 3), (5, 6)]


def test_copies_are_sought_among_corrected_files_only(master):
    rows = master.selectExpr("explode(array(1, 1, 2)) AS file_id", "Cantidad AS line_no", "*")
    in_force = master.sparkSession.sql("SELECT 1 AS file_id, 7 AS correction_id")
    found = restate.first_versions((rows.filter("false"), rows, rows.filter("false")), in_force)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [file_id") < plan.index("Join LeftSemi")
    assert sorted((r["file_id"], r["line_no"]) for r in found.collect()) == [(1, 1), (1, 2), (1, 5), (1, 7)]
