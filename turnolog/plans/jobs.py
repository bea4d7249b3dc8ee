"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads only the tables it needs, composes operators into one lazy
plan and returns a DataFrame. Jobs that persist results (the master, its CSV
export, merges into a stored master) take an output folder; by default they
write a fresh folder under the session's checkpoint directory and return the
written data read back, which also cuts the lineage of later work.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnolog.functions.cleaning import (clean_quantity as clean_quantity_expr,
                                         coerce_integer as coerce_integer_expr,
                                         normalize_date as normalize_date_expr,
                                         normalize_machine as normalize_machine_expr,
                                         normalize_product as normalize_product_expr)
from turnolog.functions.labels import label_month
from turnolog.functions.text import is_null_token
from turnolog.functions.totals import total
from turnolog.operators import analytics, consolidate, deliveries, graph, kpis, matching, merge, plants, quality
from turnolog.operators.conform import STRIPPED_DATE, conform_layout
from turnolog.plans.landing import Landing
from turnolog.session import checkpoint_root, is_written, run_folder, saved
from turnolog.sources import csvfiles
from turnolog.sources.csvlines import header_lines, parse_records
from turnolog.sources.files import classify_files, load_outcomes, require_some_loadable, warn_skipped
from turnolog.sources.layouts import LAYOUT_A, LAYOUT_B, LAYOUT_C, MASTER_COLUMNS, LayoutSpec, specs_from_table
from turnolog.sources.store import VersionedTable

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------
# Scans and per-field cleaning
# ---------------------------------------------------------------------------


def _raw_ab(land: Landing, field_a: str, field_b: str) -> DataFrame:
    a = land.layout_a_rows.select(F.lit("A").alias("layout"), "file_id", "line_no",
                                  F.col(field_a).alias("raw"))
    b = land.layout_b_rows.select(F.lit("B").alias("layout"), "file_id", "line_no",
                                  F.col(field_b).alias("raw"))
    return a.unionByName(b)


def clean_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Whole piece counts from the free-text quantities of layouts A and B."""
    raw = _raw_ab(Landing(spark, tables), "cantidad", "qty")
    return raw.withColumn("cantidad", clean_quantity_expr("raw"))


def normalize_date(spark: SparkSession, tables: str) -> DataFrame:
    """ISO dates from layouts A (no preferred format) and B (day first preferred)."""
    raw = _raw_ab(Landing(spark, tables), "fecha", "dia_de_produccion")
    preferred_b = normalize_date_expr("raw", LAYOUT_B.preferred_date_format)
    return raw.withColumn("fecha", F.when(F.col("layout") == "B", preferred_b)
                          .otherwise(normalize_date_expr("raw")))


def normalize_product(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned product names of layouts A and B."""
    raw = _raw_ab(Landing(spark, tables), "producto", "item")
    return raw.withColumn("producto", normalize_product_expr("raw"))


def normalize_machine(spark: SparkSession, tables: str) -> DataFrame:
    """Hyphenated machine names of layouts A and B."""
    raw = _raw_ab(Landing(spark, tables), "maquina", "machine_id")
    return raw.withColumn("maquina", normalize_machine_expr("raw"))


def csv_scan_skip_preamble(spark: SparkSession, tables: str) -> DataFrame:
    """Records of legacy files: preamble and header dropped, fields named by the header."""
    lines = Landing(spark, tables).layout_c_lines.select("file_id", "line_no", "line")
    heads = header_lines(lines, LAYOUT_C.preamble_lines)
    return parse_records(lines, heads, LAYOUT_C.required, LAYOUT_C.preamble_lines, LAYOUT_C.delimiter)


def _coerced(records: DataFrame) -> DataFrame:
    a = coerce_integer_expr("cant_aprobada")
    r = coerce_integer_expr("cant_rechazada")
    return records.select("file_id", "line_no", a.alias("aprobada"), r.alias("rechazada"),
                          F.coalesce(F.try_subtract(a, r), F.lit(0).cast("bigint")).alias("neta"))


def coerce_integer(spark: SparkSession, tables: str) -> DataFrame:
    """Approved, rejected and net counts of every legacy record."""
    return _coerced(csv_scan_skip_preamble(spark, tables))


# ---------------------------------------------------------------------------
# Conform and consolidate
# ---------------------------------------------------------------------------


def _conformed_and_counted(land: Landing, spec: LayoutSpec, rows: DataFrame, name: str, measure: Column) -> DataFrame:
    """The conformed rows of one layout; logs its skipped files, and writes ``name`` per file.

    That is the sum of ``measure`` over a file's raw rows. Both come from one scan of the table.
    """
    warn_skipped(land.audit.filter(F.col("layout") == spec.layout))
    conformed = saved(conform_layout(land.export_files, rows, spec, broadcast=land.listing_fits, measures=(measure.alias(name),)),
                      f"layout-{spec.layout.lower()}")
    counts = run_folder(land.spark, f"file-counts-{spec.layout.lower()}")
    quality.per_file_count(land.loadable(spec.layout), conformed.groupBy("file_id").agg(total(name).alias(name)), name).write.parquet(counts)
    log.info("layout %s: %s of each loadable file written to %s", spec.layout, name, counts)
    return conformed.drop(name)


def conform_layout_a(spark: SparkSession, tables: str) -> DataFrame:
    """Canonical records of loadable layout A files; reports skipped files and missing quantities."""
    land = Landing(spark, tables)
    return _conformed_and_counted(land, LAYOUT_A, land.layout_a_rows, "nulos", is_null_token("cantidad").cast("int"))


def conform_layout_b(spark: SparkSession, tables: str) -> DataFrame:
    """Canonical records of loadable layout B files; reports skipped files and quantities with text."""
    land = Landing(spark, tables)
    return _conformed_and_counted(land, LAYOUT_B, land.layout_b_rows, "con_texto", quality.has_text("qty").cast("int"))


def conform_layout_c(spark: SparkSession, tables: str) -> DataFrame:
    """Canonical records of loadable legacy files; reports skipped files and rejected pieces."""
    land = Landing(spark, tables)
    return _conformed_and_counted(land, LAYOUT_C, land.layout_c_lines, "rechazadas", coerce_integer_expr("cant_rechazada"))


def spec_driven_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Conform every layout described by the ``source_specs`` table with one job."""
    land = Landing(spark, tables)
    specs = specs_from_table(land.table("source_specs"))
    audit = classify_files(land.export_files, specs)
    for row in audit.filter(~F.col("layout").isin(*specs.keys())).select("file_name", "layout").toLocalIterator():
        log.warning("skipping export file %s: layout %s has no spec", row["file_name"], row["layout"])
    parts = []
    for name, spec in sorted(specs.items()):
        rows = _row_table(land, spec)
        files = (audit.filter(F.col("loadable") & (F.col("layout") == name))
                 .select("file_id", "layout", "source_label", "header", "arrived_at"))
        parts.append(conform_layout(land.export_files, rows, spec, files)
                     .select(F.lit(name).alias("layout"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_table(land: Landing, spec: LayoutSpec) -> DataFrame:
    """A layout's table: lines where its files have a preamble, else rows of fields."""
    return land.table(f"layout_{spec.layout.lower()}_{'lines' if spec.preamble_lines else 'rows'}")


def source_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """State of every expected export file, header differences and body rows."""
    land = Landing(spark, tables)
    require_some_loadable(land.audit)
    warn_skipped(land.audit)
    return quality.source_file_audit(land.export_files, land.layout_a_rows, land.layout_b_rows,
                                     land.layout_c_lines)


def union_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Every conformed row of the three layouts, before de-duplication."""
    return Landing(spark, tables).union


def ingest_skip_failed(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the conformed rows of every file that can be loaded; returns each file's status and reason.

    Raises ``NoLoadableFiles`` before writing anything when no file loads.
    """
    land = Landing(spark, tables)
    require_some_loadable(land.audit)
    warn_skipped(land.audit)
    output = output or run_folder(spark, "ingested")
    land.union.write.mode("overwrite").parquet(output)
    log.info("rows of the loaded files written to %s", output)
    return load_outcomes(land.audit)


def count_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Surplus copies of identical conformed rows."""
    return consolidate.count_duplicates(Landing(spark, tables).union)


def duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records present more than once among the conformed rows, with their copies."""
    return consolidate.duplicate_records(Landing(spark, tables).union)


def build_master(spark: SparkSession, tables: str, output: str | None = None) -> tuple[DataFrame, str, int]:
    """Check sources, consolidate and write the master.

    Returns the master read back, its path and the number of surplus duplicate
    rows removed. The conformed rows are grouped once with their copy count
    and checkpointed, so the master and the duplicate count share one pass
    over the raw tables. Raises ``NoLoadableFiles`` before writing anything
    when no file loads.
    """
    land = Landing(spark, tables)
    require_some_loadable(land.audit)
    warn_skipped(land.audit)
    output = output or run_folder(spark, "master")
    checkpoint_root(spark)
    grouped = land.union.groupBy(*MASTER_COLUMNS).agg(F.count(F.lit(1)).alias("_copias")).checkpoint()
    consolidate.write_master(grouped.select(*MASTER_COLUMNS), output)
    dups = grouped.agg(F.coalesce(F.sum(F.col("_copias") - 1), F.lit(0))).first()[0]
    return spark.read.parquet(output), output, dups


def master_consolidation(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The de-duplicated master, written ordered by date and read back."""
    master, path, dups = build_master(spark, tables, output)
    log.info("removed %d surplus duplicate rows; master at %s", dups, path)
    return master


def master_csv_export(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the master as CSV with a byte-order mark and read it back."""
    land = Landing(spark, tables)
    require_some_loadable(land.audit)
    output = output or run_folder(spark, "master_csv")
    csvfiles.write_master_csv(land.master, output)
    size = csvfiles.written_bytes(spark, output).first()["bytes"]
    log.info("master CSV written to %s: %d bytes", output, size)
    return csvfiles.read_master_csv(spark, output)


def strict_master(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The master with dates typed as ``DATE`` (null when unparseable), written by date."""
    land = Landing(spark, tables)
    out = quality.strict_master(land.union)
    output = output or run_folder(spark, "strict_master")
    out.orderBy(*[F.col(c).asc_nulls_last() for c in MASTER_COLUMNS]).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def row_count_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Rows read against rows cleaned per source label, with a total row."""
    land = Landing(spark, tables)
    read = quality.body_row_counts(land.layout_a_rows, land.layout_b_rows, land.layout_c_lines)
    return quality.reconcile_row_counts(read, land.loadable(), land.union)


# ---------------------------------------------------------------------------
# Audits
# ---------------------------------------------------------------------------


def count_null_quantity(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    return quality.count_null_quantity(land.loadable("A"), land.layout_a_rows)


def count_text_quantity(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    return quality.count_text_quantity(land.loadable("B"), land.layout_b_rows)


def total_rejected(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    return quality.total_rejected(land.loadable("C"), _coerced(land.c_records))


def negative_net_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Legacy records of loadable files that reject more than they approve."""
    return _coerced(Landing(spark, tables).c_records).filter(F.col("neta") < 0)


def file_dirt_summary(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    conformed = land.conformed_a.unionByName(land.conformed_b).unionByName(land.conformed_c)
    return quality.file_dirt_summary(land.loadable(), conformed)


def unparsed_dates(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    conformed = land.conformed_a.unionByName(land.conformed_b).unionByName(land.conformed_c)
    return quality.unparsed_dates(conformed)


def ambiguous_dates(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    raw = _raw_ab(land, "fecha", "dia_de_produccion").select("file_id", "raw")
    files = land.loadable().filter(F.col("layout").isin("A", "B"))
    return quality.ambiguous_dates(files, raw)


def source_period_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return quality.source_period_mismatch(Landing(spark, tables).master)


def quarantine_bad_rows(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Conformed rows with an unreadable date or quantity, with the reason.

    They are written to ``quarantined`` under ``output`` and returned. The clean
    rows are loaded into a master of their own beside it, ``master``.
    """
    land = Landing(spark, tables)
    a = (conform_with_raw(land, "A")
         .withColumn("motivo", quality.quarantine_reason("A")))
    b = (conform_with_raw(land, "B")
         .withColumn("motivo", quality.quarantine_reason("B")))
    c = (conform_with_raw(land, "C")
         .withColumn("motivo", quality.quarantine_reason("C")))
    cols = ["layout", "file_id", "line_no", "motivo", *MASTER_COLUMNS]
    rows = a.select(*cols).unionByName(b.select(*cols)).unionByName(c.select(*cols))
    output = (output or run_folder(spark, "quarantine")).rstrip("/")
    rows = saved(rows, "validated-rows")
    rows.filter("motivo IS NOT NULL").write.mode("overwrite").parquet(f"{output}/quarantined")
    clean = rows.filter("motivo IS NULL").select(*MASTER_COLUMNS)
    consolidate.write_master(consolidate.distinct_stored_records(clean), f"{output}/master")
    return spark.read.parquet(f"{output}/quarantined")


def conform_with_raw(land: Landing, layout: str) -> DataFrame:
    """Conformed rows of one layout carrying the raw quantity fields they came from."""
    from turnolog.operators.conform import conformed_columns, raw_records, with_stripped_date

    spec = {"A": LAYOUT_A, "B": LAYOUT_B, "C": LAYOUT_C}[layout]
    rows = {"A": land.layout_a_rows, "B": land.layout_b_rows, "C": land.layout_c_lines}[layout]
    raw = raw_records(land.export_files, rows, spec)
    extra = (["cant_aprobada", "cant_rechazada"] if layout == "C"
             else [F.col("cantidad" if layout == "A" else "qty").alias("raw_cantidad")])
    return with_stripped_date(raw, spec).select(F.lit(layout).alias("layout"), "file_id", "line_no",
                                                *conformed_columns(spec), *extra)


# ---------------------------------------------------------------------------
# KPIs over the master
# ---------------------------------------------------------------------------


def _master(spark: SparkSession, tables: str) -> DataFrame:
    return Landing(spark, tables).master


def _checkpointed_master(spark: SparkSession, tables: str) -> DataFrame:
    """The master computed once and checkpointed to the shared checkpoint folder.

    For jobs that read the master twice in one plan (the top operator and its
    rows): without it the optimizer pushes the semi-join below the
    de-duplication and the cleaning runs twice.
    """
    checkpoint_root(spark)
    return _master(spark, tables).checkpoint()


def master_profile(spark: SparkSession, tables: str) -> DataFrame:
    from turnolog.operators.profile import master_profile as profile
    return profile(_master(spark, tables))


def master_preview(spark: SparkSession, tables: str) -> DataFrame:
    from turnolog.operators.profile import preview
    return preview(_master(spark, tables))


def machine_production_report(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.machine_production_report(_master(spark, tables))


def machine_grand_total(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.machine_grand_total(_master(spark, tables))


def operator_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.operator_ranking(_master(spark, tables))


def top_operator(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.top_operator(_master(spark, tables))


def top_operator_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.top_operator_by_source(_checkpointed_master(spark, tables))


def top_operator_best_machine(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.top_operator_best_machine(_checkpointed_master(spark, tables))


def production_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.production_by_source(_master(spark, tables))


def production_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.production_by_product(_master(spark, tables))


def daily_production(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.daily_production(_master(spark, tables))


def machine_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.machine_by_source(_master(spark, tables))


def operator_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.operator_by_machine(_master(spark, tables))


def top_operators_per_machine(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.top_operators_per_machine(_master(spark, tables))


def cumulative_production_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.cumulative_production_by_machine(_master(spark, tables))


def operator_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.operator_by_source(_master(spark, tables))


def machine_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.name_conflicts(_master(spark, tables), "Maquina", kpis.machine_fold_key)


def product_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.name_conflicts(_master(spark, tables), "Producto", kpis.name_fold_key)


def operator_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.name_conflicts(_master(spark, tables), "Operador", kpis.name_fold_key, with_pieces=True)


def cross_source_repeats(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.cross_source_repeats(_master(spark, tables))


def _counted_c_records(land: Landing) -> DataFrame:
    """Raw records of loadable legacy files, those of re-delivered files left out."""
    nothing = F.lit(False)
    redelivered = deliveries.redelivered_files(land.export_files.filter("layout = 'C'"), land.layout_a_rows.filter(nothing),
                                               land.layout_b_rows.filter(nothing), land.layout_c_lines)
    return land.c_records.join(redelivered.select("file_id"), "file_id", "left_anti")


def rejection_rate(spark: SparkSession, tables: str, by: str) -> DataFrame:
    """Approved and rejected pieces and the rate per machine or product, legacy records."""
    key = (normalize_machine_expr(F.col("maquina")) if by == "Maquina"
           else normalize_product_expr(F.col("producto")))
    a = coerce_integer_expr("cant_aprobada")
    r = coerce_integer_expr("cant_rechazada")
    per = kpis.per_name(_counted_c_records(Landing(spark, tables)).select(key.alias(by), a.alias("a"), r.alias("r")), [by],
                        total("a").alias("Aprobadas"), total("r").alias("Rechazadas"), F.count(F.lit(1)).alias("Registros"))
    return per.withColumn("Tasa", plants.rejection_rate())


def _daily_c_counts(land: Landing) -> DataFrame:
    """Machine, date, approved and rejected pieces of every legacy record that counts."""
    return _counted_c_records(land).select(
        "file_id", normalize_machine_expr(F.col("maquina")).alias("Maquina"), normalize_date_expr("fecha").alias("Fecha"),
        coerce_integer_expr("cant_aprobada").alias("aprobada"), coerce_integer_expr("cant_rechazada").alias("rechazada"))


def shift_level_rejection_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Rejection rate per plant, machine and month of the legacy records, with its change."""
    land = Landing(spark, tables)
    return plants.rejection_trend(_daily_c_counts(land), land.export_files)


def rejection_control_chart(spark: SparkSession, tables: str) -> DataFrame:
    """Each machine's daily rejection rate with control limits, and the days beyond them."""
    land = Landing(spark, tables)
    return plants.control_chart(_daily_c_counts(land), land.export_files)


def master_dates_resolved(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The master with month-first dates where only that reading fits the month of the file's label.

    ``output`` receives ``master/``, ordered by date, and ``redated/``, each record whose date
    changed with its file, line and both dates.
    """
    land = Landing(spark, tables)
    out = (output or run_folder(spark, "dates-resolved")).rstrip("/")
    other = quality.other_reading(F.col(STRIPPED_DATE)).alias("Fecha_Mes_Primero")
    parts = [conform_layout(land.export_files, rows, spec, broadcast=land.listing_fits, measures=(other,))
             for rows, spec in ((land.layout_a_rows, LAYOUT_A), (land.layout_b_rows, LAYOUT_B), (land.layout_c_lines, LAYOUT_C))]
    month = label_month("Origen")
    fits = [F.trunc(F.to_date(c, "yyyy-MM-dd"), "month") == month for c in ("Fecha", "Fecha_Mes_Primero")]
    # A second reading exists only where the first is a date as well.
    better = F.coalesce(F.when(F.col("Fecha_Mes_Primero").isNotNull(), ~fits[0] & fits[1]), F.lit(False))
    rows = saved(parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("_better", better), "rows-with-both-dates")
    (rows.filter("_better").select("file_id", "line_no", "Fecha", "Fecha_Mes_Primero")
     .write.mode("overwrite").parquet(f"{out}/redated"))
    resolved = rows.withColumn("Fecha", F.when(F.col("_better"), F.col("Fecha_Mes_Primero")).otherwise(F.col("Fecha")))
    consolidate.write_master(consolidate.distinct_stored_records(resolved), f"{out}/master")
    log.info("master with resolved dates written to %s", out)
    return spark.read.parquet(f"{out}/master")


def machine_idle_spans(spark: SparkSession, tables: str) -> DataFrame:
    """When and for how long each plant's machines stood still between working days."""
    land = Landing(spark, tables)
    conformed = land.conformed_a.unionByName(land.conformed_b).unionByName(land.conformed_c)
    return plants.idle_spans(conformed, land.export_files)


def rejection_rate_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    return rejection_rate(spark, tables, "Maquina")


def rejection_rate_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return rejection_rate(spark, tables, "Producto")


# ---------------------------------------------------------------------------
# Deliveries
# ---------------------------------------------------------------------------


def late_file_detection(spark: SparkSession, tables: str, allowed_days: int = 30) -> DataFrame:
    return deliveries.late_files(Landing(spark, tables).export_files, allowed_days)


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    return deliveries.redelivered_files(land.export_files, land.layout_a_rows, land.layout_b_rows,
                                        land.layout_c_lines)


def source_coverage_by_label(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    audit = quality.source_file_audit(land.export_files, land.layout_a_rows, land.layout_b_rows,
                                      land.layout_c_lines)
    re = deliveries.redelivered_files(land.export_files, land.layout_a_rows, land.layout_b_rows,
                                      land.layout_c_lines)
    return deliveries.coverage_by_label(audit, re, land.export_files)


# ---------------------------------------------------------------------------
# Merges into a stored master
# ---------------------------------------------------------------------------

DEFAULT_CUTOFF = "2025-10-01 00:00:00"


def incremental_master_load(spark: SparkSession, tables: str, store: str | None = None,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Bring the stored master up to date with files that landed after the last load.

    The store keeps, in each committed version, the master and the log of
    files already loaded. A first run seeds it from ``master_prior`` with every
    file that arrived at or before ``cutoff`` logged as loaded. Each run loads
    only loadable files not yet logged; a stopped run leaves the previous
    version current, so running again neither loses nor repeats a file.
    """
    land = Landing(spark, tables)
    table = VersionedTable(spark, store or run_folder(spark, "master_store"))
    cut = F.lit(cutoff).cast("timestamp_ntz")
    if table.current_version() is None:
        seeded = land.export_files.filter(F.col("arrived_at") <= cut).select("file_id")
        table.commit({"data": consolidate.distinct_records(land.master_prior), "loaded": seeded})
    current, loaded = table.read("data"), table.read("loaded")
    audit = land.audit.filter(F.col("arrived_at") > cut).join(loaded, "file_id", "left_anti")
    warn_skipped(audit)
    todo = audit.filter(F.col("loadable")).select("file_id", "layout", "source_label", "header",
                                                  "arrived_at")
    fresh = [conform_layout(land.export_files, rows, spec, todo.filter(F.col("layout") == spec.layout))
             for spec, rows in ((LAYOUT_A, land.layout_a_rows), (LAYOUT_B, land.layout_b_rows),
                                (LAYOUT_C, land.layout_c_lines))]
    updated = consolidate.distinct_records(consolidate.union_sources(current, *fresh))
    table.commit({"data": updated, "loaded": loaded.unionByName(todo.select("file_id")).distinct()})
    return table.read("data")


def master_upsert_by_source(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Replace the stored rows of every label in a fresh load; keep the other labels.

    The stored master is partitioned by ``Origen`` and written with dynamic
    partition overwrite, so only the reloaded labels' folders are replaced.
    """
    land = Landing(spark, tables)
    path = store or run_folder(spark, "master_by_label")
    fresh = land.master
    if not is_written(spark, path):
        # A new store starts from the prior master, one folder per label.
        # A run that was stopped here may have left a part of the labels.
        (consolidate.distinct_records(land.master_prior).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("Origen").parquet(path))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("Origen").parquet(path))
    stored = spark.read.parquet(path).select(*MASTER_COLUMNS)
    return stored


def append_new_records(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Append to the stored master the consolidated records it lacks; return them."""
    land = Landing(spark, tables)
    path = store or run_folder(spark, "master_appended")
    if not is_written(spark, path):
        land.master_prior.write.parquet(path)
    stored = spark.read.parquet(path)
    added = merge.new_records(stored, land.master)
    out = run_folder(spark, "appended_batch")
    added.write.mode("overwrite").parquet(out)
    batch = spark.read.parquet(out)
    batch.write.mode("append").parquet(path)
    return batch


def master_vs_prior_diff(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    return merge.diff_on_shared_labels(land.master, land.master_prior)


# ---------------------------------------------------------------------------
# Sketches, samples, crews, outliers, forecasts and name resolution
# ---------------------------------------------------------------------------


def approx_master_profile(spark: SparkSession, tables: str) -> DataFrame:
    from turnolog.operators.profile import approx_master_profile as profile
    return profile(_master(spark, tables))


def approx_quantity_quantiles_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.approx_quantiles_by_machine(_master(spark, tables))


def heavy_hitter_operators(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.heavy_hitter_operators(_master(spark, tables))


def approx_distinct_operators_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.approx_distinct_operators_by_day(_master(spark, tables))


def review_sample_by_source(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    return analytics.sample_per_label(_master(spark, tables), k)


def shift_crew_components(spark: SparkSession, tables: str) -> DataFrame:
    return graph.crews(_master(spark, tables))


def quantity_outlier_detection(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.quantity_outliers(_master(spark, tables))


def production_forecast_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    return analytics.monthly_forecast_by_machine(_master(spark, tables))


def product_catalog_matching(spark: SparkSession, tables: str) -> DataFrame:
    return matching.product_catalog(_master(spark, tables))


def operator_identity_resolution(spark: SparkSession, tables: str) -> DataFrame:
    return matching.operator_identities(_master(spark, tables))


def operator_productivity_per_person(spark: SparkSession, tables: str) -> DataFrame:
    """Operators ranked as people: spellings of one name count together."""
    return matching.operator_productivity_per_person(_master(spark, tables))


def production_by_plant_machine(spark: SparkSession, tables: str) -> DataFrame:
    land = Landing(spark, tables)
    conformed = land.conformed_a.unionByName(land.conformed_b).unionByName(land.conformed_c)
    return kpis.production_by_plant_machine(conformed, land.export_files)


def monthly_production_by_machine(spark: SparkSession, tables: str) -> DataFrame:
    return kpis.monthly_production_by_machine(_master(spark, tables))


def top_operator_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Master rows of the most productive operator (a one-row broadcast semi-join)."""
    master = _checkpointed_master(spark, tables)
    top = kpis.top_operator(master).select("Operador")
    return master.join(F.broadcast(top), "Operador", "left_semi").select(*MASTER_COLUMNS)


def master_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Every master row with its position in master order (date first, nulls last)."""
    from turnolog.operators.consolidate import master_order
    from turnolog.operators.ordering import with_positions

    return with_positions(_master(spark, tables), master_order())
