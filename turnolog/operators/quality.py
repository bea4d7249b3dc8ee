"""Data-quality audits of export files, raw fields and conformed rows.

Per-file counts aggregate the raw row tables by ``file_id`` first (partial
aggregation collapses even a file holding a third of all rows before the
shuffle) and only then meet the small file listing, so the row tables are
never joined for an audit. Per-row reports are projections and filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnolog.functions.cleaning import is_numeric_text, parse_date_with, quantity_has_number
from turnolog.functions.labels import label_month
from turnolog.functions.text import is_iso_date, is_null_token, strip
from turnolog.functions.totals import total
from turnolog.sources.files import classify_files
from turnolog.sources.layouts import LAYOUT_C, MASTER_COLUMNS

# ---------------------------------------------------------------------------
# Files
# ---------------------------------------------------------------------------


def body_row_counts(layout_a_rows: DataFrame, layout_b_rows: DataFrame,
                    layout_c_lines: DataFrame) -> DataFrame:
    """``file_id`` and ``filas``: body rows per file across the three row tables.

    Table rows of layouts A and B count each time they appear; legacy files
    count their non-empty lines after the header.
    """
    header_line = LAYOUT_C.preamble_lines + 1
    ids = (
        layout_a_rows.select("file_id")
        .unionByName(layout_b_rows.select("file_id"))
        .unionByName(layout_c_lines.filter((F.col("line_no") > header_line) & (F.col("line") != ""))
                     .select("file_id"))
    )
    return ids.groupBy("file_id").agg(F.count(F.lit(1)).alias("filas"))


def source_file_audit(export_files: DataFrame, layout_a_rows: DataFrame, layout_b_rows: DataFrame,
                      layout_c_lines: DataFrame) -> DataFrame:
    """One row per expected file: ``estado``, header differences and body row count."""
    files = classify_files(export_files)
    counts = body_row_counts(layout_a_rows, layout_b_rows, layout_c_lines)
    return (files.join(counts, "file_id", "left")
            .select("file_id", "file_name", "layout", "source_label", "estado", "faltantes", "extras",
                    F.coalesce(F.col("filas"), F.lit(0)).cast("bigint").alias("filas")))


def per_file_count(files: DataFrame, per_file: DataFrame, name: str) -> DataFrame:
    """Every listed file with its aggregated value, 0 where it has none."""
    return (files.select("file_id").join(per_file, "file_id", "left")
            .select("file_id", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))


# ---------------------------------------------------------------------------
# Raw fields
# ---------------------------------------------------------------------------


def count_null_quantity(files_a: DataFrame, layout_a_rows: DataFrame) -> DataFrame:
    """Per loadable layout A file, ``nulos``: quantities missing before cleaning."""
    agg = (layout_a_rows.groupBy("file_id")
           .agg(F.count_if(is_null_token("cantidad")).alias("nulos")))
    return per_file_count(files_a, agg, "nulos")


def has_text(c: str) -> Column:
    """Whether a field holds an ASCII letter and is no null token."""
    return ~is_null_token(c) & F.col(c).rlike("[a-zA-Z]")


def count_text_quantity(files_b: DataFrame, layout_b_rows: DataFrame) -> DataFrame:
    """Per loadable layout B file, ``con_texto``: quantities holding an ASCII letter."""
    agg = layout_b_rows.groupBy("file_id").agg(F.count_if(has_text("qty")).alias("con_texto"))
    return per_file_count(files_b, agg, "con_texto")


def total_rejected(files_c: DataFrame, counts: DataFrame) -> DataFrame:
    """Per loadable layout C file, ``rechazadas``: sum of coerced rejected counts.

    ``counts`` is the output of ``coerced_counts``.
    """
    agg = counts.groupBy("file_id").agg(total("rechazada").alias("rechazadas"))
    return per_file_count(files_c, agg, "rechazadas")


def other_reading(text: Column) -> Column:
    """The month-first date, as ISO text, of a stripped value that reads as another date day-first; else null."""
    day_first, month_first = parse_date_with(text, "%d/%m/%Y"), parse_date_with(text, "%m/%d/%Y")
    return F.when(day_first != month_first, F.date_format(month_first, "yyyy-MM-dd"))


def ambiguous_dates(files_ab: DataFrame, raw_dates: DataFrame) -> DataFrame:
    """Per file, raw dates that read as two different real dates day- and month-first.

    ``raw_dates`` holds ``file_id`` and ``raw``. Only files in ``files_ab`` count.
    """
    amb = raw_dates.filter(other_reading(strip("raw")).isNotNull())
    agg = (amb.join(files_ab.select("file_id"), "file_id", "left_semi")
           .groupBy("file_id")
           .agg(F.count(F.lit(1)).alias("ambiguas"), F.count_distinct("raw").alias("distintas")))
    return agg


# ---------------------------------------------------------------------------
# Conformed rows
# ---------------------------------------------------------------------------


def reconcile_row_counts(read_per_file: DataFrame, files: DataFrame, conformed: DataFrame) -> DataFrame:
    """Rows read and rows cleaned per source label, with status, difference and a total.

    ``read_per_file`` has ``file_id`` and ``filas`` (rows read); ``files`` has
    the loadable files with ``source_label``; ``conformed`` the conformed rows.
    """
    read = (files.select("file_id", "source_label").join(read_per_file, "file_id", "left")
            .groupBy(F.col("source_label").alias("Origen"))
            .agg(F.coalesce(F.sum("filas"), F.lit(0)).cast("bigint").alias("Leidas")))
    clean = conformed.groupBy("Origen").agg(F.count(F.lit(1)).alias("Limpias"))
    per_label = read.join(clean, "Origen", "full").select(
        "Origen", F.coalesce("Leidas", F.lit(0)).alias("Leidas"),
        F.coalesce("Limpias", F.lit(0)).alias("Limpias"))
    rolled = (per_label.rollup("Origen")
              .agg(F.sum("Leidas").alias("Leidas"), F.sum("Limpias").alias("Limpias"),
                   F.grouping("Origen").alias("_total")))
    diff = F.col("Limpias") - F.col("Leidas")
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("TOTAL")).otherwise(F.col("Origen")).alias("Origen"),
        F.coalesce("Leidas", F.lit(0)).cast("bigint").alias("Leidas"),
        F.coalesce("Limpias", F.lit(0)).cast("bigint").alias("Limpias"),
        F.coalesce(diff, F.lit(0)).cast("bigint").alias("Diferencia"),
        F.when(F.coalesce(diff, F.lit(0)) == 0, F.lit("OK")).otherwise(F.lit("DESCUADRE")).alias("Estado"),
    )


def file_dirt_summary(files: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per loadable file: conformed rows with a bad date, zero quantity or missing names."""
    agg = conformed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(~is_iso_date("Fecha")).alias("fecha_invalida"),
        F.count_if(F.col("Cantidad") == 0).alias("cantidad_cero"),
        F.count_if(F.col("Producto").isNull()).alias("producto_nulo"),
        F.count_if(F.col("Maquina").isNull()).alias("maquina_nula"),
        F.count_if(F.col("Operador").isNull()).alias("operador_nulo"),
    )
    measures = ["filas", "fecha_invalida", "cantidad_cero", "producto_nulo", "maquina_nula",
                "operador_nulo"]
    return (files.select("file_id", "layout").join(agg, "file_id", "left")
            .select("file_id", "layout",
                    *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]))


def unparsed_dates(conformed: DataFrame) -> DataFrame:
    """Each date text no format could parse, with ``filas`` and ``archivos``."""
    # Aggregate first and test the date on the aggregate's output: a filter on
    # a grouping column would be pushed into the scan and inline the whole
    # date-cleaning expression a second time.
    per_file = conformed.groupBy("Fecha", "file_id").agg(
        F.count(F.lit(1)).alias("filas"),
        F.max(F.col("Fecha").isNotNull() & ~is_iso_date("Fecha")).alias("_bad"))
    return (per_file.filter(F.col("_bad")).groupBy("Fecha")
            .agg(F.sum("filas").cast("bigint").alias("filas"),
                 F.count(F.lit(1)).alias("archivos")))


def source_period_mismatch(master: DataFrame) -> DataFrame:
    """Per label, master rows dated outside the month the label names.

    Rows are first counted per (label, date) with the period test computed
    inside the aggregate: a filter on the date column would be pushed into the
    scan and evaluate the date-cleaning expression a second time.
    """
    month = label_month("Origen")
    outside = is_iso_date("Fecha") & month.isNotNull() & (
        F.substring("Fecha", 1, 7) != F.date_format(month, "yyyy-MM"))
    before = F.col("Fecha") < F.date_format(month, "yyyy-MM-dd")
    per_day = master.groupBy("Origen", "Fecha").agg(
        F.count(F.lit(1)).alias("n"), F.max(outside).alias("_out"), F.max(before).alias("_before"))
    out = per_day.filter(F.col("_out"))
    return out.groupBy("Origen").agg(
        F.sum("n").cast("bigint").alias("filas"),
        F.coalesce(F.sum(F.when(F.col("_before"), F.col("n"))), F.lit(0)).cast("bigint").alias("anteriores"),
        F.min("Fecha").alias("fecha_min"), F.max("Fecha").alias("fecha_max"),
    )


def quarantine_reason(layout: str) -> F.Column:
    """``'fecha'``, ``'cantidad'`` or null for a conformed row with its raw quantity fields."""
    bad_date = ~is_iso_date("Fecha")
    if layout == "C":
        def unreadable(c):
            return ~is_null_token(c) & ~is_numeric_text(c)
        bad_qty = unreadable("cant_aprobada") | unreadable("cant_rechazada")
    else:
        bad_qty = ~is_null_token("raw_cantidad") & ~quantity_has_number("raw_cantidad")
    return F.when(bad_date, F.lit("fecha")).when(bad_qty, F.lit("cantidad"))


def strict_master(union: DataFrame) -> DataFrame:
    """The master with ``Fecha`` as a ``DATE``: null where the text names no date."""
    fecha = F.when(is_iso_date("Fecha"), F.try_to_date("Fecha", "yyyy-MM-dd"))
    return union.select(fecha.alias("Fecha"), *MASTER_COLUMNS[1:]).dropDuplicates()
