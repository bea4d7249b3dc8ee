"""Which version of each delivered file is in force, through copies and corrections.

A correction is a whole new version of a file. A copy is a file whose content equals
that of another one of its layout, under whatever label it was sent; the first to
arrive is the original, and corrections of a copy correct its original.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnolog.operators.conform import conform_layout
from turnolog.operators.joins import join_small
from turnolog.session import saved
from turnolog.sources.layouts import APPROVED, CANONICAL, PRESETS, REJECTED, LayoutSpec, table_column


def corrections_in_force(corrections: DataFrame, correction_rows: DataFrame, originals: DataFrame) -> DataFrame:
    """``file_id`` and the ``correction_id`` that replaces the file, for each file that has one.

    That is the last correction to arrive with at least one row; of two at one instant, the
    one with the larger id. ``originals`` maps the ``file_id`` of every known file to the
    ``original_id`` that its corrections count for.
    """
    filled = correction_rows.select("correction_id").distinct()
    return (corrections.filter("arrived_at IS NOT NULL").join(originals, "file_id").join(filled, "correction_id", "left_semi")
            .groupBy(F.col("original_id").alias("file_id"))
            .agg(F.max(F.struct("arrived_at", "correction_id"))["correction_id"].alias("correction_id")))


def version_periods(files: DataFrame, corrections: DataFrame, correction_rows: DataFrame, originals: DataFrame) -> DataFrame:
    """When each version of a file was in force: ``file_id``, ``correction_id``, ``Desde`` and ``Hasta``.

    ``files`` has the ``file_id`` and ``arrived_at`` of those that count themselves; their first
    version has no ``correction_id``. ``Hasta`` is null while a version is in force. Versions that
    another one replaced at the instant of their arrival are left out.
    """
    filled = correction_rows.select("correction_id").distinct()
    later = (corrections.filter("arrived_at IS NOT NULL").join(originals, "file_id").join(filled, "correction_id", "left_semi")
             .select(F.col("original_id").alias("file_id"), "correction_id", F.col("arrived_at").alias("Desde")))
    first = files.select("file_id", F.lit(None).cast("bigint").alias("correction_id"), F.col("arrived_at").alias("Desde"))
    # A correction replaces its file even if that should arrive later, and of two at one instant the larger id counts.
    order = Window.partitionBy("file_id").orderBy(F.col("correction_id").isNotNull(), "Desde", "correction_id")
    ends = first.unionByName(later).withColumn("Hasta", F.lead("Desde").over(order))
    return ends.filter("Hasta IS NULL OR Hasta > Desde")


def merged_periods(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The unbroken periods of each distinct combination of ``keys``, nulls counting as equal."""
    order = Window.partitionBy(*keys).orderBy("Desde", "_end")
    end = F.coalesce("Hasta", F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"))
    before = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # A copy of a row starts within the row's own period, so it is merged like any other that overlaps.
    apart = rows.withColumn("_end", end).withColumn(
        "_apart", F.coalesce((F.col("Desde") > before).cast("int"), F.lit(1)))
    return (apart.withColumn("_number", F.sum("_apart").over(order)).groupBy(*keys, "_number")
            .agg(F.min("Desde").alias("Desde"), F.when(F.count("Hasta") == F.count(F.lit(1)), F.max("Hasta")).alias("Hasta")).drop("_number"))


def _field(spec: LayoutSpec, header: str) -> Column:
    """The column of ``correction_rows`` that holds what a file of the layout has under ``header``."""
    if header == REJECTED:
        return F.col("rechazada")
    return F.col("cantidad" if header == APPROVED else dict(spec.column_map)[header].lower())


def conformed_corrections(correction_rows: DataFrame, in_force: DataFrame, files: DataFrame) -> DataFrame:
    """The conformed rows of the corrections ``in_force``, each under the file that it replaces."""
    rows = join_small(correction_rows, in_force.join(files.select("file_id", "layout"), "file_id"), "correction_id")
    parts = []
    for layout, spec in sorted(PRESETS.items()):
        named = rows.filter(F.col("layout") == layout).select(
            "file_id", "line_no", *[_field(spec, h).alias(table_column(h)) for h in spec.required])
        parts.append(conform_layout(files, named, spec, files.filter(F.col("layout") == layout)))
    return reduce(DataFrame.unionByName, parts)


def first_versions(conformed: tuple[DataFrame, DataFrame, DataFrame], in_force: DataFrame) -> DataFrame:
    """The rows that the files corrected by ``in_force`` were delivered with, from the ``conformed`` rows of layouts A, B and C."""
    a, b, c = [join_small(rows, in_force, "file_id", "left_semi") for rows in conformed]
    # A row of layout B may have been landed twice under one line number. Such copies are
    # sought among the corrected files only, so the rows of all others are never cleaned.
    return a.unionByName(b.dropDuplicates(["file_id", "line_no"])).unionByName(c)


def content_drift(before: DataFrame, after: DataFrame, files: DataFrame) -> DataFrame:
    """How the values of each column changed between two versions of files, per layout and label.

    Both versions have ``file_id`` and the canonical columns. Files whose versions hold the same
    rows equally often are left out. A value found n times before and m times after was
    lost n - m times or gained m - n times.
    """
    rows = before.select("file_id", *CANONICAL, F.lit(1).alias("n"), F.lit(0).alias("m")).unionByName(
        after.select("file_id", *CANONICAL, F.lit(0).alias("n"), F.lit(1).alias("m")))
    counts = saved(rows.groupBy("file_id", *CANONICAL).agg(F.sum("n").alias("n"), F.sum("m").alias("m")), "row-counts-of-versions")
    changed = counts.filter("n != m").select("file_id").distinct()
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("Columna"), F.col(c).cast("string").alias("valor")) for c in CANONICAL]))
    values = (join_small(counts, changed, "file_id", "left_semi").select("file_id", "n", "m", cells.alias("cell"))
              .groupBy("file_id", "cell.Columna", "cell.valor").agg(F.sum("n").alias("n"), F.sum("m").alias("m")))
    absent = F.col("valor").isNull()
    by_file = values.groupBy("file_id", "Columna").agg(
        F.sum("n").alias("Filas_Antes"), F.sum("m").alias("Filas_Despues"),
        F.sum(F.when(absent, F.col("n")).otherwise(0)).alias("Nulos_Antes"),
        F.sum(F.when(absent, F.col("m")).otherwise(0)).alias("Nulos_Despues"),
        F.sum(F.greatest(F.col("n") - F.col("m"), F.lit(0))).alias("Perdidos"),
        F.sum(F.greatest(F.col("m") - F.col("n"), F.lit(0))).alias("Nuevos"))
    sums = ["Filas_Antes", "Filas_Despues", "Nulos_Antes", "Nulos_Despues", "Perdidos", "Nuevos"]
    out = (by_file.join(files.select("file_id", "layout", "source_label"), "file_id")
           .groupBy("layout", "source_label", "Columna").agg(F.count(F.lit(1)).alias("Archivos"), *[F.sum(c).alias(c) for c in sums]))
    return out.withColumn("Deriva", (F.col("Perdidos") + F.col("Nuevos")) / (F.col("Filas_Antes") + F.col("Filas_Despues")))


def figures_changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """The labels and machines whose pieces or numbers of rows differ between two master tables."""
    def side(master: DataFrame, name: str, other: str) -> DataFrame:
        return master.select("Origen", "Maquina", F.col("Cantidad").alias(f"Piezas_{name}"), F.lit(1).alias(f"Registros_{name}"),
                             F.lit(0).cast("bigint").alias(f"Piezas_{other}"), F.lit(0).alias(f"Registros_{other}"))

    figures = ["Piezas_Antes", "Piezas_Despues", "Registros_Antes", "Registros_Despues"]
    # Exact sums, since two huge quantities may exceed a BIGINT.
    totals = (side(before, "Antes", "Despues").unionByName(side(after, "Despues", "Antes")).groupBy("Origen", "Maquina")
              .agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in figures]))
    return (totals.filter("Piezas_Antes != Piezas_Despues OR Registros_Antes != Registros_Despues")
            .withColumn("Diferencia", F.col("Piezas_Despues") - F.col("Piezas_Antes"))
            .select("Origen", "Maquina", *[F.col(c).try_cast("bigint").alias(c) for c in [*figures, "Diferencia"]]))
