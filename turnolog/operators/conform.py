"""Conform raw export rows of any layout into canonical production records.

One function, ``conform_layout``, serves every layout: a ``LayoutSpec`` says
which source column feeds each canonical column and how the quantity is
derived. Row tables of layouts whose fields are already split (A, B) are
joined to the loadable-file listing; legacy line tables (C) are parsed against
each file's header first. The cleaning is a single projection of native
expressions, so a conform job is a scan, a broadcast join and one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnolog.functions.cleaning import (clean_quantity, coerce_integer, normalize_machine,
                                         normalize_product, normalize_stripped_date)
from turnolog.functions.memo import per_context
from turnolog.functions.text import null_if_token, strip
from turnolog.sources.csvlines import parse_records
from turnolog.sources.files import attach_files, loadable_files
from turnolog.sources.layouts import (APPROVED, APPROVED_MINUS_REJECTED, LAYOUT_A,
                                      LAYOUT_B, LAYOUT_C, REJECTED, LayoutSpec, table_column)

STRIPPED_DATE = "_fecha_stripped"


def raw_records(export_files: DataFrame, rows: DataFrame, spec: LayoutSpec,
                files: DataFrame | None = None, broadcast: bool | None = None) -> DataFrame:
    """Raw text records of the loadable files of one layout, with ``source_label``.

    For a line table (a layout with a preamble, or any table with a ``line``
    column) the lines are parsed against each file's header from the listing;
    otherwise the row table's columns are used as they are. Columns are named
    by ``table_column`` of the header names.
    """
    if files is None:
        files = loadable_files(export_files, spec.layout)
    names = spec.required
    cols = tuple(table_column(n) for n in names)
    if "line" in rows.columns:
        heads = files.select("file_id", "source_label", "header")
        return parse_records(rows.select("file_id", "line_no", "line"), heads, names,
                             spec.preamble_lines, spec.delimiter, out_names=cols, broadcast=broadcast)
    body = rows.select("file_id", "line_no", *cols)
    return attach_files(body, files.select("file_id", "source_label"), broadcast=broadcast)


@per_context
def conformed_columns(spec: LayoutSpec) -> list:
    """Cleaning projection from raw text columns to the canonical record."""
    src = {canon: F.col(table_column(s)) for s, canon in spec.column_map}
    if spec.quantity_rule == APPROVED_MINUS_REJECTED:
        approved = coerce_integer(F.col(table_column(APPROVED)))
        rejected = coerce_integer(F.col(table_column(REJECTED)))
        cantidad = F.coalesce(F.try_subtract(approved, rejected), F.lit(0).cast("bigint"))
    else:
        cantidad = clean_quantity(src["Cantidad"])
    return [
        normalize_stripped_date(F.col(STRIPPED_DATE), spec.preferred_date_format).alias("Fecha"),
        normalize_product(null_if_token(src["Producto"])).alias("Producto"),
        cantidad.alias("Cantidad"),
        normalize_machine(null_if_token(src["Maquina"])).alias("Maquina"),
        null_if_token(src["Operador"]).alias("Operador"),
        F.col("source_label").alias("Origen"),
    ]


def conform_layout(export_files: DataFrame, rows: DataFrame, spec: LayoutSpec,
                   files: DataFrame | None = None, broadcast: bool | None = None,
                   measures: tuple[Column, ...] = ()) -> DataFrame:
    """Canonical records of every body row of the loadable files of a layout.

    Output columns: ``file_id``, ``line_no``, ``Fecha``, ``Producto``,
    ``Cantidad``, ``Maquina``, ``Operador``, ``Origen``. No row is dropped or
    merged: repeated lines stay repeated. ``measures`` adds columns made of the raw fields.
    """
    raw = raw_records(export_files, rows, spec, files, broadcast)
    return with_stripped_date(raw, spec).select("file_id", "line_no", *conformed_columns(spec), *measures)


def with_stripped_date(raw: DataFrame, spec: LayoutSpec) -> DataFrame:
    """Add the date field stripped once, as its own projection.

    Date parsing refers to the stripped text many times inside conditional
    branches; projecting it first keeps the strip regex to one run per row.
    """
    date_col = table_column(spec.source_for("Fecha"))
    return raw.withColumn(STRIPPED_DATE, strip(null_if_token(F.col(date_col))))


def conform_layout_a(export_files: DataFrame, layout_a_rows: DataFrame,
                     broadcast: bool | None = None) -> DataFrame:
    """Conform comma exports with the canonical header."""
    return conform_layout(export_files, layout_a_rows, LAYOUT_A, broadcast=broadcast)


def conform_layout_b(export_files: DataFrame, layout_b_rows: DataFrame,
                     broadcast: bool | None = None) -> DataFrame:
    """Conform semicolon exports whose header names differ (day-first dates)."""
    return conform_layout(export_files, layout_b_rows, LAYOUT_B, broadcast=broadcast)


def conform_layout_c(export_files: DataFrame, layout_c_lines: DataFrame,
                     broadcast: bool | None = None) -> DataFrame:
    """Conform legacy exports: skip the preamble, net approved minus rejected."""
    return conform_layout(export_files, layout_c_lines, LAYOUT_C, broadcast=broadcast)
