"""The landing-folder listing: which expected export files can be loaded.

``classify_files`` works on the ``export_files`` listing alone, a projection
with no shuffle. A file is loadable when it arrived, is not empty and its
header (split on its layout's delimiter, names stripped and compared without
regard to case) carries every required name of its layout.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnolog.functions.memo import per_context
from turnolog.functions.text import strip
from turnolog.operators.joins import join_small
from turnolog.sources.layouts import PRESETS, LayoutSpec

log = logging.getLogger(__name__)

LOADED, MISSING, EMPTY, MISSING_COLUMN = "loaded", "missing", "empty", "missing_column"

def _per_layout(specs: dict[str, LayoutSpec], value, default=None) -> Column:
    expr = None
    for name, spec in specs.items():
        v = value(spec)
        expr = F.when(F.col("layout") == name, v) if expr is None else expr.when(F.col("layout") == name, v)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def classify_files(export_files: DataFrame, specs: dict[str, LayoutSpec] | None = None) -> DataFrame:
    """Add ``estado``, ``faltantes``, ``extras`` and ``loadable`` to each listed file.

    ``estado`` is ``missing`` (never arrived), ``empty`` (zero bytes),
    ``missing_column`` (a required header name is absent) or ``loaded``.
    ``faltantes`` lists absent required names in layout order; ``extras`` lists
    the header's other names in header order. Files whose layout has no spec
    are ``missing_column`` and are not loadable.
    """
    specs = specs or PRESETS
    estado, faltantes, extras = _classify_columns(tuple(sorted(specs.items())))
    listed = export_files.select(
        "file_id", "file_name", "layout", "source_label", "arrived_at", "byte_size", "header"
    )
    out = listed.withColumn("estado", estado)
    in_audit = F.col("estado").isin(MISSING_COLUMN, LOADED)
    return (
        out.withColumn("faltantes", F.when(in_audit, faltantes))
        .withColumn("extras", F.when(in_audit, extras))
        .withColumn("loadable", F.col("estado") == LOADED)
    )


@per_context
def _classify_columns(spec_items: tuple) -> tuple[Column, Column, Column]:
    specs = dict(spec_items)
    required = _per_layout(specs, lambda s: F.array(*[F.lit(n) for n in s.required]),
                           F.array().cast("array<string>"))
    delim_rx = _per_layout(specs, lambda s: F.lit(_split_regex(s.delimiter)), None)
    names = F.transform(F.split(F.coalesce(F.col("header"), F.lit("")), delim_rx, -1), lambda n: strip(n))
    # A missing header splits into one empty name; drop it so the header lists nothing.
    names = F.when(F.col("header").isNull(), F.array().cast("array<string>")).otherwise(names)
    upper_names = F.transform(names, lambda n: F.upper(n))
    faltantes = F.filter(required, lambda r: ~F.array_contains(upper_names, F.upper(r)))
    upper_req = F.transform(required, lambda r: F.upper(r))
    extras = F.filter(names, lambda n: ~F.array_contains(upper_req, F.upper(n)))
    known = F.col("layout").isin(*specs.keys())
    arrived = F.col("arrived_at").isNotNull()
    estado = (
        F.when(~arrived, F.lit(MISSING))
        .when(F.coalesce(F.col("byte_size"), F.lit(0)) <= 0, F.lit(EMPTY))
        .when(~known | (F.size(faltantes) > 0), F.lit(MISSING_COLUMN))
        .otherwise(F.lit(LOADED))
    )
    return estado, faltantes, extras


def _split_regex(delimiter: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)


def loadable_files(export_files: DataFrame, layout: str | None = None,
                   specs: dict[str, LayoutSpec] | None = None) -> DataFrame:
    """``file_id``, ``layout``, ``source_label`` and ``header`` of loadable files."""
    files = classify_files(export_files, specs).filter(F.col("loadable"))
    if layout is not None:
        files = files.filter(F.col("layout") == layout)
    return files.select("file_id", "layout", "source_label", "header", "arrived_at")


def attach_files(rows: DataFrame, files: DataFrame, how: str = "inner",
                 broadcast: bool | None = None) -> DataFrame:
    """Join row-level data to per-file attributes on ``file_id``.

    The per-file side is broadcast when a bounded count proves it small, so
    the row table is never shuffled for this join and a file holding a third
    of all rows costs nothing extra. Otherwise both sides are shuffled and
    adaptive execution splits skewed files. ``broadcast`` passes a decision
    already made for the whole listing, which bounds every subset of it.
    """
    return join_small(rows, files, "file_id", how, small=broadcast)


def load_outcomes(audit: DataFrame) -> DataFrame:
    """Per listed file its name as ``source``, the ``status`` loaded or skipped, and the ``reason`` for skipping it."""
    absent = F.concat(F.lit(f"{MISSING_COLUMN}: "), F.array_join("faltantes", ", "))
    reason = F.when(F.size("faltantes") > 0, absent).when(F.col("estado") == MISSING_COLUMN, "unknown_layout")
    return audit.select(
        F.col("file_name").alias("source"), F.when(F.col("loadable"), LOADED).otherwise("skipped").alias("status"),
        F.when(~F.col("loadable"), F.coalesce(reason, "estado")).alias("reason"))


def warn_skipped(audit: DataFrame) -> int:
    """Log every file that will not be loaded with its state; returns their number.

    The names are read one partition at a time, so the Spark driver never holds the whole list.
    """
    n = 0
    for row in audit.filter(F.col("estado") != LOADED).select("file_name", "estado").toLocalIterator():
        log.warning("skipping export file %s (%s)", row["file_name"], row["estado"])
        n += 1
    return n


def require_some_loadable(audit: DataFrame) -> None:
    """Raise ``NoLoadableFiles`` when no listed file can be loaded."""
    if audit.filter(F.col("estado") == LOADED).limit(1).count() == 0:
        raise NoLoadableFiles("no export file can be loaded; nothing was written")


class NoLoadableFiles(RuntimeError):
    """Raised when every expected export file is missing, empty or malformed."""
