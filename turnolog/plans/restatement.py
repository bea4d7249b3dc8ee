"""Restate the master so that every delivered report counts once, in its latest version."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnolog.operators import consolidate, restate
from turnolog.operators.deliveries import redelivered_files
from turnolog.operators.joins import join_small
from turnolog.plans.landing import Landing
from turnolog.session import run_folder, saved
from turnolog.sources.layouts import MASTER_COLUMNS

log = logging.getLogger(__name__)


def _arrived_by(table: DataFrame, as_of: datetime | None) -> DataFrame:
    """``table``, in which what arrived after ``as_of`` counts as never arrived."""
    if as_of is None:
        return table
    late = F.col("arrived_at") > F.lit(as_of).cast("timestamp_ntz")
    return table.withColumn("arrived_at", F.when(~late, F.col("arrived_at")))


def restated_master(spark: SparkSession, tables: str, output: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """The master with copies dropped and corrected files replaced; with ``as_of``, as it stood at that time.

    ``output`` receives ``master/``, ordered by date, ``copies/`` (each file left out, with its
    original) and ``replaced/`` (each corrected file, with the correction in force).
    """
    out = (output or run_folder(spark, "restated")).rstrip("/")
    land = Landing(spark, tables)
    land.export_files = _arrived_by(land.export_files, as_of)
    corrections, correction_rows = _arrived_by(land.table("corrections"), as_of), land.table("correction_rows")

    loadable = land.export_files.join(land.loadable().select("file_id"), "file_id", "left_semi")
    redelivered_files(loadable, land.layout_a_rows, land.layout_b_rows, land.layout_c_lines, same_label=False).select(
        "file_id", "original_id").write.mode("overwrite").parquet(f"{out}/copies")
    copies = spark.read.parquet(f"{out}/copies")
    originals = land.export_files.select("file_id").join(copies, "file_id", "left").select(
        "file_id", F.coalesce("original_id", "file_id").alias("original_id"))
    restate.corrections_in_force(corrections, correction_rows, originals).write.mode("overwrite").parquet(f"{out}/replaced")
    replaced = spark.read.parquet(f"{out}/replaced")

    gone = saved(copies.select("file_id").union(replaced.select("file_id")).distinct(), "files-not-in-force")
    kept = [join_small(rows, gone, "file_id", "left_anti") for rows in (land.conformed_a, land.conformed_b, land.conformed_c)]
    rows = consolidate.union_sources(*kept, restate.conformed_corrections(correction_rows, replaced, land.export_files))
    consolidate.write_master(consolidate.distinct_records(rows), f"{out}/master")
    log.info("restated master, copies and replaced files written to %s", out)
    return spark.read.parquet(f"{out}/master")


def restatement_impact(spark: SparkSession, tables: str) -> DataFrame:
    """What copies and corrections change in the published figures, per source label and machine."""
    return restate.figures_changed(Landing(spark, tables).master, restated_master(spark, tables))


def file_content_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How row counts and values changed between loadable files and the corrections in force for them."""
    land = Landing(spark, tables)
    correction_rows = land.table("correction_rows")
    own = land.loadable().select("file_id", F.col("file_id").alias("original_id"))
    in_force = saved(restate.corrections_in_force(land.table("corrections"), correction_rows, own), "corrections-in-force")
    before = restate.first_versions((land.conformed_a, land.conformed_b, land.conformed_c), in_force)
    after = restate.conformed_corrections(correction_rows, in_force, land.export_files)
    return restate.content_drift(before, after, land.export_files)


def master_history(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every row that the restated master ever held, with each period from ``Desde`` until before ``Hasta``.

    ``Hasta`` is null for rows that it holds now. The table is written to ``output``.
    """
    land = Landing(spark, tables)
    correction_rows = land.table("correction_rows")
    loadable = land.export_files.join(land.loadable().select("file_id"), "file_id", "left_semi")
    copies = saved(redelivered_files(loadable, land.layout_a_rows, land.layout_b_rows, land.layout_c_lines, same_label=False)
                   .select("file_id", "original_id"), "copies")
    originals = land.export_files.select("file_id").join(copies, "file_id", "left").select(
        "file_id", F.coalesce("original_id", "file_id").alias("original_id"))
    periods = saved(restate.version_periods(loadable.join(copies, "file_id", "left_anti"), land.table("corrections"), correction_rows, originals),
                    "version-periods")

    span = ["Desde", "Hasta"]
    files = periods.filter("correction_id IS NULL").select("file_id", *span)
    parts = [join_small(rows, files, "file_id").select(*MASTER_COLUMNS, *span) for rows in (land.conformed_a, land.conformed_b, land.conformed_c)]
    # Each correction is conformed as a file of its own, under its own id.
    corrected = periods.filter("correction_id IS NOT NULL").join(land.export_files.select("file_id", "layout", "source_label"), "file_id").select(
        F.col("correction_id").alias("file_id"), "correction_id", "layout", "source_label", *span)
    rows = restate.conformed_corrections(correction_rows, corrected.select("file_id", "correction_id"), corrected)
    parts.append(join_small(rows, corrected.select("file_id", *span), "file_id").select(*MASTER_COLUMNS, *span))
    output = output or run_folder(spark, "master-history")
    restate.merged_periods(reduce(DataFrame.unionByName, parts), list(MASTER_COLUMNS)).write.mode("overwrite").parquet(output)
    log.info("history of the master written to %s", output)
    return spark.read.parquet(output)


def master_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The master as it stood at ``moment``, from its ``history``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("Desde") <= at) & (F.col("Hasta").isNull() | (F.col("Hasta") > at))).select(*MASTER_COLUMNS)
