"""Continuous ingest of export files as they land.

The stream is the landing listing itself: each time export files arrive, a
notice (rows of the ``export_files`` schema, one for each file) is dropped in a notices folder.
A Structured Streaming query reads new notices in arrival order and, for
each micro-batch, conforms the rows of the announced files from the row
tables and merges them into the master:

* the master is a Parquet data set partitioned by ``Origen`` and ``batch``;
  a batch writes only the records that no earlier batch holds (one aggregate over
  both, restricted by partition pruning to the labels in the batch),
  so the union of all batches is the de-duplicated master;
* every batch writes its own ``batch=<id>`` partitions with dynamic
  partition overwrite and compares only against batches before it, so a
  batch replayed after a failure rewrites exactly the same rows;
* files that cannot be loaded go to an error log, also one partition per
  batch, and per-machine deltas of the new records go to a totals log, from
  which current totals are a small aggregate.

The streaming checkpoint records which notices were consumed, so a restart
resumes with the next notice and neither loses nor repeats a file.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnolog.functions.totals import total
from turnolog.operators.conform import conform_layout
from turnolog.operators.consolidate import union_sources
from turnolog.operators.joins import fits_broadcast
from turnolog.sources.files import classify_files
from turnolog.sources.layouts import LAYOUT_A, LAYOUT_B, LAYOUT_C, MASTER_COLUMNS
from turnolog.sources.tables import read_table

log = logging.getLogger(__name__)

NOTICE_SCHEMA = ("file_id BIGINT, file_name STRING, layout STRING, source_label STRING, "
                 "arrived_at TIMESTAMP_NTZ, byte_size BIGINT, header STRING")

_ROW_TABLES = ((LAYOUT_A, "layout_a_rows"), (LAYOUT_B, "layout_b_rows"), (LAYOUT_C, "layout_c_lines"))


@dataclass(frozen=True)
class IngestPaths:
    """Where a continuous ingest keeps its state and outputs."""

    root: str

    @property
    def master(self) -> str:
        return f"{self.root}/master"

    @property
    def errors(self) -> str:
        return f"{self.root}/errors"

    @property
    def totals(self) -> str:
        return f"{self.root}/machine_deltas"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


MASTER_SCHEMA = ("Fecha STRING, Producto STRING, Cantidad BIGINT, Maquina STRING, Operador STRING, "
                 "Origen STRING, batch BIGINT")
DELTA_SCHEMA = "Maquina STRING, Total_Piezas BIGINT, Registros BIGINT, batch BIGINT"


def merge_batch(spark: SparkSession, notices: DataFrame, batch_id: int, tables: str,
                paths: IngestPaths) -> None:
    """Conform the files announced in one micro-batch and merge them into the master."""
    audit = classify_files(notices).withColumn("batch", F.lit(batch_id).cast("bigint"))
    failed = audit.filter(~F.col("loadable")).select("file_id", "file_name", "layout", "source_label",
                                                     "estado", "faltantes", "batch")
    (failed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(paths.errors))
    files = audit.filter(F.col("loadable")).select("file_id", "layout", "source_label", "header",
                                                   "arrived_at").cache()
    # The bounds let the scans skip row groups of other files; the join picks the rows.
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    small = fits_broadcast(files)
    parts = []
    for spec, table in _ROW_TABLES:
        rows = read_table(spark, tables, table).filter(F.col("file_id").between(first, last))
        parts.append(conform_layout(notices, rows, spec, files.filter(F.col("layout") == spec.layout),
                                    broadcast=small))
    rows = union_sources(*parts).withColumn("_held", F.lit(False))
    held = _read_or_none(spark, paths.master, MASTER_SCHEMA)
    if held is not None:
        labels = [r["source_label"] for r in files.select("source_label").distinct().collect()]
        earlier = held.filter((F.col("batch") < batch_id) & F.col("Origen").isin(labels))
        rows = rows.unionByName(earlier.select(*MASTER_COLUMNS, F.lit(True).alias("_held")))
    # One aggregate drops copies and held records alike. A join would broadcast the held
    # ones while their files are small, though they are many times larger in memory.
    fresh = rows.groupBy(*MASTER_COLUMNS).agg(F.max("_held").alias("_held")).filter(~F.col("_held")).drop("_held")
    # Each label's records go to few files. Else every task writes one for each label, and the
    # Spark driver lists the files of all batches again in every later batch.
    added = fresh.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", "Origen")
    (added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("Origen", "batch").parquet(paths.master))
    # The deltas read back only this batch's partitions instead of recomputing it.
    written = spark.read.schema(MASTER_SCHEMA).parquet(paths.master).filter(F.col("batch") == batch_id)
    deltas = (written.filter(F.col("Maquina").isNotNull()).groupBy("Maquina", "batch")
              .agg(total("Cantidad").alias("Total_Piezas"),
                   F.count(F.lit(1)).alias("Registros")))
    (deltas.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(paths.totals))
    files.unpersist()


def start_ingest(spark: SparkSession, notices_dir: str, tables: str, paths: IngestPaths,
                 files_per_batch: int = 16, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over ``notices_dir``; returns the running query.

    With ``available_now`` the query processes every notice present and stops,
    which suits scheduled runs; otherwise it keeps running as notices land.
    """
    stream = (spark.readStream.schema(NOTICE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(notices_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: merge_batch(spark, df, bid, tables, paths))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_master(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The de-duplicated master built so far."""
    held = _read_or_none(spark, paths.master, MASTER_SCHEMA)
    if held is None:
        return spark.createDataFrame([], MASTER_SCHEMA).select(*MASTER_COLUMNS)
    return held.select(*MASTER_COLUMNS)


def current_machine_totals(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per-machine pieces and records over the master built so far."""
    deltas = _read_or_none(spark, paths.totals, DELTA_SCHEMA)
    if deltas is None:
        return spark.createDataFrame([], "Maquina STRING, Total_Piezas BIGINT, Registros BIGINT")
    return (deltas.groupBy("Maquina")
            .agg(total("Total_Piezas").alias("Total_Piezas"),
                 F.sum("Registros").cast("bigint").alias("Registros")))
