"""Read the landed tables of a consolidation run from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROW_TABLES = ("layout_a_rows", "layout_b_rows", "layout_c_lines", "master_prior")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps filters and column pruning at the scan, so callers select
    only the columns they use. Row tables are spread when their scan is thin.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_thin_scan(df) if name in ROW_TABLES else df


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Spread a scan whose splits keep less than half of the cluster's cores busy.

    A table stored as one large row group reads as a single task, which would
    leave every later narrow stage on one core. Such a scan is redistributed
    round-robin. A scan with more splits (the normal case for large tables) is
    returned untouched: shuffling all its raw rows costs more than some idle cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
