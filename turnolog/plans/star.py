"""Publish two loads of the master, one after the other, as a star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from turnolog.operators import star
from turnolog.plans import jobs
from turnolog.plans.landing import Landing
from turnolog.session import run_folder

log = logging.getLogger(__name__)


def publish(spark: SparkSession, master: DataFrame, output: str, earlier: str | None = None) -> dict[str, DataFrame]:
    """Write ``facts`` and one table per dimension under ``output``, with the keys of the ``earlier`` load.

    Raises ``ValueError`` if the facts joined to their dimensions don't give the master back.
    """
    dimensions = {}
    for column in star.DIMENSIONS:
        old = spark.read.parquet(f"{earlier}/{column}") if earlier else None
        star.grown(old, master, column).write.parquet(f"{output}/{column}")
        dimensions[column] = spark.read.parquet(f"{output}/{column}")
    star.fact_table(master, dimensions).write.parquet(f"{output}/facts")
    if not star.gives_back(spark.read.parquet(f"{output}/facts"), dimensions, master):
        raise ValueError(f"the star schema in {output} does not give the master back")
    return dimensions


def bi_star_schema(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The members of all dimensions after the prior master and then the merged one were published."""
    out = (output or run_folder(spark, "star")).rstrip("/")
    first = publish(spark, Landing(spark, tables).master_prior, f"{out}/load-1")
    second = publish(spark, jobs.master_upsert_by_source(spark, tables), f"{out}/load-2", f"{out}/load-1")
    log.info("star schema written to %s/load-2", out)
    return star.member_report(spark.read.parquet(f"{out}/load-2/facts"), second, first)
