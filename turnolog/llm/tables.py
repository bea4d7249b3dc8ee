"""The tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def other_columns(docs: DataFrame, *outputs: str) -> list[str]:
    """The columns of ``docs`` that results named ``outputs`` don't replace; case makes no difference, as in Spark."""
    replaced = {name.lower() for name in outputs}
    return [c for c in docs.columns if c.lower() not in replaced]
