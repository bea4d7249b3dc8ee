"""Publish the master as a star schema whose keys stay the same from load to load.

Each column but the quantity is a dimension, and each of its distinct values, spelled exactly, a
member; null is one where it occurs. A member gets the next free key in the first load
that holds it and keeps it for good, so reports saved by key stay valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnolog.functions.totals import total
from turnolog.operators.joins import fits_broadcast
from turnolog.operators.ordering import with_positions
from turnolog.sources.layouts import MASTER_COLUMNS

DIMENSIONS = tuple(c for c in MASTER_COLUMNS if c != "Cantidad")


def grown(dimension: DataFrame | None, master: DataFrame, column: str) -> DataFrame:
    """``dimension`` (``Valor``, ``Clave``) with the values of ``column`` that it lacks added after its last key."""
    values = master.select(F.col(column).alias("Valor")).distinct()
    if dimension is None:
        return with_positions(values, [F.asc_nulls_first("Valor")], "Clave").select("Valor", "Clave")
    known = dimension.withColumnRenamed("Valor", "_valor").select("_valor")
    new = with_positions(values.join(known, F.col("Valor").eqNullSafe(F.col("_valor")), "left_anti"), [F.asc_nulls_first("Valor")], "Clave")
    last = dimension.agg(F.coalesce(F.max("Clave"), F.lit(0)).alias("_last"))  # One row.
    return dimension.unionByName(new.crossJoin(F.broadcast(last)).select("Valor", (F.col("Clave") + F.col("_last")).alias("Clave")))


def fact_table(master: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """A row for each master row: the key of each dimension, and ``Cantidad``."""
    out = master.select(*MASTER_COLUMNS)
    for column, dimension in dimensions.items():
        side = dimension.select(F.col("Valor").alias("_valor"), F.col("Clave").alias(f"Clave_{column}"))
        side = F.broadcast(side) if fits_broadcast(side) else side
        out = out.join(side, F.col(column).eqNullSafe(F.col("_valor")), "left").drop("_valor")
    return out.select(*[f"Clave_{c}" for c in dimensions], "Cantidad")


def with_values(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The master rows that ``facts`` stand for."""
    out = facts
    for column, dimension in dimensions.items():
        side = dimension.select(F.col("Clave").alias(f"Clave_{column}"), F.col("Valor").alias(column))
        out = out.join(F.broadcast(side) if fits_broadcast(side) else side, f"Clave_{column}")
    return out.select(*MASTER_COLUMNS)


def gives_back(facts: DataFrame, dimensions: dict[str, DataFrame], master: DataFrame) -> bool:
    """Whether ``facts`` joined to ``dimensions`` are the rows of ``master``, each as often as there.

    If every value has one key and every key one value, the rows agree exactly when their keys
    do, and keys are much shorter to compare than values.
    """
    if not all(d.groupBy(c).count().filter("count > 1").isEmpty() for d in dimensions.values() for c in ("Valor", "Clave")):
        return False
    keys = [f"Clave_{c}" for c in dimensions]
    wanted = fact_table(master, dimensions).withColumn("_n", F.lit(1))
    both = wanted.unionByName(facts.select(*keys, "Cantidad", F.lit(-1).alias("_n")))
    lacking = " OR ".join(f"{k} IS NULL" for k in keys)
    return both.groupBy(*keys, "Cantidad").agg(F.sum("_n").alias("_n")).filter(f"_n != 0 OR {lacking}").isEmpty()


def member_report(facts: DataFrame, dimensions: dict[str, DataFrame], before: dict[str, DataFrame]) -> DataFrame:
    """Every member with its key, whether it is new since ``before``, and its rows and pieces in ``facts``."""
    parts = []
    for column, dimension in dimensions.items():
        used = facts.groupBy(F.col(f"Clave_{column}").alias("Clave")).agg(F.count(F.lit(1)).alias("Registros"), total("Cantidad").alias("Piezas"))
        old = before[column].select("Clave", F.lit(False).alias("_new"))
        parts.append(dimension.join(used, "Clave", "left").join(old, "Clave", "left").select(
            F.lit(column).alias("Dimension"), "Valor", "Clave", F.coalesce("_new", F.lit(True)).alias("Nuevo"),
            F.coalesce("Registros", F.lit(0)).alias("Registros"),
            F.when(F.col("Registros").isNull(), F.lit(0)).otherwise(F.col("Piezas")).cast("bigint").alias("Piezas")))
    return reduce(DataFrame.unionByName, parts)
