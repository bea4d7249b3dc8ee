"""Union, de-duplicate, order and write the master production table.

The master is the set of distinct six-column records (``Fecha``,
``Producto``, ``Cantidad``, ``Maquina``, ``Operador``, ``Origen``) over every
conformed row. De-duplication is one hash aggregate with map-side partial
aggregation, so many copies of one record collapse before the shuffle. The
written table is globally ordered by ``Fecha`` with the other columns as
tie-breakers: since rows are distinct, the range partitioner can split even a
date that holds a third of all rows across many tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnolog.sources.layouts import MASTER_COLUMNS

log = logging.getLogger(__name__)


def union_sources(*conformed: DataFrame) -> DataFrame:
    """``UNION ALL`` of conformed tables by column name, keeping the six master columns."""
    parts = [df.select(*MASTER_COLUMNS) for df in conformed]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row per distinct combination of the six master columns; nulls compare equal."""
    return rows.select(*MASTER_COLUMNS).dropDuplicates()


def distinct_stored_records(rows: DataFrame) -> DataFrame:
    """``distinct_records`` of rows that are read from large written tables.

    One split of such a table may hold more than ten million rows, and the search for copies
    would keep them all in the memory of one task. So rows are dealt out by their values first.
    """
    return distinct_records(rows.select(*MASTER_COLUMNS).repartition(*MASTER_COLUMNS))


def master_order() -> list:
    """Sort order of the written master: ``Fecha`` as text, nulls last, then the rest."""
    return [F.col(c).asc_nulls_last() for c in MASTER_COLUMNS]


def count_duplicates(union: DataFrame) -> DataFrame:
    """One row, ``duplicados``: surplus copies of identical rows (n copies count n - 1).

    A grouped count over all six columns, so rows with nulls in the same
    places are copies of each other (a multi-column ``count_distinct`` would
    skip them).
    """
    groups = union.groupBy(*MASTER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicados"))


def duplicate_records(union: DataFrame) -> DataFrame:
    """Each record present two or more times in the union, with ``copias``."""
    return (union.groupBy(*MASTER_COLUMNS).agg(F.count(F.lit(1)).alias("copias"))
            .filter(F.col("copias") >= 2))


def write_master(master: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with the master, part files in ``Fecha`` order."""
    master.orderBy(*master_order()).write.mode("overwrite").format(fmt).save(path)
    log.info("master written to %s", path)
