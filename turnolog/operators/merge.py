"""Merging fresh loads into a stored master.

All merges compare whole records on the six master columns with nulls equal
(SQL ``EXCEPT``/``INTERSECT`` semantics, planned as null-safe anti/semi hash
joins), so no row key is needed. Label-scoped merges restrict by ``Origen``
through a semi-join with the distinct labels, which Spark can also use to
prune a master stored partitioned by label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnolog.operators.consolidate import distinct_records
from turnolog.sources.layouts import MASTER_COLUMNS


def labels_of(df: DataFrame) -> DataFrame:
    return df.select("Origen").distinct()


def upsert_by_source(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Old rows of labels absent from ``new``, plus all of ``new``; distinct records."""
    kept = prior.join(labels_of(new), "Origen", "left_anti")
    return distinct_records(kept.select(*MASTER_COLUMNS).unionByName(new.select(*MASTER_COLUMNS)))


def new_records(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct records of ``new`` not held by ``prior`` (nulls compare equal)."""
    return new.select(*MASTER_COLUMNS).subtract(prior.select(*MASTER_COLUMNS))


def diff_on_shared_labels(new: DataFrame, prior: DataFrame) -> DataFrame:
    """Distinct records on exactly one side, over labels both sides hold.

    ``lado`` is ``'nuevo'`` for records only in ``new`` and ``'anterior'`` for
    records only in ``prior``.
    """
    shared = labels_of(new).intersect(labels_of(prior))
    n = new.select(*MASTER_COLUMNS).join(shared, "Origen", "left_semi").select(*MASTER_COLUMNS)
    p = prior.select(*MASTER_COLUMNS).join(shared, "Origen", "left_semi").select(*MASTER_COLUMNS)
    only_new = n.subtract(p).withColumn("lado", F.lit("nuevo"))
    only_prior = p.subtract(n).withColumn("lado", F.lit("anterior"))
    return only_new.unionByName(only_prior)
