"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixture over its
share of the corpus. A document's number of copies is drawn from the Poisson
distribution with that mean by inverting it at a number that a seeded hash of
the document fixes, so a rerun or a lost executor gives the same mixture, and no
task needs to know what others drew. The copies are then dealt out by another
hash, which shuffles the mixture globally without a total sort.

Defined results for odd input: a null source is a source of its own; null and
empty texts count as one character, so every source has a size; repeated rows
get equally many copies; an empty table gives an empty table. An input column
named ``copy`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnolog.llm.tables import documents, other_columns
from turnolog.session import saved


def poisson_cdf(rate: float) -> np.ndarray:
    """P(count <= k) for k = 0, 1, ... until the rest is beyond what a 53-bit number can hit."""
    k = np.arange(1, int(rate + 12 * rate**0.5 + 30))
    log_mass = np.concatenate([[0.0], np.cumsum(np.log(max(rate, 1e-300)) - np.log(k))]) - rate
    return np.minimum(np.cumsum(np.exp(log_mass)), 1.0)


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, smoothing: float = 0.7,
                 epochs: float = 1.0) -> DataFrame:
    """``source``, its mean number of copies ``rate``, and the distribution ``cdf`` of that number.

    ``weights`` are the target shares by source, in characters; a source that it
    lacks gets none. Without it, a source of size n gets a share in proportion to
    ``n ** smoothing``, which favours small sources. The mixture is ``epochs``
    times the size of the corpus.
    """
    size = F.sum(F.greatest(F.length("text"), F.lit(1)).cast("double"))
    sizes = saved(docs.groupBy("source").agg(size.alias("size")), "source-sizes")
    if weights is None:
        target = F.pow("size", F.lit(smoothing))
    else:
        target = F.lit(0.0)
        for source, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(target)
    weighted = sizes.withColumn("target", target)
    whole = weighted.agg(F.sum("size").alias("all_size"), F.sum("target").alias("all_target"))
    # ``whole`` is a single row.
    rates = weighted.join(F.broadcast(whole)).select(
        "source", F.coalesce(F.expr(f"{float(epochs)}D * target / nullif(all_target, 0) * all_size / size"),
                             F.lit(0.0)).alias("rate"))

    def add_distribution(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(cdf=[poisson_cdf(r) for r in frame["rate"]])

    return saved(rates.mapInPandas(add_distribution, "source string, rate double, cdf array<double>"), "source-rates")


def uniform(*columns: Column | str) -> Column:
    """A number from 0 to below 1 fixed by the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def mixed_to_weights(docs: DataFrame, rates: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with every row as often as drawn, numbered by ``copy`` from 1, in random order."""
    known = rates.select(F.col("source").alias("_source"), F.col("cdf").alias("_cdf"))
    columns = [F.col(f"`{c}`") for c in other_columns(docs, "copy")]
    drawn = (docs.select(F.struct(*columns).alias("_row"), "doc_id", "source", uniform(F.lit(seed), "doc_id", "text").alias("_draw"))
             .join(known, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_copies", F.expr("size(filter(_cdf, c -> c <= _draw))")).filter("_copies > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies"))))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", F.col("_draw"), "copy")
    return (drawn.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
            .select("_row.*", "copy"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in ``folder`` mixed with smoothed source weights: every copy as a row of its own."""
    docs = documents(spark, folder)
    return mixed_to_weights(docs, source_rates(docs))
