"""Connected components, and crews of operators who shared a machine on a day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnolog.functions.text import is_iso_date
from turnolog.operators.kpis import per_name
from turnolog.session import saved

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the undirected ``edges``.

    ``edges`` has the columns ``a`` and ``b``, of one orderable type; rows with a
    null are ignored. Large-star and small-star steps alternate: each replaces a
    node's edges by edges to the smallest node it knows, first for its larger
    neighbours and then for its smaller ones. The number of edges never grows and
    the number of rounds grows with the logarithm of the longest chain. Each round
    is written to the shared checkpoint folder.
    """
    def settled(links: DataFrame) -> bool:
        """Whether every node has one edge to a smaller node that has none itself."""
        ends = links.select(F.col("a").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1)))
        return (ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                .filter("up > 1 OR (up = 1 AND down = 1)").isEmpty())

    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a != b").distinct()

    links = saved(linked(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a IS NOT NULL AND b IS NOT NULL")), "components")
    rounds = 0
    while not settled(links):
        rounds += 1
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = linked(both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # ``large`` links every node to a smaller one, as the small-star step needs.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(linked(small.union(low.select("a", F.col("m").alias("b")))), "components")
    log.info("components settled after %d rounds", rounds)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def memberships(master: DataFrame) -> DataFrame:
    """Distinct ``(Operador, slot)`` pairs; a slot is one machine on one day written yyyy-MM-dd."""
    # The date test is an aggregate output so it is not pushed into the scan.
    pairs = per_name(master, ["Operador", "Maquina", "Fecha"], F.max(is_iso_date("Fecha")).alias("_iso")).filter(F.col("_iso"))
    return pairs.select("Operador", F.struct("Maquina", "Fecha").alias("slot"))


def crews(master: DataFrame) -> DataFrame:
    """``Operador``, ``crew`` (smallest name in its component) and ``tamano``.

    Operators who worked the same slot are linked to the slot's first name only,
    which connects them all without listing their pairs.
    """
    members = saved(memberships(master), "crew-slots")
    first = members.groupBy("slot").agg(F.min("Operador").alias("a"))
    found = connected_components(members.join(first, "slot").select("a", F.col("Operador").alias("b")))
    labels = saved(members.select("Operador").distinct().join(found, F.col("Operador") == F.col("node"), "left")
                   .select("Operador", F.coalesce("component", "Operador").alias("crew")), "crews")
    sizes = labels.groupBy("crew").agg(F.count(F.lit(1)).alias("tamano"))
    return labels.join(sizes, "crew").select("Operador", "crew", "tamano")
