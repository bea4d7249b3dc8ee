"""Judge urls by rules, and hosts that no rule covers by who links to whom.

A rule names a host with its subdomains and the start of a path; the longest one that
fits decides. For the other urls, trust spreads from hosts with an allow rule along
links, and distrust spreads from wholly blocked hosts against them: who links to a
blocked host is suspect, whether or not that host has pages here. Both are personalised PageRanks over the graph of hosts,
computed together, and a host is blocked where its distrust is the greater by a
factor.

Defined results for odd input: a null url, or one without ``://``, has an empty host
and path; hosts that no link connects to a seed are allowed; links to a page's own
host say nothing; repeated rows are judged alike; an empty table gives an empty table.
Input columns named like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnolog.session import saved

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LINK = r'(?i)href\s*=\s*["\']?[a-z][a-z0-9+.-]*://([^/?#"\'\s>]+)'
ROUNDS_AT_ONCE = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, and then up to ``?`` or ``#``."""
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = (F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(rules: Mapping[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and the share of the source's links that lead there."""
    links = (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
             .withColumn("target", F.translate("target", UPPER, LOWER)).filter("source != target AND source != ''"))
    return links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``host``, ``trust`` and ``distrust``: PageRanks that restart at the seeds of either kind.

    ``seeds`` has ``host`` and ``kind``, which is ``trust`` or ``distrust``. Ranks spread until
    they reach no new host and change by less than ``tolerance`` in all.
    """
    both = (links.select(F.lit("trust").alias("kind"), "source", "target", "n")
            .union(links.select(F.lit("distrust"), "target", "source", "n")))
    out = both.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    edges = saved(both.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("all")).alias("share")),
                  "host-links")
    sizes = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("seeds"))
    start = saved(seeds.join(sizes, "kind").select("kind", "host", (1 / F.col("seeds")).alias("rank")), "host-seeds")
    ranks = start
    if not edges.isEmpty():
        settled = False
        while not settled:
            before = ranks
            for _ in range(ROUNDS_AT_ONCE):
                moved = (ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
                         .select("kind", F.col("target").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank")))
                again = start.select("kind", "host", ((1 - damping) * F.col("rank")).alias("rank"))
                ranks = moved.union(again).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
            ranks = saved(ranks, "host-ranks")
            change = ranks.join(before.withColumnRenamed("rank", "old"), ["kind", "host"], "left").agg(
                F.count_if(F.col("old").isNull()).alias("new"), F.sum(F.abs(F.col("rank") - F.col("old"))).alias("moved")).first()
            settled = not change["new"] and (change["moved"] or 0) < tolerance
    parts = [F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]
    return ranks.groupBy("host").agg(*parts)


def judged(pages: DataFrame, rules: Mapping[str, str] = RULES, factor: float = 1.0) -> DataFrame:
    """``pages`` without ``html``, with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``."""
    outputs = ("host", "path", "rule", "verdict", "trust", "distrust")
    host, path = host_and_path()
    named = pages.drop(*outputs).withColumns({"host": host, "path": path})
    named = named.withColumn("rule", fitting_rule(rules, F.col("host"), F.col("path")))
    allows = F.max(F.col("rule").isin([r for r, v in rules.items() if v == "allow"]))
    blocks = F.max(F.col("rule").isin([r for r, v in rules.items() if v == "block" and r.endswith("/") and r.count("/") == 1]))
    links = saved(host_links(named), "links-between-hosts")
    # Of hosts that are only linked to, the rules for whole hosts say what they are.
    linked = links.select(F.col("target").alias("host")).distinct().withColumn("rule", fitting_rule(rules, F.col("host"), F.lit("/")))
    seeds = (named.select("host", "rule").union(linked).filter("host != ''").groupBy("host")
             .agg(allows.alias("allowed"), blocks.alias("blocked"))
             .select("host", F.when(F.col("allowed"), "trust").when(F.col("blocked"), "distrust").alias("kind"))
             .filter("kind IS NOT NULL"))
    ranks = saved(spread(links, seeds), "host-trust")
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None)) if rules else F.lit(None)
    by_links = F.when(F.col("distrust") > factor * F.col("trust"), "block").otherwise("allow")
    return (named.drop("html").join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
            .withColumn("verdict", F.coalesce(by_rule, by_links)))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page of the corpus in ``folder``, and by which rule."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return judged(pages).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
