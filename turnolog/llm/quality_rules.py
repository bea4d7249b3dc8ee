"""Quality rules whose cutoffs adapt to each language and source.

Every document gets a few measures of its text. Mergeable KLL quantile
sketches describe how each measure is spread within a language and source, and
a document is rejected where a measure lies far outside the usual spread of its
own group. A group's quantiles are averaged with those of its language, and these with
those of the whole corpus: n documents count against ``PRIOR_ROWS`` of the wider group.

Only SQL functions run on the rows; nothing is shuffled but the sketches.

Defined results for odd input: a null text counts as empty; null languages and
sources form groups of their own; repeated rows are judged one by one; an empty
table gives an empty table. A column of the input that bears the name of a
measure is replaced by the measure in ``measured`` and kept by
``keep_good_documents``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnolog.llm.tables import documents, other_columns
from turnolog.session import saved

PRIOR_ROWS = 20
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Reject where ``ratio`` exceeds q75 + spread * (q75 - q25) + slack of its group.

    ``slack`` keeps documents near the usual value when a group hardly varies.
    """

    name: str
    ratio: str
    slack: float
    spread: float = 3.0


RULES = (
    Rule("symbol_ratio", "n_symbols / greatest(word_chars, 1)", 0.05),
    Rule("repeat_ratio", "n_repeat_words / greatest(n_words, 1)", 0.15),
    Rule("dup_line_ratio", "n_dup_lines / greatest(n_lines, 1)", 0.30),
    Rule("capitals_ratio", "n_capital_words / greatest(n_words, 1)", 0.30),
    Rule("word_length", "word_chars / greatest(n_words, 1)", 4.0),
)

# Each step binds its input as a lambda variable, so it is computed once per row.
# Hashes of 2, 4 and then 8 consecutive words are built from one another.
_PAIRED = "transform(slice({a}, 1, greatest(size({a}) - {k}, 0)), (h, i) -> xxhash64(h, {a}[i + {k}]))"
_WINDOWS = (
    "transform(array(transform(_words, w -> xxhash64(w))), a -> " + _PAIRED.format(a="a", k=1) + ")",
    "transform({0}, b -> " + _PAIRED.format(a="b", k=2) + ")",
    "transform({0}, c -> " + _PAIRED.format(a="c", k=4) + ")[0]",
)
# Words covered by the windows that occur twice or more: sort the windows by hash,
# keep the positions whose neighbour has the same hash, and add up the covered gaps.
_COVERED = """
aggregate(
  array_sort(transform(array(array_sort(transform(_windows, (h, i) -> struct(h AS h, i AS i)))), s ->
    transform(filter(transform(s, (x, k) -> struct(x.i AS i,
        coalesce(try_element_at(s, k + 2).h = x.h, false) OR (k > 0 AND s[greatest(k - 1, 0)].h = x.h) AS twice)),
      x -> x.twice), x -> x.i))[0]),
  struct(0L AS n, -8 AS last),
  (acc, i) -> struct(acc.n + least(8, i - acc.last) AS n, i AS last),
  acc -> acc.n)
"""


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use, all of type long.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one),
    ``n_repeat_words`` (in windows of eight words that the text holds twice or
    more) and ``n_capital_words`` (two or more capitals in a row).
    """
    white = F.lit(" \t\n\x0b\f\r")
    body = F.coalesce(F.col(text), F.lit(""))
    windows = _WINDOWS[0]
    for step in _WINDOWS[1:]:
        windows = step.format(windows)
    outputs = {
        "n_words": "size(_words)",
        "word_chars": "length(array_join(_words, ''))",
        "n_symbols": f"length(_text) - length(regexp_replace(_text, '{SYMBOLS}', ''))",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": f"CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN 0 ELSE {_COVERED} END",
        "n_capital_words": "regexp_count(_text, '[A-Z]{2,}')",
    }
    kept = other_columns(docs, *outputs)
    trimmed = F.trim(body, white)
    parts = (docs.select(*[F.col(f"`{c}`") for c in kept], body.alias("_text"),
                         F.when(trimmed == "", F.array().cast("array<string>"))
                         .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"),
                         F.filter(F.split(body, "\n"), lambda line: F.trim(line, white) != "").alias("_lines"))
             .withColumn("_windows", F.expr(windows)))
    return parts.select(*[F.col(f"`{c}`") for c in kept],
                        *[F.expr(e).cast("long").alias(c) for c, e in outputs.items()])


def adaptive_cutoffs(measures: DataFrame, rules: tuple[Rule, ...] = RULES, prior_rows: int = PRIOR_ROWS) -> DataFrame:
    """One row per ``lang`` and ``source`` with the highest accepted value of each rule.

    The smaller a group is, the more its quantiles lean on those of its language, and
    likewise a language's on those of the whole corpus.
    """
    def sketches(df: DataFrame, keys: list[str], level: str, merge: bool) -> DataFrame:
        agg = F.kll_merge_agg_double if merge else F.kll_sketch_agg_double
        inputs = {r.name: F.col(f"{r.name}_group") if merge else F.expr(r.ratio).cast("double") for r in rules}
        count = F.sum("n_group") if merge else F.count(F.lit(1))
        return df.groupBy(*keys).agg(count.alias(f"n_{level}"),
                                     *[agg(c).alias(f"{n}_{level}") for n, c in inputs.items()])

    groups = saved(sketches(measures, ["lang", "source"], "group", merge=False), "quality-sketches")
    langs = sketches(groups, ["lang"], "lang", merge=True).withColumnRenamed("lang", "_lang")
    whole = sketches(groups, [], "all", merge=True)

    def cutoff(rule: Rule) -> Column:
        def quantile(q: float) -> Column:
            value = F.kll_sketch_get_quantile_double(f"{rule.name}_all", F.lit(q))
            for level in ("lang", "group"):
                own = F.kll_sketch_get_quantile_double(f"{rule.name}_{level}", F.lit(q))
                value = value + (own - value) * F.col(f"n_{level}") / (F.col(f"n_{level}") + F.lit(prior_rows))
            return value

        low, high = quantile(0.25), quantile(0.75)
        return (high + rule.spread * (high - low) + rule.slack).alias(f"max_{rule.name}")

    # ``whole`` is a single row, so the join with it only appends columns.
    joined = groups.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(whole))
    return saved(joined.select("lang", "source", *[cutoff(r) for r in rules]), "quality-cutoffs")


def judged(measures: DataFrame, cutoffs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` with ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30 % repeated words,
    whatever is usual in their group.
    """
    limits = cutoffs.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                            *[F.col(f"max_{r.name}").alias(f"_max_{r.name}") for r in rules])
    failed = F.array_compact(F.array(*[
        F.when(F.expr(r.ratio) > F.col(f"_max_{r.name}"), F.lit(r.name)) for r in rules]))
    own = other_columns(measures, "base_failed", "failed_rules", "kept")
    return (measures.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*[F.col(f"`{c}`") for c in own],
                    F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias("base_failed"),
                    failed.alias("failed_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.col("text"), F.col("lang"), F.col("source"))
    cutoffs = adaptive_cutoffs(measured(rows.drop("_row")).drop("text"))
    return judged(measured(rows), cutoffs).filter("kept").select("_row.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of the corpus in ``folder``."""
    measures = saved(measured(documents(spark, folder).select("doc_id", "lang", "source", "text")).drop("text"),
                     "quality-measures")
    return judged(measures, adaptive_cutoffs(measures)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")
