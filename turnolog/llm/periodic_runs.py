"""Find and collapse stretches of a text in which a sequence of words repeats over and over.

A run is a stretch of words with period q: words q apart are equal, no smaller period
fits, it has at least ``MIN_WORDS`` words and two periods, and no neighbouring word would
prolong it.

**Tiles.** For each octave of periods, from 2**k up to twice that, a text is covered with
overlapping tiles around every 2**k-th word, wide enough for two periods to either side. A
run of such a period holds one of these words and its repetition. A tile is solved by
itself: the values of the Z-function of the words after its middle, and of those before it
read backwards, say how far the text goes on repeating with each period. Running hashes
show beforehand for which periods half a run at least repeats, so few values are needed,
and none for the multiples of a smaller period that is known already.

**Stitching.** Tiles give back intervals, those of one task joined as far as they overlap.
They are shuffled by document and period and stitched together, so a run may be far
longer than any tile.

Defined results for odd input: null and empty texts have no words and no runs; rows without
``doc_id`` and rows that share one are told apart by their texts; repeated rows get equal
results; an empty table gives an empty table. Columns named like an output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from turnolog.llm.arrow_text import RUNS, word_blocks
from turnolog.llm.tables import other_columns

MIN_WORDS = 12
CELLS_AT_ONCE = 1 << 20
RUN = "start long, length long, period long"


def repeated_words(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, known: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """The middles of tiles and the periods of this octave with which a run may lie around them.

    ``low`` and ``high`` bound each word's text; ``known`` has the end and the period of a run that holds the word.
    """
    step = 1 << octave
    middle = np.arange(0, len(hashes), step)
    middle, period = (x.ravel() for x in np.broadcast_arrays(middle[:, None], np.arange(step, 2 * step)))
    inside = np.flatnonzero(middle + period < high[middle])
    inside = inside[hashes[middle[inside]] == hashes[middle[inside] + period[inside]]]
    middle, period = middle[inside], period[inside]
    # A stretch of which one whole period repeats a smaller one repeats that throughout.
    end, smaller = known[:, middle]
    new = (end < middle + period) | (period % smaller != 0)
    middle, period = middle[new], period[new]
    # Of the repeated words of a run, half lie after or half before the middle.
    matches = np.maximum(MIN_WORDS - period, period)
    live = np.zeros(len(middle), bool)
    for start, end in ((middle, middle + (matches + 1) // 2), (middle - matches // 2, middle)):
        fits = np.flatnonzero((start >= low[middle]) & (end + period <= high[middle]))
        one, two = (RUNS.of(hashes, start[fits] + shift, end[fits] + shift) for shift in (0, period[fits]))
        live[fits[one == two]] = True
    return middle[live], period[live]


def z_values(hashes: np.ndarray, middle: np.ndarray, period: np.ndarray, bound: np.ndarray, width: int, step: int) -> np.ndarray:
    """How many words from each middle on equal those a period later, within the tile.

    ``step`` is 1 to go forth, up to the ``bound`` of the text, or -1 to go back from the word before the middle.
    """
    out = np.zeros(len(middle), np.int64)
    each = max(1, CELLS_AT_ONCE // width)
    for part in (slice(k, k + each) for k in range(0, len(middle), each)):
        at = middle[part, None] + (np.arange(width) if step == 1 else -1 - np.arange(width))
        later = at + period[part, None]
        inside = later < bound[part, None] if step == 1 else at >= bound[part, None]
        equal = inside & (hashes[np.where(inside, at, 0)] == hashes[np.where(inside, later, 0)])
        out[part] = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
    return out


def joined(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Intervals of one period that overlap by a period, joined."""
    out: list[tuple[int, int, int]] = []
    for start, end, period in sorted(found, key=lambda x: (x[2], x[0])):
        if out and out[-1][2] == period and start + period <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1]), period
        else:
            out.append((start, end, period))
    return out


def intervals(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and period of what the tiles of a block of texts find; ``first`` has each text's first word."""
    size = np.diff(first)
    low, high = np.repeat(first[:-1], size), np.repeat(first[1:], size)
    known = np.array([[0], [1]]) * np.ones(len(hashes), np.int64)
    found = []
    for octave in range(max(int(size.max(initial=0)) // 2, 0).bit_length()):
        middle, period = repeated_words(hashes, low, high, known, octave)
        width = max(2 << octave, MIN_WORDS)
        back = z_values(hashes, middle, period, low[middle], width, -1)
        forth = z_values(hashes, middle, period, high[middle], width, 1)
        full = back + forth >= np.maximum(MIN_WORDS - period, period)
        own = joined(list(zip(*((x[full]).tolist() for x in (middle - back, middle + period + forth, period)))))
        for start, end, q in own:
            further = start + np.flatnonzero(known[0, start:end] < end)
            known[0, further], known[1, further] = end, q
        found += own
    return found


def primitive(runs: list[tuple[int, int, int]], n_words: int) -> list[tuple[int, int, int]]:
    """The ``runs`` (start, length, period) that no run of a smaller period contains, by start and period."""
    reach = np.zeros(n_words + 1, np.int64)
    kept = []
    for start, length, period in sorted(runs, key=lambda r: (r[2], r[0])):
        if reach[start] < start + length:
            kept.append((start, length, period))
            np.maximum(reach[start:start + length], start + length, out=reach[start:start + length])
    return sorted(kept, key=lambda r: (r[0], r[2]))


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``runs`` and, in ``collapsed_text``, the words that don't repeat an earlier part of a run."""
    names = other_columns(docs, "runs", "collapsed_text")
    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    key = ["_doc", "_hash"]
    # The row's struct holds the only copy of the text that is shuffled.
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"),
                        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_doc"), F.xxhash64("text").alias("_hash"))
    text_at = [c.lower() for c in names].index("text")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"]):
                found = np.array(intervals(words.hashes(), words.first), np.int64).reshape(-1, 3)
                text = np.searchsorted(words.first, found[:, 0], "right") - 1
                where = pa.array(text + words.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch["_doc"].take(where), batch["_hash"].take(where), pa.array(found[:, 2]),
                     pa.array(found[:, 0] - words.first[text]), pa.array(found[:, 1] - words.first[text])],
                    [*key, "period", "start", "end"])

    found = keyed.select(*key, F.col("_row.text").alias("text")).mapInArrow(
        solve, "_doc string, _hash long, period long, start long, end long")
    order = Window.partitionBy(*key, "period").orderBy("start", "end")
    furthest = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") + F.col("period") > furthest).cast("int"), F.lit(1))
    stitched = (found.withColumn("apart", apart).withColumn("number", F.sum("apart").over(order))
                .groupBy(*key, "period", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                .groupBy(*key).agg(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")).alias("_runs")))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept = [], []
            fields = batch["_row"].flatten()
            for text, runs in zip(fields[text_at].cast(pa.binary()).to_pylist(), batch["_runs"].to_pylist()):
                words = (text or b"").split()
                runs = primitive([(r["start"], r["length"], r["period"]) for r in runs or ()], len(words))
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                kept.append(b" ".join(words if keep.all() else [w for w, k in zip(words, keep) if k]))
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [*fields, pa.array(found, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                [*names, "runs", "collapsed_text"])

    schema = StructType([*rows.schema, *docs.sparkSession.createDataFrame([], f"runs array<struct<{RUN.replace(' long', ': long')}>>").schema,
                         StructField("collapsed_text", StringType())])
    return keyed.join(stitched, key, "left").select("_row", "_runs").mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest run, and the SHA-256 of all runs and of the collapsed text."""
    rows = with_runs(docs.select("doc_id", "text"))
    # The longest, of these the first, of these the one with the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return rows.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.col2")).alias("start"), F.col("_best.length").alias("length"),
        (-F.col("_best.col3")).alias("period"), F.expr("1000 * _best.length div -_best.col3").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
