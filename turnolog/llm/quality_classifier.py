"""Score text quality with random Fourier features of document statistics.

Statistics of a text (its length, kinds of characters, word lengths, repetition) are
standardised and mapped to random cosines, whose inner products approximate a
Gaussian kernel. A ridge regression on them needs only sums over rows: every
partition adds up its part of the normal equations, and the sums have a fixed size.
An isotonic fit on labelled rows that the regression did not see turns its values
into probabilities.

Defined results for odd input: null texts count as empty and are scored like any
other; rows without a label are not learned from, and a document with several
labels counts with each; without labels every score is 0.5; an empty table gives an
empty table. Input columns named like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from turnolog.llm.arrow_text import word_blocks
from turnolog.llm.language_id import held_out
from turnolog.llm.tables import documents
from turnolog.session import saved

KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:", b"!", b"?",
         b"|", b"#*$%&<>", b"'\"()[]{}-", bytes(range(128, 256)))
KIND = np.full(256, len(KINDS), np.int64)
for _k, _bytes in enumerate(KINDS):
    KIND[list(_bytes)] = _k
STATISTICS = len(KINDS) + 5
FEATURES = 256
BINS = 1000


def statistics(column: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` numbers for every text."""
    out = np.zeros((len(column), STATISTICS))
    for words in word_blocks(column):
        n, texts = words.counts, words.rows
        size = words.end - words.start
        solid = np.repeat(np.repeat(np.arange(len(n)), n), size)
        inner = np.arange(len(solid)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(words.start, size)
        kinds = np.bincount(solid * (len(KINDS) + 1) + KIND[words.data[inner]], minlength=len(n) * (len(KINDS) + 1))
        kinds = kinds.reshape(len(n), -1)
        total = np.maximum(kinds.sum(axis=1), 1)
        hashes = words.hashes()
        distinct = [len(np.unique(hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]
        squares = np.bincount(np.repeat(np.arange(len(n)), n), size.astype(float)**2, len(n))
        mean = kinds.sum(axis=1) / np.maximum(n, 1)
        block = out[texts]
        block[:, :len(KINDS) + 1] = np.sqrt(kinds / total[:, None])
        block[:, -4] = np.log1p(n)
        block[:, -3] = np.log1p(mean)
        block[:, -2] = np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 0)) / (mean + 1)
        block[:, -1] = np.array(distinct) / np.maximum(n, 1) ** 0.9
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    levels: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        standard = np.clip((stats - self.mean) / self.scale, -8, 8)
        cosines = np.cos(standard @ self.directions + self.phases) * (2 / FEATURES) ** 0.5
        return np.hstack([cosines, np.ones((len(stats), 1))])

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(stats) @ self.weights, *self.levels), 0, 1)


def isotonic(values: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of positives by value: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, n, p in zip(values, counts, positives):
        pools.append([value * n, n, p])
        while len(pools) > 1 and pools[-2][2] / pools[-2][1] >= pools[-1][2] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    at, n, p = np.array(pools).T
    return at / n, (p + 0.5) / (n + 1)


def summed(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """The normal equations of the rows' features and labels, summed by partition and then by row."""
    size = FEATURES + 2

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = model.features(np.stack(batch["stats"].to_numpy(zero_copy_only=False)))
            x = np.hstack([x, batch["label"].to_numpy()[:, None]])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(size, dtype=np.int32)), "sums": list(total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            np.add.at(total, batch["i"].to_numpy(), np.stack(batch["sums"].to_numpy(zero_copy_only=False)))
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_pydict({"i": pa.array(some.astype(np.int32)), "sums": list(total[some])},
                                         pa.schema([("i", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    schema = "i int, sums array<double>"
    out = np.zeros((size, size))
    for row in rows.mapInArrow(part, schema).repartition("i").mapInArrow(add, schema).collect():
        out[row.i] = row.sums
    return out


def learned(stats: DataFrame, ridge: float = 1e-3, width: float = 0.25, seed: int = 1) -> QualityModel | None:
    """Fit on rows with ``doc_id``, ``stats`` and ``label`` (0 or 1); None if there are none.

    A third of the rows, by a hash of their ids, is kept for the calibration.
    """
    rows = stats.select("stats", F.col("label").cast("double").alias("label"),
                        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("later")).filter("label IS NOT NULL")
    moments = rows.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x")).collect()
    if not moments:
        return None
    _, mean, scale = np.array(sorted(map(tuple, moments)), float).T
    pick = np.random.default_rng(seed)
    model = QualityModel(mean, np.maximum(scale, 1e-3), pick.normal(0, width, (STATISTICS, FEATURES)),
                         pick.uniform(0, 2 * np.pi, FEATURES))
    sums = summed(rows.filter("NOT later"), model)
    n = max(sums[-2, -2], 1)
    model.weights = np.linalg.solve(sums[:-1, :-1] + ridge * n * np.eye(FEATURES + 1) / FEATURES, sums[:-1, -1])

    @F.pandas_udf("int")
    def bin_of(values):
        raw = model.features(np.stack(values)) @ model.weights
        return type(values)(np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int32))

    bins = (rows.filter("later").withColumn("bin", bin_of("stats")).groupBy("bin")
            .agg(F.count("label"), F.sum("label")).orderBy("bin").collect())
    at, counts, positives = np.array(bins, float).reshape(-1, 3).T if bins else np.array([[BINS / 2], [1], [0.5]])
    model.levels = isotonic((at + 0.5) / BINS * 2 - 0.5, counts, positives)
    return model


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the statistics of ``text`` in the array ``stats`` instead of the text."""
    names = [c for c in docs.columns if c not in ("text", "stats")]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(list(statistics(batch["text"])), pa.list_(pa.float64()))],
                [*names, "stats"])

    rows = docs.select(*[F.col(f"`{c}`") for c in names], "text")
    return rows.mapInArrow(describe, StructType([*rows.drop("text").schema, StructField("stats", ArrayType(DoubleType()))]))


def scored(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """``stats`` with the ``score`` of each row: the probability of label 1."""
    if model is None:
        return stats.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(values):
        return type(values)(model.scores(np.stack(values)))

    return stats.withColumn("score", score("stats"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that learned from labels of two thirds of them."""
    stats = saved(with_statistics(documents(spark, folder).select("doc_id", "text")), "document-statistics")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = learned(stats.filter(~held_out()).join(labels, "doc_id"))
    return scored(stats, model).select("doc_id", held_out().alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
