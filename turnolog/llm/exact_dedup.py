"""Exact duplicates of whole texts by composable polynomial fingerprints.

A text is hashed in blocks of bounded size. The hash of a longer text follows
from those of its parts, ``H(ab) = H(a) + base**len(a) * H(b)``, so the memory
needed does not grow with the text. Texts with equal fingerprints and lengths
are then compared block by block: an aggregate takes the smallest and the
largest content of every block, and only equal texts have both the same. Copies
are reduced before they are shuffled, however many there are.

Defined results for odd input: a null text counts as empty; empty texts are
copies of one another; of rows that share text and largest ``doc_id``,
``keep_one_of_each_text`` keeps one; an empty table gives an empty table. Input
columns named like an output column are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from turnolog.llm.arrow_text import BLOCK_BYTES, BYTE_VALUES, BYTES, signed, utf8
from turnolog.llm.tables import documents
from turnolog.session import saved

KEY = ["_print1", "_print2", "_bytes"]
COMPARED_BYTES = 1 << 16


def text_fingerprints(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit fingerprints of every text of ``column``."""
    data, offsets = utf8(column)
    prints = np.zeros((2, len(offsets) - 1), np.uint64)
    for low in range(int(offsets[0]), int(offsets[-1]), block_bytes):
        high = min(low + block_bytes, int(offsets[-1]))
        first = int(np.searchsorted(offsets, low, "right")) - 1
        last = int(np.searchsorted(offsets, high, "left"))
        start, end = np.maximum(offsets[first:last], low), np.minimum(offsets[first + 1:last + 1], high)
        for k in (0, 1):
            part = BYTES[k].of(BYTE_VALUES[k][data[low:high]], start - low, end - low)
            # Only the first text can have begun in an earlier block.
            shift = pow(BYTES[k].base, int(low - min(offsets[first], low)), 2**64)
            part[:1] *= np.uint64(shift)
            prints[k, first:last] += part
    return prints[0], prints[1]


def fingerprinted(docs: DataFrame, bits: int = 64) -> DataFrame:
    """``docs`` with the fingerprints and the length of ``text``; ``bits`` of each fingerprint are used."""
    mask = np.uint64(2**bits - 1)
    names = [c for c in docs.columns if c not in KEY]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(names.index("text"))
            one, two = text_fingerprints(text)
            length = pa.array(np.diff(utf8(text)[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, signed(one & mask), signed(two & mask), length],
                                             [*names, *KEY])

    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    return rows.mapInArrow(add, StructType([*rows.schema, *(StructField(c, LongType()) for c in KEY)]))


def clashing(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The fingerprints of ``repeated`` that stand for different texts in ``rows``."""
    blocks = F.expr(f"transform(sequence(0L, greatest(_bytes - 1, 0L) div {COMPARED_BYTES}), "
                    f"i -> substring(cast(text AS binary), cast(i * {COMPARED_BYTES} + 1 AS int), {COMPARED_BYTES}))")
    return (rows.select(*KEY, F.coalesce("text", F.lit("")).alias("text")).join(repeated, KEY, "left_semi")
            .select(*KEY, F.posexplode(blocks).alias("_no", "_block"))
            .groupBy(*KEY, "_no").agg(F.min("_block").alias("_low"), F.max("_block").alias("_high"))
            .filter(F.col("_low") != F.col("_high")).select(*KEY).distinct())


def keyed(docs: DataFrame, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """``docs`` with columns that are equal exactly for equal texts, and the size of each such class.

    The columns are those of ``KEY`` and ``_split``, which is null unless two
    different texts share a fingerprint; then it is the text's SHA-256.
    """
    rows = fingerprinted(docs, bits)
    prints = saved(rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*KEY), "repeated-texts")
    clashes = saved(clashing(rows, prints), "clashing-texts")
    if clashes.isEmpty():
        return rows.withColumn("_split", F.lit(None).cast("string")), prints
    marked = rows.join(clashes.withColumn("_clash", F.lit(True)), KEY, "left")
    return (marked.withColumn("_split", F.when(F.col("_clash"), F.sha2(F.coalesce("text", F.lit("")), 256))).drop("_clash"),
            prints)


def duplicate_groups(docs: DataFrame, bits: int = 64) -> DataFrame:
    """Every row of ``docs`` without its text, with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts, the row with the largest ``doc_id`` stays.
    """
    outputs = ("keep_id", "group_size", "kept")
    rows = saved(keyed(docs.drop(*outputs), bits)[0].drop("text"), "text-fingerprints")
    key = [*KEY, "_split"]
    groups = (rows.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.struct(*key).alias("_key"), "keep_id", "group_size"))
    return (rows.withColumn("_key", F.struct(*key)).join(groups, "_key").drop("_key", *key)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def keep_one_of_each_text(docs: DataFrame) -> DataFrame:
    """The row with the largest ``doc_id`` of each text, with all its columns unchanged."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows, _ = keyed(docs.select(F.struct(*columns).alias("_row"), "doc_id", "text"))
    return (rows.groupBy(*KEY, "_split").agg(F.max_by("_row", F.struct("doc_id")).alias("_row")).select("_row.*"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of the corpus: which copy of its text stays, and the text's SHA-256."""
    docs = documents(spark, folder).select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return duplicate_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
