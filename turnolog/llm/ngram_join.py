"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

A document is the set of its distinct runs of five words. Two documents are
linked when they share at least 75 % of the shingles that either has, and the
result gives every document the smallest ``doc_id`` that links lead to.

**Signatures.** Shingles have one global order, rare ones first. A set of n
shingles can lack at most ``t = n - ceil(0.75 n)`` of those of a linked set, so
the first ``t + 1`` of each hold a common one. Shingles of frequent classes would
put unrelated documents together, so they are indexed by combinations of two:
they are divided into groups by hash, the prefix is extended until the surplus
over one shingle per group makes up for the lost ones, and each pair within a
group is a signature. Two linked sets then still share a signature, a rare
shingle or a frequent pair. Classes come from a table of counters of fixed size;
a wrong class costs time and never a link.

**Groups.** What shares a signature is compared and joined in ``near_groups``, which
also states the results for odd input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from turnolog.llm import near_groups
from turnolog.llm.arrow_text import mixed
from turnolog.llm.near_groups import SETS_AT_ONCE, TOKEN_BITS, Likeness
from turnolog.llm.tables import documents

ALIKE = Likeness(words=5, percent=75)
COUNTERS = 1 << 22
SLICES = 64


# Classes of frequency

def add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the packed counters of each slice."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, packed in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
            part = np.frombuffer(zlib.decompress(packed), np.uint32)
            sums[k] = sums[k] + part if k in sums else part
    for k, total in sums.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()),
                                          "counts": [zlib.compress(total.tobytes(), 1)]})


def frequency_classes(docs: DataFrame) -> np.ndarray:
    """The class of every counter: the binary logarithm of the documents it holds beyond chance.

    Shingles share ``COUNTERS`` counters by hash, so the table has the same size for
    any corpus. What unrelated shingles add is about the mean of all counters.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            held: list[np.ndarray] = []
            for _, tokens in ALIKE.sets(batch["text"]):
                held.append(tokens)
                if len(held) == SETS_AT_ONCE:
                    np.add.at(counts, np.concatenate(held) % np.uint64(COUNTERS), 1)
                    held = []
            if held:
                np.add.at(counts, np.concatenate(held) % np.uint64(COUNTERS), 1)
        if counts.any():
            for k, part in enumerate(np.split(counts, SLICES)):
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()),
                                                  "counts": [zlib.compress(part.tobytes(), 1)]})

    schema = "slice int, counts binary"
    slices = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add_counters, schema)
    table = np.zeros((SLICES, COUNTERS // SLICES), np.uint32)
    # The counters are as many for any corpus: 16 MB, fetched in one job.
    for row in slices.collect():
        table[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    chance = table.mean() + 3 * table.mean() ** 0.5
    return np.log2(np.maximum(table.ravel() - chance, 1)).astype(np.uint8)


# Signatures

def frequent_pairs(tokens: np.ndarray, lost: int, level: int) -> np.ndarray:
    """Signatures of two frequent shingles each, enough of them to survive ``lost`` missing ones."""
    groups = max(1, 2**level // 4)
    group = mixed(tokens + np.uint64(level)) % np.uint64(groups)
    surplus = np.ones(len(tokens), np.int64)
    surplus[np.unique(group, return_index=True)[1]] = 0
    stop = int(np.searchsorted(np.cumsum(surplus), lost + 1)) + 1
    order = np.argsort(group[:stop], kind="stable")
    tokens, group = tokens[:stop][order], group[:stop][order]
    found = []
    for apart in range(1, stop):
        same = group[apart:] == group[:-apart]
        if not same.any():
            break
        found.append(mixed(mixed(tokens[:-apart][same]) + np.uint64(3) * mixed(tokens[apart:][same])
                           + np.uint64(level)))
    return np.concatenate(found)


def signatures(tokens: np.ndarray, classes: np.ndarray, frequent: int) -> np.ndarray:
    """What a set is indexed by; any two linked, unequal sets have a value in common."""
    n = len(tokens)
    if n < 2:
        return tokens[:0]
    lost = n - -(-3 * n // 4)
    ordered = np.sort((classes[tokens % np.uint64(COUNTERS)].astype(np.uint64) << TOKEN_BITS) | tokens)
    rare = int(np.searchsorted(ordered, np.uint64(frequent) << TOKEN_BITS))
    single = mixed(ordered[:min(rare, lost + 1)])
    if rare > lost:
        return single
    levels = {n.bit_length() - 1, (-(-3 * n // 4)).bit_length() - 1}
    return np.concatenate([single, *(frequent_pairs(ordered[rare:], lost - rare, level) for level in levels)])


def near_duplicate_groups(docs: DataFrame, frequent: int = 5) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    ``frequent`` is the binary logarithm of the number of documents from which on
    a shingle is indexed in combinations of two.
    """
    def index(texts: DataFrame) -> DataFrame:
        classes = texts.sparkSession.sparkContext.broadcast(frequency_classes(texts))
        return near_groups.signature_rows(
            texts, ALIKE, lambda sets: [signatures(tokens, classes.value, frequent) for tokens in sets])

    return near_groups.near_duplicate_groups(docs, ALIKE, index)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns unchanged."""
    return near_groups.keep_one_of_each_group(docs, near_duplicate_groups(docs))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus in ``folder``."""
    return near_duplicate_groups(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")
