"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct runs of four words; two documents are linked
when they share at least 80 % of the runs that either has.

**Signatures.** Every element draws a random permutation of the ``SIZE`` places of a
signature, and at the place that comes j-th in it bids ``j`` plus a random fraction. Each
place keeps the lowest bid. The bids of one element are spread over the places, so
the share of equal places estimates the Jaccard similarity with less variance than
independent hashes do. All elements of many sets bid in step; once every place of a
signature is taken, later bids are higher and the set is done, which for sets larger
than the signature happens after a few steps.

**Bands.** ``ROWS`` neighbouring places form a band, and sets that agree in a band are
compared. Two sets that share 80 % agree in none of the 32 bands with a chance of
5 in 10**8, and the chance is lower the more they share.

**Groups.** Sets that agree in a band are compared whole and joined by union-find in
``near_groups``, which also states the results for odd input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnolog.llm import near_groups
from turnolog.llm.arrow_text import STEP, mixed
from turnolog.llm.near_groups import Likeness
from turnolog.llm.tables import documents

ALIKE = Likeness(words=4, percent=80)
SIZE = 128
ROWS = 4
ELEMENTS_AT_ONCE = 1 << 16
HALF = np.uint64(32)


def place_bids(seeds: np.ndarray, owner: np.ndarray, places: np.ndarray) -> None:
    """Lower ``places``, one row for each set, to the bids of elements with the given ``seeds`` and ``owner``."""
    size = places.shape[1]
    order = np.tile(np.arange(size, dtype=np.uint8), (len(seeds), 1))
    live = np.arange(len(seeds))
    steps = np.arange(1, size + 1, dtype=np.uint64) * STEP
    for step in range(size):
        draw = mixed(seeds[live] + steps[step])
        pick = step + ((draw & np.uint64(2**32 - 1)) * np.uint64(size - step) >> HALF).astype(np.int64)
        place = order[live, pick].astype(np.int64)
        order[live, pick] = order[live, step]
        np.minimum.at(places.reshape(-1), owner[live] * size + place, (np.uint64(step) << HALF) | (draw >> HALF))
        # The next bids are at least ``step + 1``: no place that has a bid can change.
        free = places.max(axis=1) >= np.uint64(step + 1) << HALF
        live = live[free[owner[live]]]
        if len(live) == 0:
            break


def minhashes(sets: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The signature of every set, one row each; an empty set has the highest value everywhere."""
    places = np.full((len(sets), size), 2**64 - 1, np.uint64)
    lengths = np.array([len(s) for s in sets])
    low = 0
    while low < len(sets):
        high = max(low + 1, int(np.searchsorted(np.cumsum(lengths[low:]), ELEMENTS_AT_ONCE, "right")) + low)
        owner = np.repeat(np.arange(high - low), lengths[low:high])
        seeds = mixed(np.concatenate(sets[low:high]))
        # A set that is larger than a portion bids in several, and its lowest bids count.
        for at in range(0, max(len(seeds), 1), ELEMENTS_AT_ONCE):
            place_bids(seeds[at:at + ELEMENTS_AT_ONCE], owner[at:at + ELEMENTS_AT_ONCE], places[low:high])
        low = high
    return places


def bands(sets: list[np.ndarray]) -> list[np.ndarray]:
    """A hash of each band of every set's signature."""
    places = minhashes(sets)
    number = np.arange(SIZE, dtype=np.uint64) * STEP
    return list(mixed(mixed(places + number).reshape(len(sets), -1, ROWS).sum(axis=2, dtype=np.uint64)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every row of ``docs``."""
    return near_groups.near_duplicate_groups(docs, ALIKE, lambda texts: near_groups.signature_rows(texts, ALIKE, bands))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns unchanged."""
    return near_groups.keep_one_of_each_group(docs, near_duplicate_groups(docs))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus in ``folder``, and which document of it stays."""
    return near_duplicate_groups(documents(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
