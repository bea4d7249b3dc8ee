"""Remove repeated passages of 20 words or more, found by difference-cover anchors.

Words are hashed at the positions that leave a remainder in ``COVER`` when divided
by ``PERIOD``. Any two positions have a common distance below the period that
moves both into the cover, because every remainder is a difference of two of its
members. So two equal windows of 20 words, wherever they start, contain eight
equal words that begin at a cover position of both documents.

Defined results for odd input: null and empty texts have no words; rows without
``doc_id`` are neither compared nor changed; rows that share a ``doc_id`` count as
one document; an empty table gives an empty table.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnolog.llm.arrow_text import runs, word_blocks
from turnolog.llm.repeats import Passages, without_repeats
from turnolog.llm.tables import documents

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1


def cover_positions(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words at cover positions of their texts that ``ANCHOR`` words follow from."""
    start, text = runs(first, ANCHOR)
    return start[np.isin((start - first[text]) % PERIOD, COVER)]


def joined_words(text: bytes, keep: np.ndarray) -> bytes:
    """The words to keep, joined by single spaces."""
    words = text.split()
    return b" ".join(words if keep.all() else compress(words, keep))


PASSAGES = Passages(WINDOW, ANCHOR, word_blocks, cover_positions, joined_words)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept_text``, and its numbers of words ``n_items`` and ``n_removed``."""
    return without_repeats(docs, PASSAGES)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and the SHA-256 of the kept ones for every document of the corpus."""
    return without_repeated_passages(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", F.col("n_items").alias("n_words"), "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
