"""Remove lines that repeat across documents, found by winnowing.

A line of ``LONG_WORDS`` words or ``LONG_CHARACTERS`` characters or more is removed wherever
it repeats, and so is a line that is the whole text of two documents. Shorter lines, such as a greeting or
a closing bracket, also recur in unrelated texts; they are removed in runs of
``RUN_LINES`` or more that repeat together.

Of the hashes of every ``RUN_LINES`` consecutive lines, the smallest is selected.
The choice depends on the lines alone, so two equal runs select the same line:
a guaranteed fingerprint. Lines that count alone are fingerprints too. Runs around fingerprints that occur twice are compared
whole, extended both ways by overlapping runs, and deleted where they are later.

Only lines with a word count; blank lines between them neither break a run nor are
deleted. Defined results for odd input: null texts have no lines; rows without
``doc_id`` are neither compared nor changed; rows that share a ``doc_id`` count as
one document; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from turnolog.llm.arrow_text import BLOCK_BYTES, IS_SPACE, Words, runs, utf8
from turnolog.llm.repeats import Passages, without_repeats
from turnolog.llm.tables import documents

RUN_LINES = 2
LONG_WORDS = 20
# Some scripts have no spaces between words.
LONG_CHARACTERS = 120


def line_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The lines with a word of every text, some whole texts at a time."""
    data, offsets = utf8(column)
    at = 0
    while at < len(offsets) - 1:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        own = offsets[at:stop + 1] - offsets[at]
        part = data[offsets[at]:offsets[stop]]
        breaks = np.flatnonzero(part == ord("\n"))
        start = np.sort(np.concatenate([own[:-1], breaks + 1]))
        end = np.sort(np.concatenate([own[1:], breaks]))
        solid = np.concatenate([[0], np.cumsum(~IS_SPACE[part])])
        full = solid[end] > solid[start]
        start, end = start[full], end[full]
        yield Words(slice(at, stop), part, start, end, np.searchsorted(start, own))
        at = stop


def winnowed(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The line with the smallest hash of every run; of equal ones, the last."""
    start, _ = runs(first, RUN_LINES)
    window = hashes[start[:, None] + np.arange(RUN_LINES - 1, -1, -1)]
    return np.unique(start + RUN_LINES - 1 - np.argmin(window, axis=1))


def lines_alone(lines: Words) -> np.ndarray:
    """The lines that repeat by themselves: long ones, and those that are a whole text."""
    solid = ~IS_SPACE[lines.data]
    begins = np.concatenate([[0], np.cumsum(solid[1:] & ~solid[:-1], dtype=np.int64)])
    # A line's first byte begins a word if it is solid, whatever is before it.
    n_words = begins[lines.end - 1] - begins[lines.start] + solid[lines.start]
    # Each character has one byte that continues no other.
    characters = np.concatenate([[0], np.cumsum((lines.data & 0xC0) != 0x80)])
    long = (n_words >= LONG_WORDS) | (characters[lines.end] - characters[lines.start] >= LONG_CHARACTERS)
    return np.flatnonzero(long | np.repeat(lines.counts == 1, lines.counts))


def joined_lines(text: bytes, keep: np.ndarray) -> bytes:
    """The text without the lines to delete."""
    if keep.all():
        return text
    kept = iter(keep)
    return b"\n".join(line for line in text.split(b"\n") if not line.split() or next(kept))


PASSAGES = Passages(RUN_LINES, 1, line_blocks, winnowed, joined_lines, lines_alone)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept_text``, and its numbers of lines ``n_items`` and ``n_removed``."""
    return without_repeats(docs, PASSAGES)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """The text that is left of every document of the corpus, with its lines and removed lines."""
    return (without_repeated_lines(documents(spark, folder).select("doc_id", "text"))
            .select("doc_id", "kept_text", "n_items", "n_removed")
            .withColumnsRenamed({"n_items": "n_lines"}))
