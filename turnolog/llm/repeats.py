"""Find and remove passages that repeat across a corpus, in linear space.

A passage is a window of consecutive items (words or lines), or a single item that
is chosen to count alone. A passage is removed where its sequence of items also
starts earlier: in a document with a smaller ``doc_id``, or earlier in the same one.

1. **Anchors.** Each document is hashed at few positions only, chosen so that
   equal windows always contain an equal anchor. Sorting anchors by hash shows
   which occur twice.
2. **Extension.** Only the windows around repeated anchors are hashed whole; of
   equal ones, all but the earliest repeat. Repeats longer than a window are
   covered by overlapping windows.
3. **Removal.** The items covered by repeating windows are taken out.

No pairs of occurrences are formed. Of what repeats within a block of texts, only
the earliest occurrence is sorted with those of other blocks; the rest is already
known to repeat and is dealt out evenly, so a passage that most documents share
does not gather in one task. Everything is one query, in which the texts are
shuffled once for both joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from turnolog.llm.arrow_text import Words, mixed, run_hashes, runs, signed, utf8
from turnolog.llm.tables import other_columns


def no_items(words: Words) -> np.ndarray:
    """No item is a passage of its own."""
    return np.zeros(0, np.int64)


@dataclass(frozen=True)
class Passages:
    """What counts as a passage.

    ``blocks`` splits texts into items; ``anchors`` gives the items at which a
    stretch of ``anchor`` items is hashed, from the items' hashes and each text's
    first item; ``rejoin`` makes a text of the items to keep. Equal windows of
    ``window`` items must have an anchor at the same place. ``alone`` gives the items
    that are passages of their own; it needs an ``anchor`` of one item.
    """

    window: int
    anchor: int
    blocks: Callable[[pa.Array], Iterator[Words]]
    anchors: Callable[[np.ndarray, np.ndarray], np.ndarray]
    rejoin: Callable[[bytes, np.ndarray], bytes]
    alone: Callable[[Words], np.ndarray] = no_items


# In this order of columns, neighbouring rows differ in one stretch of bytes, which compresses well.
ROW = "key long, at int, state int, doc_id long"
SINGLE, EARLIEST, KNOWN = 0, 1, 2
# Added to ``at`` where an item is meant alone, not the window that starts there.
ALONE = -2**31


def dealt(hashes: np.ndarray, doc_id: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows of ``ROW`` for the places of a block of texts.

    Of places with equal hashes, the first is ``EARLIEST``; the others are ``KNOWN``
    to repeat and are dealt out by document. A place that is given twice counts once.
    """
    order = np.lexsort((at, doc_id, hashes))
    hashes, doc_id, at = hashes[order], doc_id[order], at[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(order) else order
    start = np.repeat(first, np.diff(np.append(first, len(order))))
    state = np.where((doc_id != doc_id[start]) | (at != at[start]), KNOWN, SINGLE)
    state[start[state == KNOWN]] = EARLIEST
    key = np.where(state == KNOWN, mixed(doc_id.view(np.uint64)), hashes)
    rows = np.flatnonzero((state != SINGLE) | (np.arange(len(order)) == start))
    rows = rows[np.argsort(order[rows])]
    return pa.RecordBatch.from_arrays(
        [signed(key[rows]), pa.array(at[rows].astype(np.int32)), pa.array(state[rows].astype(np.int32)),
         pa.array(doc_id[rows])], ["key", "at", "state", "doc_id"])


def repeating(rows: DataFrame, earliest: bool) -> DataFrame:
    """``doc_id`` and ``at`` of the places whose key occurs elsewhere too; with or without the ``earliest``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first row of the last key, which may go on in the next batch
        for batch in batches:
            columns = [batch[c].to_numpy() for c in ("key", "state", "doc_id", "at")]
            known = columns[1] == KNOWN
            yield pa.RecordBatch.from_arrays([pa.array(x[known]) for x in columns[2:]], ["doc_id", "at"])
            key, state, doc_id, at = columns = [
                x[~known] if held is None else np.concatenate([h, x[~known]])
                for h, x in zip(held or columns, columns)]
            if len(key) == 0:
                continue
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            start = np.repeat(first, np.diff(np.append(first, len(key))))
            found = (doc_id != doc_id[start]) | (at != at[start])
            if earliest:
                found[start[found]] = True
                found |= state == EARLIEST
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[found]), pa.array(at[found])], ["doc_id", "at"])
            held = [x[first[-1]:first[-1] + 1] for x in columns]

    return rows.repartition("key").sortWithinPartitions("key", "doc_id", "at").mapInArrow(scan, "doc_id long, at int")


def positions(batch: pa.RecordBatch, column: str, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The items of a block that the list ``column`` names, as numbers within the block, and which are meant alone."""
    lists = batch.column(column).slice(words.rows.start, words.rows.stop - words.rows.start)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    at = lists.flatten().to_numpy().astype(np.int64)
    alone = at < 0
    at = at - ALONE * alone + np.repeat(words.first[:-1], sizes)
    inside = at < np.repeat(words.first[1:], sizes)
    return at[inside], alone[inside]


def without_repeats(docs: DataFrame, passages: Passages) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_items`` and ``n_removed``."""
    spread = passages.window - passages.anchor + 1

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in passages.blocks(batch["text"]):
                hashes = words.hashes()
                start = np.union1d(passages.anchors(hashes, words.first), passages.alone(words))
                text = np.searchsorted(words.first, start, "right") - 1
                yield dealt(run_hashes(hashes, start, passages.anchor), ids[words.rows][text], start - words.first[text])

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch["anchors"].null_count == len(batch):
                continue
            ids = batch["doc_id"].fill_null(0).to_numpy()
            for words in passages.blocks(batch["text"]):
                hit = np.zeros(len(words.start) + spread + 1, np.int64)
                hit[1 + positions(batch, "anchors", words)[0]] = 1
                alone = passages.alone(words)
                alone = alone[hit[1 + alone] == 1]
                hit = np.cumsum(hit)
                start, text = runs(words.first, passages.window)
                near = hit[start + spread] > hit[start]
                start = np.concatenate([start[near], alone])
                text = np.concatenate([text[near], np.searchsorted(words.first, alone, "right") - 1])
                length = np.repeat([passages.window, 1], [near.sum(), len(alone)])
                yield dealt(run_hashes(words.hashes(), start, length), ids[words.rows][text],
                            start - words.first[text] + np.where(length == 1, ALONE, 0))

    names = other_columns(docs, "kept_text", "n_items", "n_removed")

    def removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            kept, sizes, removed = [], [], []
            for words in passages.blocks(batch["text"]):
                change = np.zeros(len(words.start) + passages.window + 1, np.int64)
                at, alone = positions(batch, "windows", words)
                np.add.at(change, at, 1)
                np.add.at(change, at + np.where(alone, 1, passages.window), -1)
                keep = np.cumsum(change)[:len(words.start)] == 0
                for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                    row = words.rows.start + i
                    kept.append(passages.rejoin(data[offsets[row]:offsets[row + 1]].tobytes(), keep[low:high]))
                    sizes.append(high - low)
                    removed.append(high - low - int(keep[low:high].sum()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                [*names, "kept_text", "n_items", "n_removed"])

    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    texts = rows.filter("doc_id IS NOT NULL").select("doc_id", "text")

    def by_document(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("doc_id").agg(F.collect_set("at").alias(name))

    anchors = by_document(repeating(texts.mapInArrow(anchor_rows, ROW), earliest=True), "anchors")
    windows = by_document(repeating(rows.join(anchors, "doc_id", "left").select("doc_id", "text", "anchors")
                                    .mapInArrow(window_rows, ROW), earliest=False), "windows")
    schema = StructType([*rows.schema, StructField("kept_text", StringType()), StructField("n_items", LongType()),
                         StructField("n_removed", LongType())])
    return rows.join(windows, "doc_id", "left").select(*[F.col(f"`{c}`") for c in names], "windows").mapInArrow(
        removal, schema)
