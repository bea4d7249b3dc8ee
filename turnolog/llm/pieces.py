"""Encode texts with a SentencePiece BPE vocabulary, and decode them exactly.

**Shared-prefix Viterbi.** A word that is marked by its leading space is cut into
pieces by a forward pass over its prefixes. A piece may follow another only if
merging the two pieces' characters by the model's priorities gives back these two;
exactly one path through a word meets this, the one that merging the whole word
leads to. The distinct words of a batch are sorted, which lines them up as a trie
is traversed depth first: a word keeps the forward states of the prefix that it
shares with the word before it, and computes only the rest. A prefix keeps its last
piece only, and the path is followed back once per word, so memory grows linearly
with the length of a word.

Characters that the vocabulary lacks become byte pieces, so decoding gives back
every text, character by character. A text that itself holds the mark U+2581 also
survives, as bytes.

Defined results for odd input: null and empty texts have no pieces and decode to
the empty text; repeated rows are encoded alike; an empty table gives an empty
table. Input columns named like an output column are replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from turnolog.llm.tables import documents, other_columns

MARK = "▁"
PIECES_AT_ONCE = 1 << 19
WORD = re.compile(r" *[^ \n]+| +|\n")


@dataclass
class Vocabulary:
    """Pieces by text with a space for the mark: ``ids``, merge priorities ``scores`` and ``byte_ids``."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    texts: list[bytes]
    follows: dict[tuple[str, str], bool] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``.model`` file of the BPE kind with byte fallback."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, scores, byte_ids, texts = {}, {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
                texts.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                text = piece.replace(MARK, " ")
                if len(WORD.findall(text)) != 1:
                    raise ValueError(f"piece {piece!r} spans words")
                ids[text], scores[text] = i, model.get_score(i)
                texts.append(text.encode())
        return cls(ids, scores, byte_ids, texts)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours into pieces, the pair with the best score first and of equal ones the left."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``before`` and ``piece`` apart and whole."""
        pair = before, piece
        if pair not in self.follows:
            self.follows[pair] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self.follows[pair]


def encoded_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """The pieces of each distinct word, as packed 32-bit ids."""
    ids, longest = vocabulary.ids, max(map(len, vocabulary.ids))
    out: dict[str, bytes] = {}
    previous = ""
    # The last piece of every prefix; empty where its last character goes by bytes.
    last = [""]
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, previous):
            if a != b:
                break
            shared += 1
        del last[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                piece = word[start:end]
                if piece in ids and vocabulary.may_follow(last[start], piece):
                    last.append(piece)
                    break
            else:
                # No piece ends here, and nothing merges across the character.
                last.append("")
        found, end = [], len(word)
        while end:
            piece = last[end]
            end -= len(piece) or 1
            found += [ids[piece]] if piece else [vocabulary.byte_ids[b] for b in reversed(word[end].encode())]
        out[word] = np.array(found[::-1], "<i4").tobytes()
        previous = word
    return out


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model: str | None = None, output: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in the array column ``output``."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model or default_model()))
    names = other_columns(docs, output)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            distinct: set[str] = set()
            for text in texts:
                distinct.update(WORD.findall(" " + (text.as_py() or "")))
            known = encoded_words(distinct, shared.value)
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                packed = [b"".join(map(known.__getitem__, WORD.findall(" " + text))) if text else b""
                          for text in part["text"].to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), ids], [*names, output])

    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    return rows.mapInArrow(encode, StructType([*rows.schema, StructField(output, ArrayType(IntegerType()))]))


def joined_pieces(ids: pa.ListArray, table: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The text of each list of ``ids``, less the space that marks its first word.

    The bytes of piece k are those of ``table`` from ``starts[k]`` to ``starts[k + 1]``. Bytes that are no
    UTF-8 become replacement characters.
    """
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    flat = ids.flatten().to_numpy()
    length = starts[flat + 1] - starts[flat]
    length[(np.cumsum(sizes) - sizes)[sizes > 0]] -= 1
    first = starts[flat + 1] - length
    end = np.cumsum(length)
    data = table[np.arange(end[-1] if len(end) else 0) + np.repeat(first - end + length, length)]
    offsets = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def decoded(docs: DataFrame, model: str | None = None, pieces: str = "pieces", output: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``pieces`` stand for in the column ``output``."""
    texts = Vocabulary.load(model or default_model()).texts
    table = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    shared = docs.sparkSession.sparkContext.broadcast(table)
    names = other_columns(docs, output)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end = np.cumsum(pc.fill_null(pc.list_value_length(batch[pieces]), 0).to_numpy(), dtype=np.int64)
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(end, (end[low - 1] if low else 0) + PIECES_AT_ONCE, "right")))
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in names), joined_pieces(part[pieces], *shared.value)], [*names, output])
                low = high

    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    return rows.mapInArrow(decode, StructType([*rows.schema, StructField(output, StringType())]))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document of the corpus, and whether they decode to its exact text."""
    docs = decoded(encoded(documents(spark, folder).select("doc_id", "text")))
    return docs.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
