"""Languages of words in code-switched text by a linear-chain conditional random field.

Every word has features: its first and last bytes (affixes), the byte n-grams in it,
and the word itself (a learned lexicon), all by hash. Learned weights score each
language for each word, learned transitions score the change from one word to the
next, and the forward-backward algorithm gives every word its distribution over
languages, given the whole text. A document's language is the one with the highest
mean over its words.

The model is fitted on a bounded sample of whole labelled texts of every language. As each has one
language, runs of words of different texts are strung together, from which the
transitions learn how languages switch.

Defined results for odd input: null texts and texts without a letter get ``und``
with score 0; rows without a language are not learned from; without any labelled
row every text is ``und``; an empty table gives an empty table. Input columns named
like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from turnolog.llm.arrow_text import Words, mixed, word_blocks
from turnolog.llm.tables import documents, other_columns

BUCKETS = 1 << 17
AFFIXES, NGRAMS = (1, 2, 3, 4), (2, 3)
TOKENS_AT_ONCE = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, chosen by their ids, that models do not learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def word_features(words: Words, hashes: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature buckets of the words ``pick``, one word after the other, and where each word's begin."""
    start, end = words.start[pick], words.end[pick]
    size = end - start
    data = words.data.astype(np.uint64)
    owner, bucket = [np.arange(len(pick))], [mixed(hashes[pick])]

    def stretch(at: np.ndarray, n: int, kind: int) -> np.ndarray:
        value = np.full(len(at), kind, np.uint64)
        for k in range(n):
            value = value * np.uint64(257) + data[at + k]
        return mixed(value)

    for n in AFFIXES:
        long = np.flatnonzero(size >= n)
        owner += [long, long]
        bucket += [stretch(start[long], n, 1000 + n), stretch(end[long] - n, n, 2000 + n)]
    for n in NGRAMS:
        count = np.maximum(size - n + 1, 0)
        own = np.repeat(np.arange(len(pick)), count)
        owner.append(own)
        bucket.append(stretch(np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + start[own], n, 3000 + n))
    owner, bucket = np.concatenate(owner), np.concatenate(bucket) % np.uint64(BUCKETS)
    order = np.argsort(owner, kind="stable")
    return bucket[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(pick)))


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's distribution over languages, and the expected number of each transition.

    ``first`` has the bounds of the chains in ``scores``; all chains advance together.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    here = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    forward = np.empty_like(here)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    for t, n in enumerate(active):
        at = begin[:n] + t
        step = here[at] if t == 0 else (forward[at - 1] @ move) * here[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    changes = np.zeros_like(move)
    later = np.ones((len(lengths), here.shape[1]), here.dtype)
    posterior = forward
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        ahead = later[:n].copy()
        both = forward[at] * ahead
        if t:
            later[:n] = (here[at] * ahead) @ move.T
            later[:n] /= later[:n].sum(axis=1, keepdims=True)
            joint = forward[at - 1][:, :, None] * move * (here[at] * ahead)[:, None, :]
            changes += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        posterior[at] = both / both.sum(axis=1, keepdims=True)
    return posterior, changes


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """The score of every language for every word of a block."""
        hashes = words.hashes(lower_case=True)
        _, pick, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(pick) == 0:
            return np.zeros((0, len(self.languages)), np.float32)
        buckets, begin = word_features(words, hashes, pick)
        return np.add.reduceat(self.weights[buckets], begin, axis=0)[which]


def fitted(texts: list[str], languages: list[str], run_words: int = 24, chain_words: int = 96, steps: int = 40,
           rate: float = 0.2, decay: float = 1e-4, seed: int = 1) -> LanguageModel:
    """Fit weights and transitions by gradient steps on the likelihood of code-switched chains."""
    names = sorted(set(languages))
    words = next(word_blocks(pa.array(texts, pa.string()), 1 << 62))
    hashes = words.hashes(lower_case=True)
    _, pick, which = np.unique(hashes, return_index=True, return_inverse=True)
    buckets, begin = word_features(words, hashes, pick)
    own = np.repeat(np.arange(len(pick)), np.diff(np.append(begin, len(buckets))))
    label = np.repeat([names.index(x) for x in languages], words.counts)
    # Runs of words in random order, cut into chains of equal length.
    runs = np.array_split(np.arange(len(label)), max(1, len(label) // run_words))
    order = np.concatenate([runs[k] for k in np.random.default_rng(seed).permutation(len(runs))])
    which, label = which[order], label[order]
    first = np.append(np.arange(0, len(label), chain_words), len(label))
    truth = np.eye(len(names), dtype=np.float32)[label]
    inner = np.ones(len(label), bool)
    inner[first[:-1]] = False
    inner = np.flatnonzero(inner)
    seen = np.zeros((len(names), len(names)), np.float32)
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    weights, transitions = np.zeros((BUCKETS, len(names)), np.float32), np.zeros_like(seen)
    squares, change_squares = np.full_like(weights, 1e-8), np.full_like(seen, 1e-8)
    for _ in range(steps):
        posterior, changes = forward_backward(np.add.reduceat(weights[buckets], begin, axis=0)[which], first, transitions)
        error = truth - posterior
        for k in range(len(names)):
            by_word = np.bincount(which, error[:, k], len(pick))
            slope = np.bincount(buckets, by_word[own], BUCKETS) / len(label) - decay * weights[:, k]
            squares[:, k] += slope**2
            weights[:, k] += rate * slope / np.sqrt(squares[:, k])
        slope = (seen - changes) / len(label) - decay * transitions
        change_squares += slope**2
        transitions += rate * slope / np.sqrt(change_squares)
    return LanguageModel(names, weights, transitions)


def learned(labelled: DataFrame, language_rows: int = 375) -> LanguageModel | None:
    """The model fitted on whole texts of ``labelled``, in each language those with the smallest hashes.

    Hashes are spread evenly, so a limit on them leaves about ``language_rows`` texts
    of a larger language; a smaller one is taken whole. Every language keeps its
    smallest hash at least. Only the texts of the sample reach the driver.
    """
    rows = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\S"))
            .select("text", "lang", (F.xxhash64("doc_id", "text") / F.lit(2.0**64) + 0.5).alias("hash")))
    limits = rows.groupBy("lang").agg(F.greatest(F.min("hash"), language_rows / F.count("*")).alias("last"))
    rows = (rows.join(F.broadcast(limits), "lang").filter("hash <= last")
            .dropDuplicates(["lang", "hash"]).orderBy("lang", "hash").collect())
    return fitted([r.text for r in rows], [r.lang for r in rows]) if rows else None


def with_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score``, and the runs of words in one language.

    Run ``i`` has ``run_words[i]`` words in ``run_langs[i]``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    outputs = {"lang_pred": StringType(), "score": DoubleType(), "run_langs": ArrayType(StringType()),
               "run_words": ArrayType(IntegerType())}
    names = other_columns(docs, *outputs)

    def judged(texts: list[str | None], scores: list[np.ndarray], sizes: np.ndarray) -> list[pa.Array]:
        crf = shared.value
        first = np.concatenate([[0], np.cumsum(sizes)])
        posterior, _ = forward_backward(np.concatenate(scores), first, crf.transitions)
        best = posterior.argmax(axis=1)
        found = []
        for text, low, high in zip(texts, first, first[1:]):
            if not text or not any(map(str.isalpha, text)):
                found.append(("und", 0.0, [], []))
                continue
            mean = posterior[low:high].mean(axis=0, dtype=np.float64)
            top = int(mean.argmax())
            turn = np.flatnonzero(np.diff(best[low:high], prepend=-1))
            found.append((crf.languages[top], min(1.0, float(mean[top])), [crf.languages[k] for k in best[low + turn]],
                          np.diff(np.append(turn, high - low)).tolist()))
        kinds = pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.int32())
        return [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value is None:
                n = len(batch)
                more = [pa.array(["und"] * n), pa.array([0.0] * n), pa.array([[]] * n, pa.list_(pa.string())),
                        pa.array([[]] * n, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *more], [*names, *outputs])
                continue
            low, scores, sizes = 0, [], []
            for words in word_blocks(batch["text"]):
                scores.append(shared.value.scores(words))
                sizes.append(words.counts)
                high = words.rows.stop
                if high == len(batch) or sum(map(len, scores)) > TOKENS_AT_ONCE:
                    part = batch.slice(low, high - low)
                    more = judged(part["text"].to_pylist(), scores, np.concatenate(sizes))
                    yield pa.RecordBatch.from_arrays([*(part[c] for c in names), *more], [*names, *outputs])
                    low, scores, sizes = high, [], []

    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    return rows.mapInArrow(label, StructType([*rows.schema, *(StructField(k, v) for k, v in outputs.items())]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that learned from two thirds of them."""
    docs = documents(spark, folder)
    model = learned(docs.filter(~held_out()))
    return with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("run_words").alias("n_runs"))
