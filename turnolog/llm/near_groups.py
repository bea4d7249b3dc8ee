"""Groups of texts whose sets of word shingles are alike, given any index of the sets.

An index gives every set some signatures, so that alike sets have one in common.
This module finds out which sets under a signature are alike, and joins them.

1. All sets under a signature are compared with the first one there. Verified
   links merge sets into components, which closes most signatures.
2. Under the others, every set carries the parities of its shingles in hash
   buckets: two sets differ in at least as many shingles as in parities. A task
   searches outwards from the largest component and gives back one pair for each
   component that it reaches, so its output grows with the sets and not with
   their pairs.
3. These pairs are verified on whole sets. Where one fails, its signature is
   searched again without the pairs that are known to fail, until none does.

A task holds at most ``HELD_BYTES`` of the sets under one signature. Those beyond
are compared with the held ones and stay for the next round.

Defined results for odd input: texts without words have no shingles and no links;
texts of fewer words than a shingle count as one shingle; null texts count as empty;
equal sets are one node, so copies cost one comparison; repeated rows are copies of
each other; rows without ``doc_id`` come back without a group; an empty table gives an
empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnolog.llm.arrow_text import mixed, run_hashes, runs, signed, word_blocks
from turnolog.operators.graph import connected_components
from turnolog.session import saved

TOKEN_BITS = np.uint64(58)
PARITIES = 1024
HELD_BYTES = 1 << 25
PIVOTS = 16
FEW = 5
SEVERAL = 16
SETS_AT_ONCE = 500


@dataclass(frozen=True)
class Likeness:
    """Two texts are alike if they share ``percent`` % of the runs of ``words`` words that either has."""

    words: int
    percent: int

    def sets(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """The index of every text and the sorted 58-bit hashes of its distinct shingles."""
        unused = np.uint64(64) - TOKEN_BITS
        for words in word_blocks(column):
            hashes, counts = words.hashes(lower_case=True), words.counts
            start, _ = runs(words.first, self.words)
            full = run_hashes(hashes, start, self.words) >> unused
            edges = np.concatenate([[0], np.cumsum(np.maximum(counts - self.words + 1, 0))])
            short = run_hashes(hashes, words.first[:-1], np.minimum(counts, self.words)) >> unused
            for i, n in enumerate(counts):
                tokens = np.unique(full[edges[i]:edges[i + 1]]) if n >= self.words else short[i:i + (n > 0)]
                yield words.rows.start + i, tokens

    def possible(self, apart: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether sets of sizes ``one`` and ``two`` may be alike that differ in at least ``apart`` shingles."""
        return (100 + self.percent) * np.maximum(apart, abs(one - two)) <= (100 - self.percent) * (one + two)

    def holds(self, one: np.ndarray, two: np.ndarray) -> bool:
        """Whether two sets of shingles are alike."""
        both = np.sort(np.concatenate([one, two]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= self.percent * (len(both) - common)


def node_of(tokens: np.ndarray) -> int:
    """A 63-bit name for a set of shingles, the same for equal sets."""
    return int(mixed(np.array([mixed(tokens).sum() + np.uint64(len(tokens))]))[0] >> np.uint64(1))


def parities(tokens: np.ndarray) -> bytes:
    """For each bucket by hash, whether it holds an odd number of the shingles.

    There are ``PARITIES`` buckets, or for larger sets the next power of two above their size.
    """
    buckets = max(PARITIES, 1 << len(tokens).bit_length())
    return np.packbits(np.bincount((tokens % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1).tobytes()


def folded(packed: bytes, size: int) -> np.ndarray:
    """The parities in ``size`` bytes, as if the shingles had been dealt into fewer buckets."""
    bits = np.frombuffer(packed, np.uint64)
    while 8 * len(bits) > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def short_parities(column: str) -> F.Column:
    """The parities in ``PARITIES`` buckets."""
    @F.pandas_udf("binary")
    def short(packed: pd.Series) -> pd.Series:
        return packed.map(lambda x: folded(x, PARITIES // 8).tobytes())

    return short(column)


def sized_sets(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, and the set's ``node`` and ``parities`` for every row of ``docs``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(tokens), node_of(tokens), parities(tokens)) for _, tokens in likeness.sets(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "text_hash", "n_shingles", "node", "parities"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        describe, f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, n_shingles long, node long, parities binary")


def token_sets(docs: DataFrame, nodes: DataFrame, likeness: Likeness) -> DataFrame:
    """``node`` and its shingles packed in ``tokens``, read again from one document of each of ``nodes``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(node_of(tokens), tokens.tobytes()) for _, tokens in likeness.sets(batch["text"])]
            yield pa.RecordBatch.from_pydict({"node": pa.array([r[0] for r in rows], pa.int64()),
                                              "tokens": pa.array([r[1] for r in rows], pa.binary())})

    ids = saved(nodes.select("doc_id"), "documents-to-compare")
    return saved(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("text").mapInArrow(
        pack, "node long, tokens binary").dropDuplicates(["node"]), "token-sets")


# Candidates

def signature_rows(docs: DataFrame, likeness: Likeness, sign: Callable[[list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    """``sig``, ``node`` and set size ``n`` for what ``sign`` returns for every set of more than one shingle.

    Equal sets of one batch appear once.
    """
    def rows(sets: list[np.ndarray]) -> pa.RecordBatch:
        signatures = sign(sets)
        each = [len(s) for s in signatures]
        return pa.RecordBatch.from_pydict({
            "sig": signed(np.concatenate(signatures)), "node": np.repeat(np.array([node_of(s) for s in sets], np.int64), each),
            "n": np.repeat(np.array([len(s) for s in sets], np.int32), each)})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            held: list[np.ndarray] = []
            for _, tokens in likeness.sets(batch["text"]):
                if len(tokens) > 1 and (node := node_of(tokens)) not in seen:
                    seen.add(node)
                    held.append(tokens)
                    if len(held) == SETS_AT_ONCE:
                        yield rows(held)
                        held = []
            if held:
                yield rows(held)

    return docs.select("text").mapInArrow(index, "sig long, node long, n int")


def without_repeats(sig: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Which rows, in the order of signature and node, are the first of their pair of both."""
    return np.concatenate([[True], (sig[1:] != sig[:-1]) | (node[1:] != node[:-1])])[:len(sig)]


def paired_with_first(rows: DataFrame, likeness: Likeness) -> DataFrame:
    """Every set under a signature but the first, with that first one as ``hub`` if their sizes allow a link.

    ``sig`` is null where the two are all that the signature has.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            sig, node, n = columns = [x if held is None else np.concatenate([h, x]) for h, x in zip(
                held or [None] * 3, (batch[c].to_numpy() for c in ("sig", "node", "n")))]
            new = without_repeats(sig, node)
            sig, node, n = columns = [x[new] for x in columns]
            first = np.flatnonzero(np.concatenate([[True], sig[1:] != sig[:-1]]))
            size = np.diff(np.append(first, len(sig)))
            hub = np.repeat(first, size)
            two = size == 2
            two[[0, -1]] = False  # These may go on before and after the batch.
            at = np.flatnonzero(np.arange(len(sig)) != hub)
            hub, two = hub[at], np.repeat(two, size)[at]
            fit = likeness.possible(np.int64(0), n[at].astype(np.int64), n[hub].astype(np.int64))
            some = fit | ~two
            at, hub, two, fit = at[some], hub[some], two[some], fit[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[hub], mask=~fit), pa.array(node[at]), pa.array(sig[at], mask=two), pa.array(n[at])],
                ["hub", "node", "sig", "n"])
            held = [x[first[-1]:first[-1] + 1] for x in columns]

    return (rows.repartition("sig").sortWithinPartitions("sig", "node")
            .mapInArrow(pair, "hub long, node long, sig long, n int"))


@dataclass
class Sets:
    """Sets under one or more signatures, in the order of these; ``unlike`` has the nodes that each is known to differ from."""

    sig: np.ndarray
    node: np.ndarray
    n: np.ndarray
    component: np.ndarray
    parities: np.ndarray
    unlike: np.ndarray

    def part(self, which: slice | np.ndarray) -> Sets:
        return Sets(*(getattr(self, k)[which] for k in Sets.__dataclass_fields__))

    def and_then(self, more: Sets) -> Sets:
        return Sets(*(np.concatenate([getattr(self, k), getattr(more, k)]) for k in Sets.__dataclass_fields__))

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Sets:
        bits = np.frombuffer(b"".join(batch["parities"].to_pylist()), np.uint64).reshape(batch.num_rows, -1)
        unlike = np.empty(batch.num_rows, object)
        unlike[:] = [frozenset(x or ()) for x in batch["unlike"].to_pylist()]
        return cls(batch["sig"].to_numpy(), batch["node"].to_numpy(), batch["n"].to_numpy().astype(np.int64),
                   batch["component"].to_numpy(), bits, unlike)


def few_pairs(sets: Sets, likeness: Likeness) -> np.ndarray:
    """All pairs of sets with one signature and different components that parities allow; for up to ``FEW`` sets each."""
    found = [np.zeros((0, 2), np.int64)]
    for k in range(1, min(FEW, len(sets.sig))):
        one = np.flatnonzero((sets.sig[k:] == sets.sig[:-k]) & (sets.component[k:] != sets.component[:-k]))
        apart = np.bitwise_count(sets.parities[one] ^ sets.parities[one + k]).sum(axis=1, dtype=np.int64)
        one = one[likeness.possible(apart, sets.n[one], sets.n[one + k])]
        found.append(np.stack([one, one + k], axis=1))
    return np.concatenate(found)


def spanning_pairs(sets: Sets, likeness: Likeness) -> tuple[np.ndarray, bool]:
    """Pairs that join all components of ``sets`` that have sets close to each other.

    Close are sets that parities allow to be alike and that are not known to be unlike. The
    order of the search differs by signature, so that a set meets other ones under each. Where
    pairs have failed before, sets get up to ``SEVERAL`` pairs at a time. Also returned is
    whether these are all the pairs of close sets, so that none is left to find.
    """
    label, size = np.unique(sets.component, return_inverse=True, return_counts=True)[1:]
    order = np.lexsort((mixed(sets.node.view(np.uint64) + sets.sig.view(np.uint64)), -size[label]))
    place = np.argsort(order)
    missing = np.full(len(order), SEVERAL if any(sets.unlike) else 1)
    found, complete = [], True
    for low in range(0, len(order), PIVOTS):
        pivots, others = order[low:low + PIVOTS], order[low + 1:]
        others = others[(label[others][:, None] != label[pivots]).any(axis=1)]
        if len(others) == 0:
            continue
        apart = np.zeros((len(others), len(pivots)), np.int64)
        for word in range(sets.parities.shape[1]):
            apart += np.bitwise_count(sets.parities[others, word][:, None] ^ sets.parities[pivots, word])
        both = sets.n[others][:, None] + sets.n[pivots]
        near = (likeness.possible(apart, sets.n[others][:, None], sets.n[pivots])
                & (place[others][:, None] > place[pivots]))
        for i in np.flatnonzero(near.any(axis=1)):
            own = others[i]
            for k in np.argsort(np.where(near[i], apart[i] / both[i], 2))[:near[i].sum()]:
                if label[own] != label[pivots[k]] and sets.node[pivots[k]] not in sets.unlike[own]:
                    found.append((pivots[k], own))
                    missing[own] -= 1
                    if missing[own] == 0:
                        complete = False
                        label[label == label[own]] = label[pivots[k]]
    return np.array(found, np.int64).reshape(-1, 2), complete


def whole_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Sets, int]]:
    """The sets of one or more whole signatures at a time, and 0.

    Of a signature whose sets take more than ``HELD_BYTES``, the first ones come by themselves,
    then again together with some of the others each time; the number says how many they are.
    """
    held, hubs = None, 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sets = Sets.of(batch) if held is None else held.and_then(Sets.of(batch))
        sets = sets.part(without_repeats(sets.sig, sets.node))
        if hubs:
            end = int(np.searchsorted(sets.sig, sets.sig[0], "right"))
            if end > hubs:
                yield sets.part(slice(0, end)), hubs
            if end == len(sets.sig):
                held = sets.part(slice(0, hubs))
                continue
            sets, hubs = sets.part(slice(end, None)), 0
        cut = int(np.searchsorted(sets.sig, sets.sig[-1], "left"))
        if cut:
            yield sets.part(slice(0, cut)), 0
        held = sets.part(slice(cut, None))
        if 400 * len(held.sig) > HELD_BYTES:
            yield held, 0
            hubs = len(held.sig)
    if held is not None and not hubs:
        yield held, 0


def joining_pairs(rows: DataFrame, likeness: Likeness) -> DataFrame:
    """Pairs ``hub`` and ``node`` of sets that may be alike, enough to join all components that are.

    ``rows`` has ``sig``, ``node``, ``n``, ``component``, ``parities`` and ``unlike``. In the result,
    ``sig`` is null where all pairs of the signature's sets are given, so that none is left to find.
    Rows without ``hub`` are sets that were not yet compared with each other.
    """
    def out(sets: Sets, pairs: np.ndarray, rest: np.ndarray, settled: bool) -> pa.RecordBatch:
        sig = pa.nulls(len(pairs), pa.int64()) if settled else pa.array(sets.sig[pairs[:, 1]])
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(sets.node[pairs[:, 0]]), pa.nulls(len(rest), pa.int64())]),
             pa.array(sets.node[np.concatenate([pairs[:, 1], rest])]), pa.concat_arrays([sig, pa.array(sets.sig[rest])])],
            ["hub", "node", "sig"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for sets, hubs in whole_signatures(batches):
            if hubs:
                yield out(sets, spanning_pairs(sets, likeness)[0], np.arange(hubs, len(sets.sig)), False)
                continue
            first = np.flatnonzero(np.concatenate([[True], sets.sig[1:] != sets.sig[:-1]]))
            size = np.diff(np.append(first, len(sets.sig)))
            few = sets.part(np.repeat(size <= FEW, size))
            yield out(few, few_pairs(few, likeness), none, True)
            for k in np.flatnonzero(size > FEW):
                part = sets.part(slice(first[k], first[k] + size[k]))
                pairs, complete = spanning_pairs(part, likeness)
                yield out(part, pairs, none, complete)

    return (rows.repartition("sig").sortWithinPartitions("sig", "node")
            .mapInArrow(pair, "hub long, node long, sig long"))


# Verification

def alike(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, likeness: Likeness) -> DataFrame:
    """Those of the ``pairs`` of nodes ``a`` and ``b`` whose whole sets are alike."""
    @F.pandas_udf("boolean")
    def near(one: pd.Series, two: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        def apart(x: bytes, y: bytes) -> int:
            size = min(len(x), len(y))
            return int(np.bitwise_count(folded(x, size) ^ folded(y, size)).sum(dtype=np.int64))
        return pd.Series(likeness.possible(np.array([apart(x, y) for x, y in zip(one, two)], np.int64),
                                           n.to_numpy(), m.to_numpy()), dtype=bool)

    @F.pandas_udf("boolean")
    def linked(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([likeness.holds(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                          for x, y in zip(one, two)], dtype=bool)

    def sides(table: DataFrame, *columns: str) -> list[DataFrame]:
        return [table.select(F.col("node").alias(s), *(F.col(c).alias(f"_{c}_{s}") for c in columns)) for s in "ab"]

    one, two = sides(nodes, "parities", "n_shingles")
    pairs = saved(pairs.join(one, "a").join(two, "b")
                  .filter(near("_parities_a", "_parities_b", "_n_shingles_a", "_n_shingles_b")).select("a", "b"), "near-pairs")
    wanted = nodes.join(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), "node", "left_semi")
    one, two = sides(token_sets(docs, wanted, likeness), "tokens")
    return saved(pairs.join(one, "a").join(two, "b").filter(linked("_tokens_a", "_tokens_b")).select("a", "b"),
                 "near-duplicate-links")


def joined_components(components: DataFrame, new: DataFrame) -> DataFrame:
    """``components`` after the links ``new`` have joined some of them.

    Only the components that a new link touches are linked anew, not all their members.
    """
    def side(name: str) -> DataFrame:
        return components.select(F.col("node").alias(name), F.col("component").alias(f"_{name}"))

    between = (new.join(side("a"), "a", "left").join(side("b"), "b", "left")
               .select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")))
    found = saved(connected_components(between), "joined-components")
    # A node without links so far is a component of its own.
    known = components.union(found.select("node", F.col("node").alias("component"))).distinct()
    roots = found.select(F.col("node").alias("component"), F.col("component").alias("_root"))
    return known.join(roots, "component", "left").select("node", F.coalesce("_root", "component").alias("component"))


def still_apart(rows: DataFrame, components: DataFrame) -> DataFrame:
    """The ``rows`` under signatures that hold more than one component, each with its own."""
    rows = rows.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = (rows.groupBy("sig").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("sig"))
    return rows.join(apart, "sig", "left_semi")


def near_duplicate_groups(docs: DataFrame, likeness: Likeness, index: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``group`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of a group. Texts without words have no group.
    ``index`` gives the rows ``sig``, ``node`` and set size ``n`` of the signatures of all texts.
    """
    members = saved(sized_sets(docs, likeness), "shingle-sets")
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    nodes = saved(members.filter("doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parities").alias("parities")),
        "distinct-sets")

    def pairs(step: DataFrame) -> DataFrame:
        return step.filter("hub IS NOT NULL").select(
            F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"), "sig")

    step = saved(paired_with_first(index(docs), likeness), "first-pairs")
    new = alike(pairs(step).select("a", "b").distinct(), docs, nodes, likeness)
    components = saved(connected_components(new), "near-duplicates")
    rest = still_apart(step.filter("sig IS NOT NULL").select("sig", "node", "n"), components)
    rows = saved(rest.join(nodes.select("node", short_parities("parities").alias("parities")), "node")
                 .withColumn("unlike", F.lit(None).cast("array<long>")), "open-signatures")
    unlike = None
    while not rows.isEmpty():
        step = saved(joining_pairs(rows, likeness), "joining-pairs")
        if step.isEmpty():
            break
        new = alike(pairs(step).select("a", "b").distinct(), docs, nodes, likeness)
        if not new.isEmpty():
            components = saved(joined_components(components, new), "near-duplicates")
        failed = saved(pairs(step).filter("sig IS NOT NULL").join(new, ["a", "b"], "left_anti"), "failed-pairs")
        known = failed.select("a", "b").union(failed.select("b", "a")).distinct()
        unlike = saved(known if unlike is None else unlike.union(known).distinct(), "unlike-sets")
        later = step.filter("hub IS NULL").select("sig", "node").join(failed, "sig", "left_anti")
        again = rows.join(failed, "sig", "left_semi").union(rows.join(later, ["sig", "node"], "left_semi").select(*rows.columns))
        rows = saved(again.drop("unlike", "component").join(components, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")).join(
            unlike.groupBy(F.col("a").alias("node")).agg(F.collect_set("b").alias("unlike")), "node", "left"), "open-signatures")
    labelled = members.join(components, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("group"))
    smallest = labelled.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "group", "left").select(
        "doc_id", "text_hash", "n_shingles", "group",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of its ``groups``, the one with the smallest ``doc_id``, with all columns unchanged.

    Texts that share the smallest ``doc_id`` are told apart by ``text_hash``. Texts without
    words are kept, and so are rows without ``doc_id``; repeated rows are kept once.
    """
    key = ["doc_id", "text_hash"]
    groups = saved(groups.filter("doc_id IS NOT NULL").groupBy(*key, "group").agg(F.count(F.lit(1)).alias("copies")),
                   "near-duplicate-rows")
    first = groups.filter("group IS NOT NULL").groupBy("group").agg(F.min(F.struct(*key)).alias("_first"))
    others = saved(groups.join(first, "group").filter(F.struct(*key) != F.col("_first")).select(*key), "near-copies")
    repeated = saved(groups.filter("copies > 1").select(*key).join(others, key, "left_anti"), "repeated-rows")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("_row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    kept = rows.join(others.union(repeated), key, "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, key, "left_semi").groupBy(*key).agg(F.first("_row").alias("_row")))
    return kept.select("_row.*")
