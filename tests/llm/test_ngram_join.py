"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from turnolog.llm import near_groups, ngram_join as j


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, words=5, percent=75):
    sets, group = [shingles(t, words) for _, t in rows], [i for i, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {(i, len(s), g) for (i, _), s, g in zip(rows, sets, group)}


def corpus(seed):
    """Made-up texts: near copies of near copies, a passage that most texts share, and odd rows."""
    pick = random.Random(seed)
    words = [f"w{k}" for k in range(3000)]
    passage = [pick.choice(words) for _ in range(40)]
    texts = []
    for _ in range(30):
        base = [pick.choice(words) for _ in range(pick.choice([3, 6, 9, 20, 60, 200]))]
        if pick.random() < 0.6:
            base = passage + base
        for _ in range(pick.choice([1, 2, 3, 12])):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(pick.choice([0, 1, 1, 2, len(base) // 20])):
                base[pick.randrange(len(base))] = pick.choice(words)
    texts += [None, "", " \n", "A b C", "a B c", "a b c d e", "a b c d e f", "a b c d e f g h i", "b c d e f g h i"]
    pick.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("frequent", [5, 2, 0])
def test_groups_match_all_pairs(spark, frequent):
    rows = corpus(frequent)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = j.near_duplicate_groups(docs, frequent).select("doc_id", "n_shingles", "component_id").collect()
    assert {tuple(r) for r in found} == brute_force(rows)


def test_linked_sets_share_a_signature():
    pick = np.random.default_rng(3)
    for n in [*range(2, 40), 100, 257, 1000]:
        for frequent in (0, 1):
            classes = pick.integers(0, 3, j.COUNTERS).astype(np.uint8)
            one = np.unique(pick.integers(0, 2**58, n, np.uint64))
            lost = int(n - np.ceil(0.75 * n))
            two = np.sort(pick.permutation(one)[lost:])
            if len(two) > 1 or n == 2:
                shared = np.intersect1d(j.signatures(one, classes, frequent), j.signatures(two, classes, frequent))
                assert len(shared), (n, frequent)


def test_empty_table(spark):
    assert j.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_folded_parities_equal_those_of_fewer_buckets_and_never_exceed_the_difference():
    tokens = np.unique(np.random.default_rng(5).integers(0, 2**58, 9_000, np.uint64))
    one, two = tokens[:8_500], tokens[700:]
    long, short = near_groups.parities(one), near_groups.parities(one[:900])
    assert (len(long), len(short)) == (16_384 // 8, 1_024 // 8)
    odd = np.bincount((one % np.uint64(1_024)).astype(np.int64), minlength=1_024) & 1
    assert near_groups.folded(long, 128).tobytes() == np.packbits(odd).tobytes()
    apart = np.bitwise_count(near_groups.folded(long, 2_048) ^ near_groups.folded(near_groups.parities(two), 2_048)).sum()
    assert 0 < apart <= len(np.setxor1d(one, two))


def test_new_links_join_whole_components(spark):
    known = spark.createDataFrame([(1, 1), (4, 1), (2, 2), (3, 2), (7, 7), (9, 7)], "node long, component long")
    new = spark.createDataFrame([(3, 4), (5, 9), (10, 11)], "a long, b long")
    found = {tuple(r) for r in near_groups.joined_components(known, new).collect()}
    assert found == {(1, 1), (4, 1), (2, 1), (3, 1), (7, 5), (9, 5), (5, 5), (10, 10), (11, 10)}


def near_copies(pick, n, base, changes):
    """``n`` made-up versions of the words ``base`` with up to ``changes`` other words each."""
    for _ in range(n):
        words = list(base)
        for _ in range(pick.randrange(changes + 1)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
        yield " ".join(words)


@pytest.mark.parametrize("held_bytes", [near_groups.HELD_BYTES, 4_000])
def test_large_group_of_near_copies_that_are_partly_alike(spark, monkeypatch, held_bytes):
    monkeypatch.setattr(near_groups, "HELD_BYTES", held_bytes)
    pick = random.Random(7)
    base = [f"w{k}" for k in range(90)]
    rows = list(enumerate(near_copies(pick, 260, base, 7)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = j.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert {tuple(r) for r in found} == brute_force(rows)


def test_spanning_pairs_join_what_all_pairs_join():
    pick = np.random.default_rng(2)
    base = pick.integers(0, 2**58, 100, np.uint64)
    sets = []
    for _ in range(60):
        kept = base[pick.random(100) < 0.93]
        sets.append(np.unique(np.concatenate([kept, pick.integers(0, 2**58, int(pick.integers(0, 25)), np.uint64)])))
    unlike = np.empty(60, object)
    unlike[:] = [{b for b in range(60) if not j.ALIKE.holds(sets[a], sets[b])} for a in range(60)]
    bits = np.stack([near_groups.folded(near_groups.parities(s), near_groups.PARITIES // 8) for s in sets])
    table = near_groups.Sets(np.zeros(60, np.int64), np.arange(60), np.array([len(s) for s in sets]), np.arange(60), bits, unlike)
    pairs, _ = near_groups.spanning_pairs(table, j.ALIKE)
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if j.ALIKE.holds(sets[a], sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    joined = list(range(60))
    for a, b in pairs:
        assert j.ALIKE.holds(sets[a], sets[b])
        joined = [joined[b] if g == joined[a] else g for g in joined]
    assert len({*zip(group, joined)}) == len({*group}) == len({*joined}) > 1


def test_words_that_differ_in_a_balanced_pattern_are_not_alike(spark):
    # Two made-up words of 1,024 letters whose polynomials modulo 2**64 are equal.
    one = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    two = one.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, f"p q {one} r s"), (2, f"p q {two} r s")], "doc_id long, text string")
    assert {r["component_id"] for r in j.near_duplicate_groups(docs).collect()} == {1, 2}


def test_one_row_of_each_group_stays(spark):
    words = [f"w{k}" for k in range(60)]
    near, other = " ".join(words), " ".join([*words[:-1], "x"])
    rows = [(4, near, 1), (4, near, 1), (4, "a text of its own with some words", 2), (7, other, 3), (8, "", 4), (9, None, 5),
            (None, near, 6), (11, "a text of its own with some words", 7), (12, "once and again", 8), (12, "once and again", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `Text_Hash x` int")
    kept = j.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r[2] for r in kept.collect()) == [1, 2, 4, 5, 6, 8]
