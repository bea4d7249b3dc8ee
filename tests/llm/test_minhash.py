"""SuperMinHash signatures and the groups that they lead to."""

import numpy as np

from tests.llm.test_ngram_join import brute_force, corpus
from turnolog.llm import minhash


def one_by_one(tokens, size):
    """The signature of a set, each element bidding for all places in turn."""
    from turnolog.llm.arrow_text import STEP, mixed

    places = [2**64 - 1] * size
    for seed in mixed(tokens):
        order = list(range(size))
        for step in range(size):
            draw = int(mixed(np.array([seed + np.uint64(step + 1) * STEP]))[0])
            pick = step + ((draw % 2**32) * (size - step) >> 32)
            order[step], order[pick] = order[pick], order[step]
            places[order[step]] = min(places[order[step]], step << 32 | draw >> 32)
    return places


def test_early_stopping_changes_no_signature(monkeypatch):
    pick = np.random.default_rng(1)
    sets = [pick.integers(0, 2**58, n, np.uint64) for n in (0, 1, 2, 3, 7, 16, 40, 150, 0)]
    with np.errstate(over="ignore"):
        expected = [one_by_one(s, 16) for s in sets]
    assert minhash.minhashes(sets, 16).tolist() == expected
    monkeypatch.setattr(minhash, "ELEMENTS_AT_ONCE", 10)
    assert minhash.minhashes(sets, 16).tolist() == expected


def test_equal_places_estimate_the_similarity():
    pick = np.random.default_rng(2)
    for n in (12, 60, 3_000):
        found = []
        for _ in range(60):
            tokens = pick.integers(0, 2**58, n, np.uint64)
            one, two = minhash.minhashes([tokens[:n * 3 // 4], tokens[n // 4:]])
            found.append((one == two).mean())
        assert abs(np.mean(found) - 0.5) < 0.03 and np.std(found) < 0.05


def test_groups_match_all_pairs(spark):
    rows = corpus(11)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = minhash.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert {tuple(r) for r in found} == brute_force(rows, 4, 80)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicate_groups(docs).collect() == minhash.keep_one_of_each_group(docs).collect() == []
