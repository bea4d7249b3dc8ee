"""Runs of repeating words against a search over all periods and starts."""

import random
import re

import numpy as np
import pytest

from turnolog.llm import periodic_runs as p


def brute_force(words):
    """Every maximal stretch with its smallest period, by trying all periods."""
    n, found = len(words), []
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(12, 2 * q):
                found.append((start, end - start + q, q))
            start = end + 1
    whole = [(s, n, q) for s, n, q in found if not any(
        t <= s and t + m >= s + n and r < q for t, m, r in found)]
    return sorted(whole, key=lambda r: (r[0], r[2]))


def texts(seed):
    """Made-up texts with nested, neighbouring and cut-off repetitions."""
    pick = random.Random(seed)
    for _ in range(60):
        words = []
        for _ in range(pick.randrange(1, 5)):
            words += [pick.choice("abcdefghijklm") for _ in range(pick.choice([0, 1, 5, 30]))]
            part = [pick.choice("abc" if pick.random() < 0.5 else "abcdefghijklm") for _ in range(pick.choice([1, 2, 3, 4, 7, 8, 9, 20, 33]))]
            if pick.random() < 0.4:
                part = part * 3 + ["x"]
            words += (part * pick.choice([2, 3, 7, 30]))[:-pick.randrange(1, 4)]
        yield words


@pytest.mark.parametrize("seed", range(4))
def test_tiles_find_what_trying_all_periods_finds(seed):
    rows = list(texts(seed)) + [["a"] * 700, ["a", "b"] * 300 + ["a"], [], ["a"] * 12, ["a"] * 11]
    ids = {w: k for k, w in enumerate(sorted({w for r in rows for w in r}))}
    values = np.random.default_rng(seed).integers(0, 2**64, len(ids), np.uint64)
    hashes = np.array([values[ids[w]] for r in rows for w in r], np.uint64)
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    found = p.joined(p.intervals(hashes, first))
    for k, words in enumerate(rows):
        own = [(a - first[k], b - a, q) for a, b, q in found if first[k] <= a < first[k + 1]]
        assert p.primitive(own, len(words)) == brute_force(words), " ".join(words)


def test_documents_with_odd_rows(spark):
    song = "one two three four five six " * 4
    rows = [(1, f"start {song}end", "x"), (1, f"start {song}end", "x"), (1, "la " * 40, "y"), (2, None, "z"), (3, " \n\t", None), (None, song, "n"),
            (4, "no word is here twice", "w"), (5, "a b c d e f g h " * 3000, "long")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, RUNS string").repartition(3)
    found = p.with_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = [tuple(r) for r in row.runs]
        assert runs == ([(0, 24_000, 8)] if len(words) == 24_000 else brute_force(words))
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 5), (2, "")], "doc_id long, text string")
    one, two = p.run_report(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 1, 1, 15, 3, 5000) and tuple(two)[:6] == (2, 0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256
    assert p.run_report(docs.limit(0)).collect() == []
