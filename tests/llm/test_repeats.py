"""Repeated passages and lines against a plain scan in document order."""

import random

import pytest

from turnolog.llm import line_dedup, substring_dedup


def plain(rows, window, items, rejoin, alone=lambda part, parts: False):
    """Mark every window, and item that counts alone, that was seen before; documents come in the order of their ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        parts = items(text or "")
        gone = set()
        for i in range(len(parts) - window + 1):
            key = tuple(parts[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        for i, part in enumerate(parts):
            if alone(part, parts):
                if part in seen:
                    gone.add(i)
                seen.add(part)
        out[doc_id] = (rejoin(text or "", [k not in gone for k in range(len(parts))]), len(parts), len(gone))
    return out


def words(text):
    return [w.decode() for w in text.encode().split()]


def kept_words(text, keep):
    return " ".join(w for w, k in zip(words(text), keep) if k)


def lines(text):
    return [x for x in text.split("\n") if words(x)]


def kept_lines(text, keep):
    kept = iter(keep)
    return "\n".join(x for x in text.split("\n") if not words(x) or next(kept))


def line_alone(line, all_lines):
    return len(words(line)) >= 20 or len(all_lines) == 1


def corpus(seed):
    """Made-up texts that share passages of 15 to 60 words at any distance from their start."""
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(500)]

    def some(n):
        return [pick.choice(vocabulary) for _ in range(n)]

    shared = [some(pick.randrange(15, 60)) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = [pick.choice([some(pick.randrange(0, 40)), pick.choice(shared), pick.choice(shared)[3:]])
                 for _ in range(pick.randrange(0, 5))]
        texts.append("".join(w + pick.choice([" ", " ", " ", "\n"]) for part in parts for w in part))
    texts += [None, "", "\n\n", "x " * 50, "same\nrun\n\nsame\nrun", "é " * 19, "é " * 20, "a\tb\x0bc " * 20, texts[0], texts[1]]
    ids = pick.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_plain_scan(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.kept_text, r.n_items, r.n_removed)
           for r in substring_dedup.without_repeated_passages(docs).collect()}
    assert got == plain(rows, 20, words, kept_words)


def test_lines_match_plain_scan(spark):
    pick = random.Random(4)
    long = [" ".join(pick.choice("abcdefgh") for _ in range(n)) for n in (19, 20, 21, 60)]
    rows = corpus(3) + [(2000 + i, "\n".join(pick.choice([*"abcdefgh ", *long]) for _ in range(12))) for i in range(60)]
    rows += [(3000 + i, pick.choice(["a", "b\n", "\n one line", long[0], long[1]])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.kept_text, r.n_items, r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == plain(rows, line_dedup.RUN_LINES, lines, kept_lines, line_alone)


def test_single_lines_that_repeat(spark):
    long = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"one\n{long}\ntwo\nshort"), (2, f"three\n{long}\nfour"), (3, "short\nfive"), (4, "whole text"),
            (5, "whole text")]
    out = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.kept_text for r in out.collect()} == {
        1: rows[0][1], 2: "three\nfour", 3: "short\nfive", 4: "whole text", 5: ""}


def test_long_lines_without_spaces(spark):
    # A made-up line of 400 characters in a script that sets no spaces, and a short one.
    line, short = "".join(chr(0x4E00 + 7 * k) for k in range(400)), "\u4e00\u4e8c\u4e09"
    rows = [(1, f"one\n{line}\n{short}\ntwo"), (2, f"three\n{line}\nfour\n{short}")]
    out = line_dedup.without_repeated_lines(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, N_Removed int"))
    assert {r.doc_id: r.kept_text for r in out.collect()} == {1: rows[0][1], 2: f"three\nfour\n{short}"}


def test_every_distance_is_covered():
    period, cover = substring_dedup.PERIOD, substring_dedup.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(1, text, 3), (1, text, 3), (None, text, 4), (2, text, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    out = substring_dedup.without_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "kept_text", "n_items", "n_removed"]
    assert sorted((str(r.doc_id), r.n_removed) for r in out.collect()) == [("1", 0), ("1", 0), ("2", 25), ("None", 0)]
    assert substring_dedup.without_repeated_passages(docs.limit(0)).collect() == []


def test_passages_of_words_with_balanced_patterns(spark):
    # Two made-up words of 1,024 letters whose polynomials modulo 2**64 are equal.
    one = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    two = one.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{two} {rest}")], "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.without_repeated_passages(docs).collect()] == [0, 0]
