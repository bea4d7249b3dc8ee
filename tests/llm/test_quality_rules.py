"""Measures against a plain Python count, and cutoffs that follow each group."""

import re
from collections import Counter

from turnolog.llm import quality_rules as q

COLUMNS = "doc_id long, text string, lang string, source string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    run = "one two three four five six seven eight nine"
    texts = [None, "", " \n\t ", "a", "é ü b\x0bc\x1cd", "a b c d e f g h", f"{run} {run}", f"{run} x {run} y {run}",
             "x " * 60, "w # * $ % & | < > ~", "same\nsame\n\nsame \nother\r\nother\r\n", "long " * 3000 + run,
             " lead and trail ", "a b c d e f g h a b c d e f g h i", "\U0001f600 smile|"]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in q.measured(spark.createDataFrame(rows, COLUMNS)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == counts(text), text


def corpus():
    """Made-up texts: source ``code`` normally holds symbols, source ``prose`` does not."""
    rows = []
    for i in range(300):
        words = [f"w{i}x{k}" for k in range(40)]
        rows.append((2 * i, " ".join(words), "en", "prose"))
        rows.append((2 * i + 1, " ".join(w + "#%" for w in words), "en", "code"))
    return rows


def test_cutoffs_follow_the_group(spark):
    symbols = " ".join(f"odd{k}#%" for k in range(40))
    odd = [(9001, symbols, "en", "prose"), (9002, symbols + " x", "en", "code"), (9003, None, None, None),
           (9004, "too short", "en", "prose")]
    docs = spark.createDataFrame(corpus() + odd, COLUMNS)
    measures = q.measured(docs)
    kept = {r.doc_id: r.kept for r in q.judged(measures, q.adaptive_cutoffs(measures)).collect()}
    assert [kept[i] for i in (9001, 9002, 9003, 9004)] == [False, True, False, False]
    assert all(kept[i] for i in range(600))


def test_filter_keeps_columns_and_repeated_rows(spark):
    rows = [(*r, 7, True) for r in corpus()[:40]]
    docs = spark.createDataFrame(rows + rows[:2], COLUMNS + ", n_words int, kept boolean")
    out = q.keep_good_documents(docs)
    assert out.columns == docs.columns and out.schema == docs.schema
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.collect()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert q.keep_good_documents(docs).collect() == []


def test_verdicts_change_gradually_with_the_size_of_a_group(spark):
    def highest(n):
        rows = [(i, " ".join(f"w{i}x{k}#%" for k in range(40)), "en", "code") for i in range(n)] + corpus()[::2]
        cutoffs = q.adaptive_cutoffs(q.measured(spark.createDataFrame(rows, COLUMNS + ""))).collect()
        return next(r.max_symbol_ratio for r in cutoffs if r.source == "code")

    found = [highest(n) for n in (5, 199, 201)]
    assert found[0] < found[1] and abs(found[1] - found[2]) < 0.01


def test_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s", 5)], COLUMNS + ", N_Words int")
    assert "N_Words" not in q.measured(docs).columns and q.keep_good_documents(docs).columns == docs.columns
