"""Runs of repeated words against a brute-force search."""

import random

from tests.llm.corpus import frame, rows
from tillflow.llm.periodic_runs import collapse_runs, word_runs


def brute_runs(words):
    """All maximal runs, by comparing at every lag and keeping each stretch at its smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def brute_collapse(words, runs):
    dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
    return [w for i, w in enumerate(words) if i not in dropped]


def test_runs_match_brute_force_on_random_words():
    rng = random.Random(5)
    some = 0
    for case in range(1500):
        letters = "abcdefghij"[:rng.randint(1, 10)]
        words = []
        while len(words) < rng.randint(0, 90):
            block = [rng.choice(letters).encode() for _ in range(rng.randint(1, 9))]
            words += block * rng.choice([1, 1, 3, 4, 5, 7])
        got = word_runs(words)
        assert got == brute_runs(words), words
        some += bool(got)
    assert some > 500


def test_collapsed_texts_match_brute_force(spark):
    odd = [(900, "a " * 9, None, None, 0), (901, "x\ty\nx y x\x0by x y end", "en", "a", 1), (None, "no no no no no no", "en", "a", 1),
           (902, "no no no no no", "en", "a", 1), (903, "é é é é é é é é é é é é", "en", "a", 1), (901, "x\ty\nx y x\x0by x y end", "en", "a", 1)]
    data = rows() + odd
    got = collapse_runs(frame(spark, data)).collect()
    assert len(got) == len(data)
    expected = []
    for doc_id, text, *_ in data:
        words = (text or "").encode().split()
        runs = brute_runs(words) if len(words) < 4000 or len(set(words)) > 1 else [(0, len(words), 1)]
        expected.append((doc_id, runs, b" ".join(brute_collapse(words, runs)).decode()))
    key = lambda r: (r[0] is None, r[0], r[1], r[2])
    assert sorted([(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got], key=key) == sorted(expected, key=key)


def test_long_texts_of_few_words_finish():
    assert word_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    rng = random.Random(1)
    block = [b"%d" % rng.randint(0, 50_000) for _ in range(30_000)]
    assert (0, 150_000, 30_000) in word_runs(block * 5)


def test_empty_table_and_clashing_columns(spark):
    assert collapse_runs(frame(spark, [])).collect() == []
    clash = frame(spark, [(1, "b b b b b b", "en", "a", 1)]).selectExpr("*", "7 runs", "8 collapsed", "9 start")
    row = collapse_runs(clash).first()
    assert (row.collapsed, row.start, len(row.runs)) == ("b", 9, 1)
