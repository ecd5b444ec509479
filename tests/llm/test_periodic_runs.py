"""Runs of repeated words against a plain search, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matchsheet.llm import periodic_runs


def plain_runs(words):
    """Every run by trying each period at each place."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and not any(q % p == 0 and all(words[x] == words[x + p] for x in range(i, j + q - p)) for p in range(1, q)):
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=19), st.integers(1, 9)), max_size=7))
def test_runs_of_random_repetitions(blocks):
    words = [w for block, times in blocks for w in block * times]
    assert periodic_runs.runs_of(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_long_periods_and_runs_inside_runs():
    pick = random.Random(5)
    inner = [0] * 40 + [pick.randrange(3) for _ in range(90)] + [1, 2] * 30
    words = [pick.randrange(50) for _ in range(77)] + inner * 5 + inner[:31] + [9, 9, 9] + [pick.randrange(2) for _ in range(300)]
    assert periodic_runs.runs_of(np.array(words, dtype=np.int64)) == plain_runs(words)
    assert any(q == len(inner) for *_, q in plain_runs(words))


def test_documents_keep_their_columns_and_first_periods(spark):
    again = "so it goes " * 4
    texts = [None, "", " \n", f"Well, {again}then", again, "a a a a a", "a\ta\na a a a b", "a\x1ca " * 6, "é é " * 7, "x " * 50000, again]
    rows = [(i % 10, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.find_runs(docs).collect()]
    assert got == [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [(1, 12, 3)], "Well, so it goes then"), (4, [(0, 12, 3)], "so it goes"),
        (5, [], "a a a a a"), (6, [(0, 6, 1)], "a b"), (7, [(0, 6, 1)], "a\x1ca"), (8, [(0, 7, 1)], "é é"), (9, [(0, 50000, 1)], "x"),
        (0, [(0, 12, 3)], "so it goes")]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
