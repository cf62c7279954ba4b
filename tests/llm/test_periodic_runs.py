"""Periodic runs against testing every place with every period."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roastery.llm.periodic_runs import collapse_runs, find_runs, numbered


def plain_runs(words):
    """Every period at every place; a stretch counts with its smallest period only."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.integers(1, 9)), max_size=6))
def test_runs_equal_testing_every_place(parts):
    words = [w for part, times in parts for w in part * times]
    assert find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_long_periods_and_runs_inside_runs():
    rng = random.Random(5)
    for period in (5, 8, 9, 31, 32, 33, 100, 500):
        unit = [rng.randrange(1000) for _ in range(period)]
        inner = [7, 8] * 5
        words = [1, 2, 3] + (unit + inner) * 4 + unit[: period // 2] + [4, 5]
        assert find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_texts_with_nulls_and_odd_spaces(documents, rows):
    found = collapse_runs(documents.withColumn("runs", documents.doc_id))
    assert set(found.columns) == {*documents.columns, "runs", "collapsed"}
    found = found.select("doc_id", "text", "runs", "collapsed").collect()
    assert len(found) == len(rows) and any(r.runs for r in found)
    for r in found:
        words = (r.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 2500 else [tuple(x) for x in r.runs]
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_no_documents(documents):
    assert collapse_runs(documents.limit(0)).count() == 0


def test_equal_words_have_equal_numbers():
    assert numbered([b"a", b"b", b"a"]).tolist() == [0, 1, 0]
