"""Repeated passages against comparing every window."""

import random
from collections import Counter

import pytest

from roastery.llm import substrings


def plain_removal(rows, window=13):
    first, expected = {}, []
    words = {i: (r[1] or "").encode().split() for i, r in enumerate(rows)}
    starts = lambda w: range(len(w) - window + 1)
    for i, r in enumerate(rows):
        for s in starts(words[i]) if r[0] is not None else ():
            key = tuple(words[i][s : s + window])
            first[key] = min(first.get(key, r[0]), r[0])
    for i, r in enumerate(rows):
        w, gone = words[i], set()
        for s in starts(w) if r[0] is not None else ():
            if first[tuple(w[s : s + window])] < r[0]:
                gone |= set(range(s, s + window))
        expected.append((r[0], len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return expected


@pytest.mark.parametrize("tree_suffixes", [substrings.TREE_SUFFIXES, 2])
def test_removed_words_equal_comparing_every_window(spark, documents, rows, tree_suffixes, monkeypatch):
    monkeypatch.setattr(substrings, "TREE_SUFFIXES", tree_suffixes)  # with 2, signatures are split over trees
    rng = random.Random(4)
    line = [rng.choice("abc") for _ in range(400)]  # few distinct words, so signatures tie and repeat
    made = [(20_000 + i, " ".join(line[rng.randrange(300) :][: rng.randrange(8, 80)])) for i in range(60)]
    phrase = "the same few words again " * 200  # one suffix at many places
    made += [(30_000 + i, f"{i} {phrase}{i}") for i in range(9)]
    made += [(None, rows[3].text), (None, None), (20_001, "other text under a used id " * 4)]
    expected = plain_removal([(r.doc_id, r.text) for r in rows] + made)
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    found = substrings.remove_repeats(docs).collect()
    assert sum(e[2] for e in expected) > 1000
    assert Counter(map(tuple, found)) == Counter(expected)


def test_tree_returns_the_first_document():
    tree = substrings.SuffixTree()
    assert [tree.add(list(w), d) for w, d in [("abc", 1), ("abd", 2), ("abc", 3), ("xbc", 4), ("abd", 5)]] == [1, 2, 1, 4, 2]


def test_no_documents(documents):
    assert substrings.remove_repeats(documents.limit(0)).count() == 0
