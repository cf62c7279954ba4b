"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from roastery.llm import spelling
from roastery.llm.fm_index import WordIndex


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(n):
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=50), st.lists(st.text("abz", min_size=1, max_size=7), max_size=9))
def test_index_finds_one_difference_before_the_last_half(words, others):
    words = sorted(words)
    queries = words + others
    found = {(queries[q], words[w]) for q, w in zip(*WordIndex(words).one_off(queries))}
    alike = lambda q, w: w.endswith(q[len(q) - len(q) // 2 :]) and len(w) >= len(q) and one_letter_apart(q, w)
    assert found == {(q, w) for q in queries for w in words if alike(q, w)}


def test_variants_equal_comparing_all_pairs(spark, folder, monkeypatch):
    """Made-up words, dense enough for chains of forms and ties, over many small indexes."""
    monkeypatch.setattr(spelling, "INDEX_WORDS", 100)
    rng = random.Random(4)
    words = {"".join(rng.choice("abcö") for _ in range(rng.randint(3, 7))) for _ in range(900)}
    n = {w: 3 ** rng.randint(0, 12) for w in words} | {"x" * 3000: 5, "x" * 3001: 10}
    table = spark.createDataFrame([*n.items(), (None, 4), ("", 4)], "word string, n long")
    found = [tuple(r) for r in spelling.group_variants(table, folder).collect()]
    assert len(found) == len(n) and set(found) == plain_variants(n)
    assert any(root not in (word, form) for word, form, root, *_ in found)


def test_vocabulary_of_odd_texts(documents, rows, folder):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    n = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lower(r.text)))
    n = {w: c for w, c in n.items() if c >= 3 and len(w) >= 5}
    words = spelling.vocabulary(documents)
    assert {tuple(r) for r in words.collect()} == set(n.items())
    assert {tuple(r) for r in spelling.group_variants(words, folder).collect()} == plain_variants(n)


def test_no_words(documents, folder):
    assert spelling.group_variants(spelling.vocabulary(documents.limit(0)), folder).count() == 0
