"""SimHash groups against comparing all pairs."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from roastery.llm import simhash
from roastery.llm.bk_tree import BKTree
from roastery.llm.components import connected_components


def groups_of(nodes, links):
    root = {n: n for n in nodes}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_all_pairs(documents, rows, folder):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    group = groups_of(sorted(prints), links)
    found = simhash.link_near_duplicates(documents, folder)
    assert set(documents.columns) < set(found.columns)
    found = found.select("doc_id", "fingerprint", "component_id").collect()
    assert len(found) == len(rows) and len(set(group.values())) < len(group)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(d, f"{p:016x}", group[d]) for d, p in prints.items()}


def bits_apart(a, b):
    return ((a ^ b) % (1 << 64)).bit_count()


# Few free bits, the sign among them, so that many prints are near each other.
SIGNED = st.builds(lambda low, top, sign: low | top << 56 if sign else (low | top << 56) - (1 << 63), st.integers(0, 255), st.integers(0, 15), st.booleans())


@given(st.lists(SIGNED, unique=True, min_size=1, max_size=60), st.integers(0, 3))
def test_tree_links_connect_all_neighbours(prints, radius):
    near = [(a, b) for a, b in combinations(prints, 2) if bits_apart(a, b) <= radius]
    links = list(BKTree(prints).links(radius))
    assert all(bits_apart(a, b) <= radius for a, b in links) and len(links) < len(prints)
    assert groups_of(prints, links) == groups_of(prints, near)


def test_planted_near_prints_are_all_linked(spark, folder):
    """Thousands of signed 64-bit prints, each with a copy up to four bits away."""
    rng = random.Random(7)
    signed = lambda p: p - (p >> 63 << 64)
    near = []
    for _ in range(3000):
        first = rng.getrandbits(64)
        near.append((signed(first), signed(first ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))))
    prints = spark.createDataFrame([(p,) for p in {p for pair in near for p in pair}], "print long")
    links = [(r.a, r.b) for r in simhash.near_links(prints, 4).collect()]
    assert all(bits_apart(a, b) <= 4 for a, b in links)
    root = groups_of({p for pair in near for p in pair}, links)
    assert all(root[a] == root[b] for a, b in near)


def test_every_near_pair_shares_a_part():
    rng = random.Random(1)
    masks = [m % (1 << 64) for m in simhash.shares(4)]
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not flips & m for m in masks)


def test_components_of_long_chains_and_stars(spark, folder):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(300)] + [(-5, 7), (3, 3)]
    nodes = {n for link in links for n in link}
    found = connected_components(spark.createDataFrame(links, "a long, b long"), folder).collect()
    assert {r.node: r.root for r in found} == groups_of(sorted(nodes), links) and len(found) == len(nodes)


def test_no_documents(documents, folder):
    assert simhash.link_near_duplicates(documents.limit(0), folder).count() == 0
