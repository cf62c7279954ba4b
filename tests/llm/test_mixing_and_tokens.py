"""Source mixing and token files: budgets, exact round trips and odd rows."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roastery.llm import mixing, token_files
from roastery.llm.elias_fano import EliasFano

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(w for s, w in weight.items() if s not in capped)
        share = {s: most * sizes[s] if s in capped else left * w / free for s, w in weight.items()}
        over = {s for s in sizes if s not in capped and share[s] > most * sizes[s]}
        if not over:
            return share
        capped |= over


def test_mix_meets_targets(documents, rows, folder):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(WORD.findall(r.text or ""))
    targets = plain_targets(sizes)
    found = mixing.mix_sources(documents, folder).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in rows)
    source = {r.doc_id: r.source for r in rows}
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) <= max(2, 0.01 * target)
    again = mixing.mix_sources(documents, folder + "2").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_mixed_documents_repeat_rows(documents, folder):
    mixed = mixing.mixed_documents(documents, folder)
    assert mixed.columns == documents.columns
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) > 1


def test_rows_without_or_with_shared_ids_are_mixed_one_by_one(spark, folder):
    rows = [(None, f"word{i} " * (1 + i % 20), "a") for i in range(300)] + [(1, "same text", "b")] * 40 + [(2, "other " * 9, "b")] * 100
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = Counter()
    for r in mixing.mixed_documents(docs, folder).collect():
        words[r.source] += len(r.text.split())
    targets = {r.target: r.source_size for r in mixing.mix_sources(docs, folder + "2").select("target", "source_size").distinct().collect()}
    assert sorted(words.values()) == pytest.approx(sorted(targets), rel=0.05)


def test_long_words_are_not_remembered():
    from roastery.llm.tokenizer import WordEncoder

    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert encoder.ids("short " + "x" * 10_000) and set(encoder) == {b"short"}


def test_mix_of_nothing(documents, folder):
    assert mixing.mix_sources(documents.limit(0), folder).count() == 0


@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 5)), min_size=1, max_size=6, unique_by=lambda x: x[0]), st.integers(0, 120))
def test_knapsack_finds_the_best_sum(lengths, budget):
    size, n = map(list, zip(*lengths))
    sums = {0}
    for s, k in lengths:
        sums = {a + s * i for a in sums for i in range(k + 1)}
    chosen = mixing.knapsack(size, n, budget)
    times = Counter()
    for i, k in chosen:
        times[i] += k
    assert all(times[i] <= n[i] for i in times)
    assert sum(size[i] * k for i, k in times.items()) == max(s for s in sums if s <= budget)


@given(st.lists(st.integers(0, 1 << 44), max_size=1500))
def test_elias_fano_round_trip(values):
    values.sort()
    coded, _ = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert coded.decode().tolist() == values
    assert all(coded.select(i) == values[i] for i in range(0, len(values), 7))


def test_token_files_hold_the_tokenizer_ids(documents, rows, folder):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for r in sorted(rows, key=lambda r: (r.doc_id, r.text or "")):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    manifest = token_files.write_token_files(documents, folder, path, 1, file_tokens=20_000)
    assert manifest.count() > 4
    assert sorted(map(tuple, token_files.read_token_files(manifest).collect())) == expected
    file = token_files.TokenFile(manifest.first().file)
    for i, (_, _, ids) in enumerate(file.documents()):
        assert file.ids(i).tolist() == ids.tolist() if i % 9 == 0 else True


def test_token_files_of_rows_without_id(spark, folder):
    docs = spark.createDataFrame([(None, "b"), (None, None), (-5, "a"), (3, "c")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = token_files.read_token_files(token_files.write_token_files(docs, folder, path, 1)).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -5, 3] and found[0].n_tokens == 1
    none = token_files.write_token_files(docs.limit(0), folder + "2", path, 1)
    assert token_files.read_token_files(none).count() == 0


def test_rare_lengths_get_their_share():
    lengths = pd.DataFrame({"source": "a", "size": range(1, 2001), "n": 1, "budget": 1_000_500})
    fitted = mixing.fit_counts(lengths)
    assert (fitted["size"] * fitted["take"]).sum() == 1_000_500 and fitted["take"].between(0, fitted.n).all()
    assert 45 <= fitted[fitted["size"] > 1900]["take"].sum() <= 55
