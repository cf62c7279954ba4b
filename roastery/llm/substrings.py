"""Removing passages that an earlier document has too, with suffix trees.

A passage is a window of consecutive words.  Each window has a signature: of
the short word groups in it, the one with the least hash.  Equal windows have
equal signatures, so it is enough to compare windows that share one.  They
are read from their signature to their end, and on from their start, so all
that meet in one tree begin alike: the signature is the prefix by which the
suffixes are dealt out.  A node as deep as the window that a second document
reaches is a repeat.

A suffix that a document repeats is compared once, with all its places.

Where a signature has too many suffixes for one tree, its documents are split
over several.  Windows that are new to their tree then meet again under the
longest prefix, the whole window, as digests of 128 bits.  There a window
comes from one document of each tree, however many documents have it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.text import match, small_batches, stored, to_batch, whole_text
from roastery.session import scratch_path

WINDOW = 13
SIGNATURE = 4  # words
TREE_SUFFIXES = 5_000  # suffixes with one signature that share a tree, about

PLACES = pa.list_(pa.int32())
SUFFIX = pa.struct([("prefix", pa.int64()), ("trees", pa.int32()), ("places", PLACES), ("before", pa.int32()), ("words", pa.binary())])
SUFFIX_TYPE = "array<struct<prefix: long, trees: int, places: array<int>, before: int, words: binary>>"
# Words ``start`` to ``end`` after each of ``places``; ``window`` is set where a later search decides.
SPAN = pa.schema([("doc_id", pa.int64()), ("hash", pa.int64()), ("places", PLACES), ("start", pa.int32()), ("end", pa.int32()),
                  ("window", pa.binary())])
SPAN_TYPE = "doc_id long, hash long, places array<int>, start int, end int, window binary"
CUT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def signatures(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where its signature begins, and all word groups' hashes."""
    n = len(words) - SIGNATURE + 1
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    groups = each[:n].copy()
    for i in range(1, SIGNATURE):
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + each[i : i + n]
    groups ^= groups >> np.uint64(32)
    groups *= np.uint64(0xD6E8FEB86659FD93)
    inside = np.lib.stride_tricks.sliding_window_view(groups, window - SIGNATURE + 1)
    return inside.argmin(axis=1) + np.arange(len(inside)), groups.view(np.int64)


class SuffixTree:
    """A tree of word sequences of one length, each with the first document that has it.

    A sequence is spelled out only as far as it takes to tell it from the
    others; the rest of its words is the label of its last edge.
    """

    def __init__(self):
        self.root: dict = {}

    def add(self, words: list[bytes], doc_id: int) -> int:
        """Add a sequence and return the first document that has all of it."""
        node = self.root
        for depth, word in enumerate(words, 1):
            below = node.get(word)
            if below is None:
                node[word] = (words[depth:], doc_id)
                return doc_id
            if isinstance(below, tuple):
                rest, first = below
                if rest == words[depth:]:
                    return first
                below = node[word] = {rest[0]: (rest[1:], first)}
            node = below
        raise ValueError("a tree holds sequences of one length")


def repeats(rows: Iterator[tuple], window: int) -> Iterator[list]:
    """Spans of words that an earlier document has.  Rows of a tree come together, in doc_id order.

    If a prefix has several trees, also the windows that are new to this one,
    with their digests.
    """
    for _, group in groupby(rows, lambda r: r[:2]):
        at_place: dict[int, SuffixTree] = {}
        for _, _, trees, doc_id, text_hash, places, before, line in group:
            words, span = line.split(b" "), None
            for i in range(len(words) - window + 1):
                at = before - i  # of the signature in this window
                path = words[before : i + window] + words[i:before]
                if at_place.setdefault(at, SuffixTree()).add(path, doc_id) < doc_id:
                    if span and span[4] >= i:
                        span[4] = i + window
                    else:
                        if span:
                            yield span
                        span = [doc_id, text_hash, places, i, i + window, None]
                elif trees > 1:
                    yield [doc_id, text_hash, places, i, i + window, xxhash.xxh3_128_digest(b" ".join(words[i : i + window]))]
            if span:
                yield span


def signatures_of(window: int) -> Callable[[Column], Column]:
    """A column function: the signatures of a text, each with the number of suffixes that begin with it."""

    def batch(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            places, groups = signatures(text.encode().split(), window)
            found.append(np.unique(groups[np.unique(places)], return_counts=True))
        ends = np.cumsum([0, *(len(each) for each, _ in found)], dtype=np.int32)
        each, suffixes = (np.concatenate([f[i] for f in found] or [[]]).astype(np.int64) for i in (0, 1))
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([each, suffixes], ["signature", "suffixes"]))

    return F.arrow_udf(batch, "array<struct<signature: long, suffixes: long>>")


def suffixes_of(window: int) -> Callable[[Column, Column, Column], Column]:
    """A column function: the suffixes of a text to compare, given its signatures shared with other documents.

    Signatures that need several trees come with their number.
    """

    def suffixes(text: str, shared: set[int], split: dict[int, int]) -> list[dict]:
        words, found = text.encode().split(), defaultdict(list)
        places, groups = signatures(words, window)
        starts = np.flatnonzero(np.diff(places, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(places)]):
            place = int(places[a])
            key = int(groups[place])
            if key in shared or key in split:
                found[key, place - a, b" ".join(words[a : b - 1 + window])].append(a)
        return [{"prefix": key, "trees": split.get(key, 1), "places": at, "before": before, "words": line}
                for (key, before, line), at in found.items()]

    def batch(texts: pa.Array, shared: pa.Array, split: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), shared.to_pylist(), split.to_pylist())
        return pa.array([suffixes(t, set(few or ()), {m["signature"]: m["trees"] for m in many or ()}) for t, few, many in rows],
                        pa.list_(SUFFIX))

    return F.arrow_udf(batch, SUFFIX_TYPE)


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cut in zip(texts.to_pylist(), spans.to_pylist()):
        words = text.encode().split()
        keep = np.ones(len(words), bool)
        for s in cut or ():
            for place in s["places"]:
                keep[place + s["start"] : place + s["end"]] = False
        kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
    return pa.array(rows, CUT)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the words of every window that also stands in a document with a smaller doc_id.

    All windows are judged on the texts as given.  Returns doc_id, n_words,
    n_removed, and kept: the words left, joined by one space.  A null text
    has no words.  Documents without doc_id have no place in the order: they
    lose nothing, and nothing is removed for them.  Rows that share a doc_id
    don't count as earlier than each other.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    signed = texts.filter("doc_id IS NOT NULL").select("doc_id", F.inline(signatures_of(window)("text")))
    alike = Window.partitionBy("signature")
    trees = F.ceil(F.col("n") / TREE_SUFFIXES).cast("int")
    shared = (signed.select("doc_id", "signature", F.min("doc_id").over(alike).alias("low"),
                            F.max("doc_id").over(alike).alias("high"), F.sum("suffixes").over(alike).alias("n"))
              .filter("low < high").groupBy("doc_id")
              .agg(F.collect_list(F.when(trees == 1, F.col("signature"))).alias("few"),
                   F.collect_list(F.when(trees > 1, F.struct("signature", trees.alias("trees")))).alias("many")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), []
        for span in repeats(rows, window):
            held.append(span)
            if len(held) == 4096:
                yield to_batch(held, SPAN)
                held = []
        if held:
            yield to_batch(held, SPAN)

    suffixes = (match(texts, shared, ["doc_id"], "inner")
                .select("doc_id", F.xxhash64("text").alias("hash"), F.inline(suffixes_of(window)("text", "few", "many")))
                .withColumn("tree", F.pmod(F.xxhash64("doc_id"), "trees").cast("int")))
    searched = (suffixes.select("prefix", "tree", "trees", "doc_id", "hash", "places", "before", "words")
                .repartition("prefix", "tree").sortWithinPartitions("prefix", "tree", "doc_id").mapInArrow(search, SPAN_TYPE))
    found = stored(searched, scratch_path(docs.sparkSession, "repeats"))
    first = F.min("doc_id").over(Window.partitionBy("window"))
    later = found.filter("window IS NOT NULL").withColumn("first", first).filter("first < doc_id").drop("first")
    spans = found.filter("window IS NULL").union(later)
    cuts = spans.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "places", "start", "end")).alias("cuts"))
    own = F.filter("cuts", lambda c: c.hash == F.xxhash64("text"))
    cut = F.arrow_udf(without_spans, "n_words long, n_removed long, kept string")
    return match(texts, cuts, ["doc_id"]).select("doc_id", cut("text", own).alias("cut")).select("doc_id", "cut.*")
