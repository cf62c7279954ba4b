"""Finding benchmark items in a corpus with a Wu-Manber search over words.

All patterns of one length are looked for at once.  The last two words under
the search window say how far it can move without missing a match; only
where they could end a pattern are the patterns with that ending compared
word by word.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import LOWER_ASCII, small_batches, stored, whole_text
from roastery.session import scratch_path

WINDOW = 13
TABLE_BYTES = 128 << 20  # of pattern tables that one pass over the documents uses
WORD_COST = 40  # bytes that a benchmark word takes in them at most, besides its text
PIECE_WORDS = 10_000  # longer items are cut into overlapping pieces

# Letters, digits and everything outside ASCII belong to words.
ITEM_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER_ASCII)

FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
FOUND_TYPE = "n_words long, spans array<long>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def hashed(words: list[bytes]) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words))


class PatternTable:
    """Word patterns of one length, with their shift table and suffix buckets.

    The words stand once, as text, and everything else is numbers: for each
    hashed pair of words how far they are from a pattern's end, and the
    patterns' places, sorted by the hash of their last pair and then by their
    own.  That is at most ``WORD_COST`` bytes a word.
    """

    def __init__(self, length: int, texts: list[tuple[int, list[bytes]]]):
        """``texts`` are item numbers with words, at least ``length`` of them; every ``length`` in a row are a pattern."""
        self.length, self.block = length, min(2, length)
        self.text = b" ".join(b" ".join(words) for _, words in texts)
        blocks, places, patterns, items = [], [], [], []
        at = 0
        for item, words in texts:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words])
            starts = np.concatenate([[0], ends[:-1]])
            n = len(words) - length + 1
            digest = xxhash.xxh64_intdigest
            pairs = [digest(joined[a:b]) for a, b in zip(starts.tolist(), (ends - 1)[self.block - 1 :].tolist())]
            blocks.append(np.array(pairs, np.uint64))
            patterns.append(np.array([digest(joined[a:b]) for a, b in zip(starts[:n].tolist(), (ends - 1)[length - 1 :].tolist())], np.uint64))
            places.append(starts[:n] + at)
            items.append(np.full(n, item, np.int32))
            at += len(joined) + 1
        last = np.concatenate([b[length - self.block :] for b in blocks])
        whole, places, items = map(np.concatenate, (patterns, places, items))
        order = np.lexsort((items, whole, last))
        self.last, self.whole, self.places, self.items = last[order], whole[order], places[order], items[order]
        # How far each pair of words is from the nearest end of a pattern that has it.
        shifts = np.concatenate([np.maximum(length - self.block - np.arange(len(b)), 0) for b in blocks])
        shifts = np.concatenate([shifts, np.zeros(len(last), shifts.dtype)])
        every = np.concatenate([*blocks, last])
        order = np.lexsort((shifts, every))
        first = np.flatnonzero(np.diff(every[order], prepend=every[order[0]] ^ np.uint64(1)))
        self.pairs, self.shifts = every[order][first], shifts[order][first].astype(np.uint8 if length < 256 else np.int64)

    def nbytes(self) -> int:
        return len(self.text) + sum(a.nbytes for a in (self.last, self.whole, self.places, self.items, self.pairs, self.shifts))

    def shift(self, pair: int) -> int:
        """How far the search can move where these words stand last."""
        at = bisect_left(self.pairs, pair)
        return int(self.shifts[at]) if at < len(self.pairs) and self.pairs[at] == pair else self.length - self.block + 1

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """The start of each occurrence and the numbers of the items that have it."""
        length, end = self.length, self.length
        while end <= len(words):
            pair = hashed(words[end - self.block : end])
            step = self.shift(pair)
            if step:
                end += step
                continue
            pattern = b" ".join(words[end - length : end])
            low, high = bisect_left(self.last, pair), bisect_right(self.last, pair)
            whole = xxhash.xxh64_intdigest(pattern)
            equal = range(bisect_left(self.whole, whole, low, high), bisect_right(self.whole, whole, low, high))
            found = {int(self.items[i]) for i in equal if self.text.startswith(pattern, self.places[i])}
            if found:
                yield end - length, found
            end += 1


def pattern_tables(items: list[tuple[str, str]], window: int) -> tuple[list[str], list[PatternTable]]:
    """The items' ids, and tables for every window of their words; an item shorter than a window is one pattern."""
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    texts: dict[int, list] = {}
    for name, line in items:
        words = line.encode().split(b" ")
        texts.setdefault(min(window, len(words)), []).append((number[name], words))
    return names, [PatternTable(length, some) for length, some in texts.items()]


def item_blocks(benchmark: DataFrame, window: int, table_bytes: int) -> tuple[DataFrame, int]:
    """The items' words as short lines (item, line), dealt out over blocks whose tables take ``table_bytes`` at most; and the number of blocks."""
    words = F.regexp_extract_all(F.translate(whole_text(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(ITEM_WORD), F.lit(0))
    listed = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("None")).alias("item"), words.alias("words")).filter("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE_WORDS))
    pieces = listed.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, PIECE_WORDS + window - 1))).alias("words"))
    pieces = pieces.select("item", F.array_join("words", " ").alias("line"), (F.size("words") * WORD_COST).alias("cost"))
    pieces = stored(pieces.withColumn("cost", F.col("cost") + F.octet_length("line") + F.octet_length("item")), scratch_path(benchmark.sparkSession, "benchmark"))
    n = max(1, -(-(pieces.agg(F.sum("cost")).first()[0] or 0) // table_bytes))
    for blocks in count(n):
        dealt = pieces.withColumn("block", F.pmod(F.xxhash64("item", "line"), F.lit(blocks)))
        sizes = dealt.groupBy("block").agg(F.sum("cost").alias("cost"), F.count("*").alias("pieces"))
        if sizes.filter((F.col("cost") > table_bytes) & (F.col("pieces") > 1)).isEmpty():
            return dealt, blocks


def search_documents(tables) -> Column:
    """A column function that finds the patterns of broadcast tables in whole texts."""

    def find(text: str | None) -> dict:
        names, by_length = tables.value
        words, spans, items = words_of(text), [], set()
        for table in by_length:
            for start, found in table.search(words):
                spans += (start, start + table.length)
                items |= found
        return {"n_words": len(words), "spans": spans, "items": [names[i] for i in sorted(items)]}

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([find(t.as_py()) for t in texts], FOUND)

    return F.arrow_udf(batch, FOUND_TYPE)


def covered(spans: list[int]) -> int:
    """Words inside any of the spans, given as start, end, start, end, ..."""
    total = done = 0
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        total += max(0, end - max(start, done))
        done = max(done, end)
    return total


def summed_up(spans: pa.Array, items: pa.Array) -> pa.Array:
    names = [sorted(set(i)) for i in items.to_pylist()]
    return pa.array([{"n_hit": covered(s), "n_items": len(i), "items_sha256": hashlib.sha256(",".join(i).encode()).hexdigest()}
                     for s, i in zip(spans.to_pylist(), names)],
                    pa.struct([("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string())]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5,
                       table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Mark the documents that contain benchmark text.

    Adds to the columns of ``docs``: n_words, n_hit (words inside any
    occurrence), items (ids of the items found, as text), n_items,
    items_sha256 (of the sorted ids, comma-joined) and contaminated (at least
    ``percent`` of the words are hit).  A column of ``docs`` with one of these
    names gives way.  Null texts have no words.  Items without words are
    never found, equal items are all found, and an item without id is called
    None.

    The items go to the executors in blocks whose tables take at most
    ``table_bytes``; each further block is one more step over the same rows,
    so that a benchmark of any size is searched in bounded memory.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items, blocks = item_blocks(benchmark, window, table_bytes)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), whole_text().alias("text"))
    found = [f"found{block}" for block in range(blocks)]
    for block, name in enumerate(found):
        some = [tuple(r) for r in items.filter(F.col("block") == block).select("item", "line").collect()]
        rows = rows.withColumn(name, search_documents(spark.sparkContext.broadcast(pattern_tables(some, window)))("text"))
    joined = lambda field: reduce(F.concat, [F.col(f"{f}.{field}") for f in found])
    kind = "n_hit long, n_items long, items_sha256 string"
    rows = rows.select("doc", F.col(f"{found[0]}.n_words").alias("n_words"), F.array_distinct(joined("items")).alias("items"),
                       F.arrow_udf(summed_up, kind)(joined("spans"), joined("items")).alias("sum"))
    hit = F.col("sum.n_hit")
    result = {"n_words": F.col("n_words"), "n_hit": hit, "items": F.col("items"), "n_items": F.col("sum.n_items"),
              "items_sha256": F.col("sum.items_sha256"),
              "contaminated": (hit > 0) & (hit * 100 >= F.col("n_words") * percent)}
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c not in result]
    return rows.select(*kept, *[c.alias(n) for n, c in result.items()])
