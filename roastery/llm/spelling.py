"""Grouping spelling variants: words that differ in one letter, led to the most common spelling.

Two words that differ in one letter agree on their first half or on their
last.  Words are therefore dealt out twice, by their last half and, turned
round, by their first, and each share gets an FM-index that is searched for
that half exactly and for the rest with one difference.  The two directions of
the index are searched apart, since with one difference no search has to turn.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.fm_index import WordIndex
from roastery.llm.text import LOWER_ASCII, small_batches, stored, to_batch, whole_text

LEAST_LETTERS = 5
LEAST_TIMES = 3
INDEX_WORDS = 4000  # words in one index, about
COUNTED_AT_ONCE = 200_000  # distinct words that a task counts before it hands the counts on

COUNT = pa.schema([("word", pa.string()), ("n", pa.int64())])
NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Words of whole texts and how often they occur (word, n), without short and rare ones.

    A word is a longest run of Latin letters, U+00C0 to U+00FF included, with
    A-Z in lower case.  Null texts have no words.
    """
    small_batches(docs.sparkSession)
    word = re.compile(rf"[a-zÀ-ÿ]{{{least_letters},}}")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(word.findall(text.encode().translate(LOWER_ASCII).decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield to_batch(list(counts.items()), COUNT)
                    counts.clear()
        if counts:
            yield to_batch(list(counts.items()), COUNT)

    counted = docs.select(whole_text().alias("text")).mapInArrow(tally, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_times)


def neighbours(share: pa.Table) -> pa.Table:
    """For each word of a share, how many words one letter away were found here, and the most frequent of them."""
    turned, n = share["turned"][0].as_py(), dict(zip(share["line"].to_pylist(), share["n"].to_pylist()))
    lines = sorted(n)
    asking = [line for line, asks in zip(share["line"].to_pylist(), share["asks"].to_pylist()) if asks]
    index, pairs = WordIndex(lines), []
    for first in range(0, len(asking), INDEX_WORDS):
        some = asking[first : first + INDEX_WORDS]
        for q, w in zip(*(a.tolist() for a in index.one_off(some))):
            a, b = some[q], lines[w]
            half = len(a) // 2
            if turned and a[:half] == b[:half]:
                continue  # the other direction finds them too
            pairs.append((a, b))
            if len(a) < len(b):
                pairs.append((b, a))
    best: dict[str, list] = {}
    for a, b in pairs:
        key = (-n[b], b[::-1] if turned else b)
        if a in best:
            best[a][0] += 1
            best[a][1] = min(best[a][1], key)
        else:
            best[a] = [1, key]
    rows = [(a[::-1] if turned else a, times, near, -minus) for a, (times, (minus, near)) in best.items()]
    return pa.Table.from_batches([to_batch(rows, NEAR)] if rows else [], NEAR)


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) with any word one letter away: how many (n_near), and the most frequent (near, near_n).

    Of equally frequent ones, near is the first in code-point order.
    """
    length = F.length("word")
    sides = F.explode(F.array(F.struct(F.lit(False).alias("turned"), F.col("word").alias("line")),
                              F.struct(F.lit(True).alias("turned"), F.reverse("word").alias("line"))))
    # A pair meets under the length of its shorter word, which asks for the other.
    roles = F.explode(F.array(F.struct(length.alias("shorter"), F.lit(True).alias("asks")),
                              F.struct((length - 1).alias("shorter"), F.lit(False).alias("asks"))))
    dealt = words.select("word", "n", sides.alias("side")).select("n", "side.*", roles.alias("role")).select("n", "turned", "line", "role.*")
    shares = -(-4 * words.count() // INDEX_WORDS) or 1
    half = F.right("line", F.floor(F.col("shorter") / 2))
    dealt = dealt.withColumn("share", F.pmod(F.xxhash64("shorter", half), F.lit(shares)))
    found = dealt.groupBy("share", "turned").applyInArrow(neighbours, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus")).alias("near_n"))


def group_variants(words: DataFrame, folder: str, times: int = 2) -> DataFrame:
    """Lead each word to the common spelling that it is most likely meant to be.

    ``words`` has word, each once, and n.  A word's form is the most frequent
    word that differs from it by one letter added, left out or replaced, if
    that is ``times`` as frequent or more (at least 2); its root is where
    following forms ends, the word itself if it has none.  Returns word, form,
    root, n, n_near and form_n.  Words that are null or empty are left out.
    ``folder`` is a new folder for intermediate tables.
    """
    small_batches(words.sparkSession)
    words = stored(words.filter("word != ''").select("word", "n"), f"{folder}/words")
    led = F.col("near_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("near")).alias("form"), F.when(led, F.col("near_n")).alias("form_n"))
    found = stored(found.withColumn("root", F.coalesce("form", "word")), f"{folder}/forms")
    # Every round doubles the steps that root is ahead; there are few, since each step doubles n.
    for step in count():
        ahead = found.filter("root != word").select(F.col("word").alias("at"), F.col("root").alias("next"))
        if found.join(ahead, F.col("root") == F.col("at"), "left_semi").isEmpty():
            return found.select("word", "form", "root", "n", "n_near", "form_n")
        found = stored(found.join(ahead, F.col("root") == F.col("at"), "left").withColumn("root", F.coalesce("next", "root")).drop("at", "next"),
                       f"{folder}/roots-{step}")
