"""Mixing sources to target weights.

Every source gets a budget of words.  Whole passes over its documents come
first; a subset of the documents fills what is left of the budget.  The
subset is fitted on counts of documents by exact length, so it works on one
row for each length rather than on documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.text import WORD, match, small_batches, stored, whole_text

FINE_WORDS = 1 << 16  # the last words of a budget, which dynamic programming fits exactly where it can
BUCKET_DOCS = 10_000  # documents of one length that are ranked together


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words) and a hash of the text of each document; a null text has no words."""
    return docs.select("doc_id", "source", F.xxhash64("text").alias("hash"), F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[int], most: float) -> DataFrame:
    """Each source's words (``source_size``) and budget (``target``), one row for each source.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the words of all documents by them.  No target exceeds ``most``
    times its source; what is cut off goes to the others by weight.  Sources
    reach their limit in the order of limit / weight, so the level at which
    the rest share is found from running sums in that order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (order - 1) % len(weights) + 1)
    limits = (totals.withColumn("weight", weight.cast("double"))
              .withColumn("limit", F.col("source_size") * float(most)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy(F.lit(0))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.coalesce(F.max(fits).over(everyone), F.lit(0.0))
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def fit_counts(lengths: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each length to take so that their words meet ``budget``.

    ``lengths`` has one row for each length of a source (size, n, budget).
    An equal share of every length comes first; what rounding leaves of it
    goes on to the next shorter length, so the words stay within the budget
    and short of it by less than the longest document.  Then come the longest
    documents that fit, and the last words are a bounded knapsack.
    """
    lengths = lengths.sort_values("size", ascending=False, ignore_index=True)
    budget, total = int(lengths.budget[0]), int((lengths["size"] * lengths.n).sum())
    size, n = lengths["size"].tolist(), lengths.n.tolist()
    upto = [k * budget // total if total else 0 for k in accumulate(n, initial=0)]
    take = [b - a for a, b in pairwise(upto)]
    left = budget - sum(s * k for s, k in zip(size, take))
    for i, s in enumerate(size):
        if left - s > FINE_WORDS:
            more = min(n[i] - take[i], (left - FINE_WORDS) // s)
            take[i] += more
            left -= more * s
    while True:
        chosen = knapsack(size, [a - b for a, b in zip(n, take)], left)
        short = left - sum(size[i] * more for i, more in chosen)
        wider = 2 * left + size[0]
        if not short or not any(take) or wider > FINE_WORDS:
            break
        for i in reversed(range(len(size))):  # the shortest go back, for more ways to fit
            back = min(take[i], -(-max(0, wider - left) // size[i]))
            take[i] -= back
            left += back * size[i]
    for i, more in chosen:
        take[i] += more
    return lengths.assign(take=take)[["source", "size", "n", "take"]]


def knapsack(size: list[int], n: list[int], budget: int) -> list[tuple[int, int]]:
    """Which lengths to use, and how often, for the largest sum up to ``budget``.

    Bit b of ``reached`` tells whether some choice has b words.  A length's
    copies are added in packs of 1, 2, 4, ... so that any number of them can
    be put together; the steps are walked back to find the choice.
    """
    reached, limit, steps = 1, (1 << (budget + 1)) - 1, []
    for i in sorted(range(len(size)), key=lambda i: size[i]):
        copies, pack = min(n[i], budget // size[i]), 1
        while copies and not reached >> budget & 1:
            pack = min(pack, copies)
            steps.append((i, pack, reached))
            reached |= reached << pack * size[i] & limit
            copies, pack = copies - pack, pack * 2
    words, chosen = reached.bit_length() - 1, []
    for i, pack, without in reversed(steps):
        if not without >> words & 1:
            chosen.append((i, pack))
            words -= pack * size[i]
    return chosen


def mix_sources(docs: DataFrame, folder: str, weights: Sequence[int] = (1, 2, 3), most: int = 3,
                seed: int = 42) -> DataFrame:
    """Choose how often the mix takes each document.

    Returns doc_id, size, source_size, target (both of the document's source)
    and taken (the words that the mix takes of it, repeats counted).  A
    document is taken at most ``most`` times.  The same table gives the same
    mix on each run: documents are chosen by a seeded hash of their id, and
    rows that are alike in id and length are taken in any order.  Documents
    without words have taken 0; sources may be null; an empty table gives an
    empty mix.  ``folder`` is a new folder for the sizes, which are computed
    once.
    """
    return mixed_rows(docs, folder, weights, most, seed).drop("hash")


def mixed_rows(docs: DataFrame, folder: str, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 42) -> DataFrame:
    """What ``mix_sources`` returns, with a hash of each document's text."""
    small_batches(docs.sparkSession)
    sizes = stored(sized(docs), f"{folder}/sizes")
    targets = stored(source_targets(sizes, weights, most), f"{folder}/targets")

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    lengths = sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    lengths = match(lengths, targets, ["source"]).select("source", "size", "n", budget.alias("budget"))
    counts = stored(lengths.groupBy("source").applyInPandas(fit_counts, "source string, size long, n long, take long"),
                    f"{folder}/counts")

    # Documents of a length are spread over buckets by hash, so that even a
    # length that a third of all rows have is never ranked in one task.
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    bucket = F.floor(place / float(1 << 40) * F.ceil(F.col("n") / BUCKET_DOCS))
    spread = match(sizes, counts, ["source", "size"]).select(
        "doc_id", "hash", "source", "size", F.coalesce("take", F.lit(0)).alias("take"), place.alias("place"),
        F.coalesce(bucket, F.lit(0)).alias("bucket"))
    kind = ["source", "size", "bucket"]
    inside = Window.partitionBy(*kind).orderBy("place", "doc_id", "hash")
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    some = spread.filter("take > 0")
    buckets = (some.groupBy(*kind).agg(F.count("*").alias("docs"))
               .withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0))).drop("docs"))
    ranked = match(some.withColumn("rank", F.row_number().over(inside)), buckets, kind)
    extra = (F.col("rank") + F.col("before") <= F.col("take")).cast("long")
    mixed = (ranked.withColumn("extra", extra).select("doc_id", "hash", "source", "size", "extra")
             .unionByName(spread.filter("take = 0").select("doc_id", "hash", "source", "size", F.lit(0).cast("long").alias("extra"))))
    return match(mixed, targets, ["source"]).select(
        "doc_id", "hash", "size", "source_size", "target", (F.col("size") * (passes.cast("long") + F.col("extra"))).alias("taken"))


def mixed_documents(docs: DataFrame, folder: str, **settings) -> DataFrame:
    """The mixed corpus itself: each document's row as often as the mix takes it.

    Repeats of a document have an equal doc_id.  Documents without words are
    left out.
    """
    mix = mixed_rows(docs, folder, **settings).filter("taken > 0")
    same = ["doc_id", "hash"]
    times = mix.groupBy(*same).agg(F.count("*").alias("rows"), F.sum(F.col("taken") / F.col("size")).cast("int").alias("times"))
    rows = match(docs.select("doc_id", F.xxhash64("text").alias("hash"), F.struct("*").alias("row")), times, same, "inner")
    # Rows that share id and text share what was taken of them.
    turn = F.row_number().over(Window.partitionBy(*same).orderBy("times"))
    shared = rows.filter("rows > 1").withColumn("times", F.expr("times div rows").cast("int") + (turn <= F.col("times") % F.col("rows")).cast("int"))
    rows = rows.filter("rows = 1").unionByName(shared).filter("times > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
