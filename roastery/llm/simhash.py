"""Near-duplicates by SimHash fingerprints, found with BK-trees.

Fingerprints that differ in few bits agree on most parts of themselves.  They
are dealt out by pairs of parts, and each share, small by then, is searched
with a BK-tree of its own.  No fingerprint is left out: two within the radius
always agree on at least two of six parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.bk_tree import BKTree
from roastery.llm.components import connected_components
from roastery.llm.text import LOWER_ASCII, by_text, match, small_batches, stored, to_batch, whole_text

SHINGLE = 4
RADIUS = 4
SEED = 42
PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The text's 64-bit SimHash, as a signed number.

    A bit is one if more than half of the word shingles' hashes have it.  A
    text with fewer words has one shingle; one without words has fingerprint
    zero.
    """
    words = text.encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(line, SEED)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[i : i + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def shares(radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree on all bits of at least one."""
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    whole = [a | b for a, b in combinations(masks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``radius``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        held: list[tuple[int, int]] = []
        for _, group in groupby(rows, lambda r: r[:2]):
            members = [r[2] for r in group]
            if len(members) == 1:
                continue
            held += ((p, q) for p, q in BKTree(members).links(radius))
            if len(held) > 4096:
                yield to_batch(held, PAIR)
                held = []
        if held:
            yield to_batch(held, PAIR)

    masks = F.array(*map(F.lit, shares(radius)))
    dealt = prints.select(F.posexplode(masks).alias("share", "mask"), "print")
    dealt = dealt.select("share", F.col("mask").bitwiseAND(F.col("print")).alias("part"), "print")
    shared = dealt.repartition("share", "part").sortWithinPartitions("share", "part", "print")
    return shared.mapInArrow(search, "a long, b long")


def grouped(docs: DataFrame, folder: str, carried: list[str], shingle: int, radius: int) -> DataFrame:
    """Documents (doc) with their fingerprint (print), their group (root) and its smallest doc_id (component_id)."""
    small_batches(docs.sparkSession)
    compute = by_text(lambda t: fingerprint(t, shingle), pa.int64(), "long")
    printed = stored(docs.select("doc_id", F.struct(*carried).alias("doc"), compute(whole_text()).alias("print")), f"{folder}/prints")
    prints = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first")), f"{folder}/distinct")
    roots = connected_components(near_links(prints.select("print"), radius), folder)
    rooted = match(prints, roots.withColumnRenamed("node", "print"), ["print"])
    rooted = rooted.select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = match(rooted, rooted.groupBy("root").agg(F.min("first").alias("component_id")), ["root"])
    return match(printed, groups.select("print", "root", "component_id"), ["print"])


def link_near_duplicates(docs: DataFrame, folder: str, carried: list[str] | None = None, shingle: int = SHINGLE,
                         radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Adds fingerprint (16 hexadecimal digits) and component_id (the smallest
    doc_id of the group) to the ``carried`` columns of ``docs``, by default
    all, replacing columns of these names.  A null text has no words, and all
    texts without words are one group.  A missing doc_id is larger than any
    other.  Copies meet as one fingerprint before any search.  ``folder`` is a
    new folder for intermediate tables.
    """
    carried = [c for c in carried or docs.columns if c not in ("fingerprint", "component_id")]
    return grouped(docs, folder, carried, shingle, radius).select(
        "doc.*", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, folder: str, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; of rows that share it, one."""
    found = grouped(docs, folder, docs.columns, shingle, radius).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return found.dropDuplicates(["root"]).select("doc.*")
