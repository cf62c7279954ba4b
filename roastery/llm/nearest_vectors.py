"""Exact nearest vectors by vector approximation: coarse cells first, exact vectors only where needed.

Each vector is also held as a grid cell for every component.  Cells bound the
inner product with a query from above.  A block of vectors is read by its
cells; then exact vectors are read in the order of their bounds, best first,
until no bound left reaches the worst of the best matches found.

Queries come in blocks, and each block meets all vectors, dealt out over
several tasks that each keep only their best matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.text import small_batches

CELL_BITS = 5  # each component has one of 32 cells between the vector's least and greatest
LARGEST = 1 << 24  # scaled components stay below this, so that scores fit 64 bits
QUERY_BLOCK = 8192  # queries that a task holds, about
VECTOR_BLOCK = 4096  # vectors read by their cells at once
QUERY_TILE = 1024  # queries compared with them at once
ROUND = 64  # exact vectors read for a query before its worst match is looked at again

CODED = pa.struct([("exact", pa.binary()), ("cells", pa.binary()), ("low", pa.float64()), ("step", pa.float64())])
CODED_TYPE = "exact binary, cells binary, low double, step double"
MATCH = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def coded(vector: list[float | None] | None, scale: float) -> dict | None:
    """A vector's whole numbers, and the cell of each: cell c spans ``step`` numbers from low + c * step on."""
    if vector is None:
        return None
    exact = np.floor(np.array(vector, float) * scale)
    if not (np.abs(exact) < LARGEST).all():  # also false for what is no number
        return None
    low, high = (exact.min(), exact.max()) if len(exact) else (0.0, 0.0)
    step = np.ceil((high - low + 1) / (1 << CELL_BITS))
    return {"exact": exact.astype("<i4").tobytes(), "cells": ((exact - low) // step).astype(np.uint8).tobytes(), "low": low, "step": step}


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), len(values[0]) // np.dtype(kind).itemsize)


class Matches:
    """The best matches so far of a block of queries."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray, k: int):
        self.query_ids, self.exact, self.k = ids, exact.astype(np.int64), k
        self.spread = np.abs(exact).sum(axis=1, dtype=float)
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def read(self, queries: np.ndarray, ids: np.ndarray, exact: np.ndarray) -> None:
        """Score pairs of a query and a vector exactly, and keep each query's best; of equal scores, the least ids."""
        scores = np.einsum("ij,ij->i", self.exact[queries], exact.astype(np.int64))
        asked = np.unique(queries)
        queries = np.concatenate([np.repeat(asked, self.k), queries])
        scores = np.concatenate([self.scores[asked].ravel(), scores])
        ids = np.concatenate([self.ids[asked].ravel(), ids])
        order = np.lexsort((ids, -1 - scores, queries))  # -1 - x also turns the least number round
        queries = queries[order]
        rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
        order, rank, queries = order[rank < self.k], rank[rank < self.k], queries[rank < self.k]
        self.scores[queries, rank], self.ids[queries, rank] = scores[order], ids[order]

    def scan(self, ids: np.ndarray, exact: np.ndarray, cells: np.ndarray, low: np.ndarray, step: np.ndarray) -> None:
        """Compare a block of vectors with all queries."""
        half = (step - 1) / 2
        middles = cells * step[:, None] + (low + half)[:, None]
        widest = np.abs(middles).max(initial=0) + half.max()
        for first in range(0, len(self.query_ids), QUERY_TILE):
            tile = slice(first, first + QUERY_TILE)
            spread = self.spread[tile, None]
            # The last term covers the rounding of the sums.
            bounds = self.exact[tile].astype(float) @ middles.T + spread * half + 1e-12 * spread * widest
            bounds[self.query_ids[tile, None] == ids] = -np.inf
            best = np.argpartition(-bounds, min(self.k, len(ids)) - 1, axis=1)[:, : self.k]
            self.in_order(first, bounds, np.repeat(np.arange(len(bounds)), best.shape[1]), best.ravel(), ids, exact)
            np.put_along_axis(bounds, best, -np.inf, axis=1)
            self.in_order(first, bounds, *np.nonzero(bounds >= self.scores[tile, -1:]), ids, exact)

    def in_order(self, first: int, bounds: np.ndarray, queries: np.ndarray, places: np.ndarray, ids: np.ndarray, exact: np.ndarray) -> None:
        """Read the given pairs' exact vectors, best bounds first, as long as they could still be among the best."""
        order = np.lexsort((-bounds[queries, places], queries))
        queries, places = queries[order], places[order]
        rounds = (np.arange(len(queries)) - np.searchsorted(queries, queries)) // ROUND
        for n in range(rounds.max(initial=-1) + 1):
            q, v = queries[rounds == n], places[rounds == n]
            open_ = (bounds[q, v] >= self.scores[first + q, -1]) & (bounds[q, v] > -np.inf)
            if not open_.any():
                break
            q, v = q[open_], v[open_]
            self.read(first + q, ids[v], exact[v])

    def found(self) -> pa.RecordBatch:
        real = self.scores > np.iinfo(np.int64).min
        queries = np.broadcast_to(self.query_ids[:, None], real.shape)
        return pa.RecordBatch.from_arrays([pa.array(a[real]) for a in (queries, self.ids, self.scores)], schema=MATCH)


def search(k: int, block_size: int):
    """A function for mapInArrow.  Rows of a share come together, its queries first."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
        """Rows that belong together, in pieces of about a block."""
        held: list[pa.RecordBatch] = []
        key, n = None, 0
        for batch in batches:
            labels = np.stack([batch[c].to_numpy() for c in ("size", "block", "share", "role")], axis=1)
            cuts = [0, *(np.flatnonzero((labels[1:] != labels[:-1]).any(axis=1)) + 1).tolist(), len(labels)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                new = tuple(labels[a].tolist())
                if held and (new != key or n >= block_size and new[-1]):
                    yield key, pa.Table.from_batches(held)
                    held, n = [], 0
                key, n = new, n + b - a
                held.append(batch.slice(a, b - a))
        if held:
            yield key, pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches, of = None, None
        for (*share, role), rows in shares(batches):
            rows = rows.combine_chunks()
            ids, exact = rows["id"].to_numpy(), matrix(rows["exact"], "<i4")
            if role == 0:
                if matches:
                    yield matches.found()
                matches, of = Matches(ids, exact, k), share
            elif share == of:
                matches.scan(ids, exact, matrix(rows["cells"], "u1"), rows["low"].to_numpy(), rows["step"].to_numpy())
        if matches:
            yield matches.found()

    return run


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, scale: float = 64) -> DataFrame:
    """The ``k`` vectors with the greatest inner products for each row where ``is_query`` holds.

    Components count as floor(scale * x), so scores are exact whole numbers.
    Returns query_id, rank (from 1), vec_id and score; of equal scores the
    smaller id comes first.  A query is not compared with rows of its own id,
    and has fewer matches if there are fewer vectors.  Vectors that are null,
    or have a component that is null, not finite or 2^24 or more when scaled,
    take no part, nor do rows without id; vectors of different lengths are
    never compared.  Queries that share an id share one list of matches.
    """
    spark = vectors.sparkSession
    small_batches(spark)

    def batch(column: pa.Array) -> pa.Array:
        return pa.array([coded(v, scale) for v in column.to_pylist()], CODED)

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          F.arrow_udf(batch, CODED_TYPE)(F.col(vector)).alias("coded"))
    rows = rows.filter("id IS NOT NULL AND coded IS NOT NULL").select("id", "asks", "coded.*", F.octet_length("coded.exact").alias("size"))
    n, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks = max(1, -(-asked // QUERY_BLOCK))
    shares = max(1, min(-(-int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks), -(-n // VECTOR_BLOCK)))
    number = lambda count, *of: F.pmod(F.xxhash64(*of), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.filter("asks").select("size", number(blocks, "id").alias("block"), every(shares).alias("share"), F.lit(0).alias("role"),
                                         "id", "exact", "cells", "low", "step")
    # Only the k least ids that share a vector, and the query's own, can be among the matches.
    copies = Window.partitionBy("exact").orderBy("id")
    others = rows.withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= k + 1)
    others = others.select("size", every(blocks).alias("block"), number(shares, "id", "exact").alias("share"), F.lit(1).alias("role"),
                           "id", "exact", "cells", "low", "step")
    dealt = queries.union(others).repartition("size", "block", "share").sortWithinPartitions("size", "block", "share", "role")
    found = dealt.mapInArrow(search(k, VECTOR_BLOCK), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
