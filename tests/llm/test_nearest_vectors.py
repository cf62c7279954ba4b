"""Nearest vectors against scoring every pair."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roastery.llm import nearest_vectors
from roastery.llm.nearest_vectors import nearest

KIND = "vec_id long, embedding array<float>, rank string"


def plain_nearest(rows, k, step):
    good = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for query in {i for i, _ in good if i % step == 0}:
        scores = [(-sum(a * b for a, b in zip(v, w)), i) for q, v in good if q == query for i, w in good if i != query and len(v) == len(w)]
        expected |= {(query, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return expected


def found_in(spark, rows, k, step):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], KIND)
    found = nearest(vectors, "vec_id", "embedding", F.col("vec_id") % step == 0, k).collect()
    assert len({(r.query_id, r["rank"]) for r in found}) == len(found)
    return {tuple(r) for r in found}


@pytest.mark.parametrize("query_block, vector_block", [(8192, 4096), (16, 50)])
def test_matches_equal_scoring_every_pair(spark, monkeypatch, query_block, vector_block):
    """Whole blocks and many small ones; copies, near copies, ties, nulls and other lengths among the vectors."""
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(nearest_vectors, "VECTOR_BLOCK", vector_block)
    rng = np.random.default_rng(3)
    made = rng.normal(0, 0.3, (500, 8)).astype(np.float32)
    made[100:200] = made[100]
    made[200:300] = made[200] + rng.normal(0, 0.01, (100, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(500, None), (502, [None] * 8), (504, [math.nan] * 8), (506, [math.inf] * 8), (508, [0.0] * 8), (510, [1.0, 2.0]), (None, [1.0] * 8),
             (511, [3.0, 4.0]), (512, [])]
    random.Random(1).shuffle(rows)
    assert found_in(spark, rows, 20, 2) == plain_nearest(rows, 20, 2)


def test_repeated_ids_and_few_vectors(spark):
    rows = [(1, [0.5, 0.5]), (0, [0.5, 0.5]), (0, [0.1, 0.9]), (3, [0.5, 0.4])]
    found = found_in(spark, rows, 2, 2)
    assert found == plain_nearest(rows, 2, 2) and len(found) == 2
    assert found_in(spark, rows[:1], 20, 1) == set() == found_in(spark, [], 20, 1)


def test_the_smallest_table(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "embeddings.parquet")
    vectors = spark.read.parquet(path)
    found = nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == plain_nearest([(r.vec_id, r.embedding) for r in vectors.collect()], 20, 20)
