"""Finding stretches of text that repeat with a fixed period, such as looping boilerplate.

A run is a stretch of words where each word equals the one a period earlier,
several periods long.  The shortest periods are tried at every place.  Longer
ones are found scale by scale: word groups about as long as the period are
hashed, and of each window of groups only the least hash is kept.  Inside a
run these minima come back at exactly the period's distance, so two
neighbouring equal minima name a place and a period to test.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import small_batches, whole_text

TIMES = 4  # periods that a run has at least; the search by minima relies on four
SHORTEST = 6  # words that a run has at least
EVERYWHERE = 4  # periods up to this are tried at every place

RUNS = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                  ("collapsed", pa.string())])
RUNS_TYPE = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def numbered(words: list[bytes]) -> np.ndarray:
    """The words as numbers, equal ones alike."""
    place = dict(zip(dict.fromkeys(words), count()))
    return np.fromiter(map(place.__getitem__, words), np.int64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window; the width is a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def equal_minima(groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose group of ``size`` words is a window's minimum, with the distance to the next such place that
    has the same group, where that is over half of ``size`` and at most ``size``.

    Groups that long are all different within one period, so in a run nothing equal lies between.
    """
    place_bits = np.uint64(len(groups).bit_length())
    places = np.arange(len(groups), dtype=np.uint64)
    ranked = (groups >> place_bits << place_bits) | places
    least = np.unique(window_minima(ranked, size // 2) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    least = least[np.argsort(groups[least], kind="stable")]
    distance = np.diff(least)
    good = (groups[least[1:]] == groups[least[:-1]]) & (distance > size // 2) & (distance <= size)
    return least[:-1][good], distance[good]


def equal_stretch(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two views have in common from their start on."""
    done, step, most = 0, 64, min(len(left), len(right))
    while done < most:
        differ = left[done : done + step][: most - done] != right[done : done + step][: most - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return most


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, smallest period), by start and then period.

    They are as long as they can be: no neighbouring word would continue one.
    """
    n, found = len(words), {}

    def keep(start: int, end: int, period: int) -> None:
        if end - start >= max(SHORTEST, TIMES * period):
            found[start, end] = min(period, found.get((start, end), period))

    for period in range(1, min(EVERYWHERE, n // TIMES) + 1):
        edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(SHORTEST, TIMES * period)
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            keep(start, end, period)

    size, groups = 1, mixed(words.astype(np.uint64) + np.uint64(1))
    while TIMES * (max(size, EVERYWHERE) + 1) <= n:
        groups = mixed(groups[:-size] * np.uint64(0x9E3779B97F4A7C15) + groups[size:])
        size *= 2
        if size <= EVERYWHERE:
            continue
        done: dict[int, int] = {}  # for each period, up to where it has been tested
        for place, period in sorted(zip(*(a.tolist() for a in equal_minima(groups, size)))):
            if place < done.get(period, 0):
                continue
            end = place + period + equal_stretch(words[place:], words[place + period :])
            start = place - equal_stretch(words[:place][::-1], words[: place + period][::-1])
            done[period] = end - period
            keep(start, end, period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(text: str) -> dict:
    words = text.encode().split()
    runs = find_runs(numbered(words))
    stays = np.ones(len(words), bool)
    for start, length, period in runs:
        stays[start + period : start + length] = False
    kept = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
    return {"runs": [dict(zip(("start", "length", "period"), r)) for r in runs], "collapsed": b" ".join(kept).decode()}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of every whole text and shorten each to its first period.

    Adds to the columns of ``docs``, replacing columns of these names: runs
    (start and length in words, and period, by start and then period) and
    collapsed (the words left, joined by one space).  A word goes if any run
    has it after the run's first period.  Null, empty and blank texts have no
    words and no runs.  Each row is judged by itself, so repeated rows give
    repeated results.
    """
    small_batches(docs.sparkSession)

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([collapse(t.as_py()) for t in texts], RUNS)

    found = docs.select("*", F.arrow_udf(batch, RUNS_TYPE)(whole_text()).alias("found of runs"))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")], "`found of runs`.*")
