"""Quality by hierarchical empirical Bayes.

A document's own words and shape give a likelihood ratio for each fault, such
as being toxic.  Where it was found gives the prior: the share of faulty
documents under its path, drawn towards that of its host, which is drawn
towards that of the whole corpus.  The fewer documents a path or host has,
the stronger the pull, and how strong it is overall is estimated from how
much hosts really differ.
"""

from __future__ import annotations

import re
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.text import by_text, match, small_batches, stored, whole_text

LETTERS = re.compile(r"[^\W\d_]+")
SYMBOLS = re.compile(r"[#*$%&|<>!]")
ASCII = re.compile(r"[\x00-\x7f]+")
ASCII_CAPITALS = re.compile(r"[A-Z]")
MAX_LABELLED = 20_000  # labelled documents that the classifier is fitted on
MAX_TRAITS = 200  # traits that it may use for a fault


def traits(text: str) -> set[str]:
    """The text's distinct words, and its shape in steps: the share of symbols, capitals and distinct words, and the length."""
    words = LETTERS.findall(text.lower())
    found = set(words)
    n, chunks = max(1, len(words)), max(1, text.count(" ") + text.count("\n"))
    capitals = len(ASCII_CAPITALS.findall(text)) + sum(map(str.isupper, "" if text.isascii() else ASCII.sub("", text)))
    shape = {
        "symbols": min(20, 10 * len(SYMBOLS.findall(text)) // chunks),
        "capitals": 10 * capitals // max(1, len(text)),
        "distinct": 10 * len(found) // n,
        "length": len(words).bit_length(),
    }
    return found | {f"<{name} {step}>" for name, step in shape.items()}


def fit(docs: DataFrame, labels: DataFrame, faults: list[str], max_labelled: int) -> dict[str, tuple[float, dict[str, float]]]:
    """For each fault, the log likelihood ratio of a text without any telling trait, and what each trait adds.

    A trait tells if it splits the labelled documents more clearly than the
    best of as many random traits would.  A ridge regression on those traits
    gives each its share, since many occur together.
    """
    sample = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_labelled short rows
    split = by_text(lambda t: list(traits(t)), pa.list_(pa.string()), "array<string>")
    marked = marked.select(*faults, split(whole_text()).alias("traits")).persist()
    counted = [F.count("*").alias("n"), *[F.count_if(f).alias(f) for f in faults]]
    total = marked.agg(*counted).first()
    words = marked.select(*faults, F.explode("traits").alias("trait")).groupBy("trait").agg(*counted)
    words = words.filter("n > 2").persist()
    tried, models = words.count(), {}
    for fault in faults:
        bad, good = total[fault], total.n - total[fault]
        models[fault] = (0.0, {})
        if not bad or not good or not tried:
            continue
        in_bad, in_good = F.col(fault), F.col("n") - F.col(fault)
        gain = 2 * (xlogy(in_bad, F.col("n") * (bad / total.n)) + xlogy(in_good, F.col("n") * (good / total.n)))
        telling = [r.trait for r in words.filter(gain > 2 * log(tried) + 6).orderBy(gain.desc(), "trait").limit(MAX_TRAITS).collect()]
        if telling:
            known = F.array(*map(F.lit, telling))
            rows = marked.select(fault, F.array_intersect("traits", known).alias("traits")).collect()
            base, weights = regression([r.traits for r in rows], np.array([r[fault] for r in rows], float), telling)
            models[fault] = (base - log(bad / good), weights)
    words.unpersist()
    marked.unpersist()
    return models


def regression(rows: list[list[str]], faulty: np.ndarray, telling: list[str], ridge: float = 0.1) -> tuple[float, dict[str, float]]:
    """Logistic regression by Newton steps: the intercept, and the weight of each trait."""
    place = {t: i + 1 for i, t in enumerate(telling)}
    x = np.zeros((len(rows), len(telling) + 1))
    x[:, 0] = 1
    for i, found in enumerate(rows):
        x[i, [place[t] for t in found]] = 1
    penalty = np.diag([1e-6] + [ridge] * len(telling))
    w = np.zeros(len(telling) + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (faulty - p) - penalty @ w)
    return float(w[0]), dict(zip(telling, w[1:].tolist()))


def xlogy(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def with_priors(scored: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Add for each fault its prior ("prior of ..."): the share of faulty documents where a document was found.

    ``scored`` has host, path and each fault's chance, and ``shares`` how
    common each fault is among labels, which counts as one more document.  A
    path's share is drawn towards that of its host, and this towards that of
    all, where there are few documents.  No document counts towards its own
    prior.
    """
    sums = lambda level, below: [F.sum(f"`{below} {c}`").alias(f"{level} {c}") for c in ("n", *shares)]
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("path n"), *[F.sum(f).alias(f"path {f}") for f in shares])
    hosts = paths.groupBy("host").agg(*sums("host", "path"))
    squares = [F.sum(F.col(f"host {f}") ** 2 / F.col("host n")).alias(f"spread {f}") for f in shares]
    whole = hosts.agg(*sums("all", "host"), *squares, F.count("*").alias("hosts"),
                      F.sum(F.col("host n") * F.col("host n").cast("double")).alias("squares")).first()
    n = max(whole["all n"] or 0, 1)
    rows = match(scored, match(paths, hosts, ["host"]), ["host", "path"])
    for fault, share in shares.items():
        bad = whole[f"all {fault}"] or 0.0
        mean = min(max(bad / n, 1e-4), 1 - 1e-4)
        noise = mean * (1 - mean)
        # The variance between hosts beyond what chance gives, and from it how many documents the prior weighs.
        excess = (whole[f"spread {fault}"] or 0.0) - n * mean * mean - (whole.hosts - 1) * noise
        between = max(excess / max(n - (whole.squares or 0.0) / n, 1.0), 1e-6)
        weight = min(max(noise / between - 1, 2.0), 1e5)
        prior = (bad - F.col(fault) + share) / n
        for level in ("host", "path"):
            prior = (F.col(f"{level} {fault}") - F.col(fault) + weight * prior) / (F.col(f"{level} n") - 1 + weight)
        rows = rows.withColumn(f"prior of {fault}", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), prior)))
    return rows.drop(*[f"{level} {c}" for level in ("host", "path") for c in ("n", *shares)])


def judge_quality(docs: DataFrame, labels: DataFrame, folder: str, host: str, path: str, carried: list[str] | None = None,
                  limit: float = 0.3, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Estimate each document's chance of every fault and keep those below ``limit`` in all.

    ``labels`` has doc_id and one boolean column for each fault; the
    classifier is fitted on up to ``max_labelled`` of its rows, picked by a
    hash of their ids, while host and path rates come from all documents.
    Adds a column for each fault and kept to the ``carried`` columns of
    ``docs``, by default all, replacing columns of these names.  A null text
    is empty; null hosts and paths are sites of their own; labels with nulls
    are not used; without labels every document is kept.  ``folder`` is a new
    folder, where the documents with their scores are written once.
    """
    small_batches(docs.sparkSession)
    faults = [c for c in labels.columns if c != "doc_id"]
    models = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, faults, max_labelled))

    def evidence(text: str) -> dict[str, float]:
        found = traits(text)
        return {f: base + sum(adds[t] for t in found & adds.keys()) for f, (base, adds) in models.value.items()}

    score = by_text(evidence, pa.struct([(f, pa.float64()) for f in faults]), ", ".join(f"{f} double" for f in faults))
    columns = [c for c in carried or docs.columns if c not in (*faults, "kept")]
    scored = stored(docs.select(F.struct(*columns).alias("doc"), F.col(host).alias("host"), F.col(path).alias("path"),
                                score(whole_text()).alias("own")), f"{folder}/scored")
    share = labels.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in faults]).first()
    shares = {f: min(max(share[f] or 0.01, 0.001), 0.999) for f in faults}
    own = lambda f: F.col(f"own.{f}")
    scored = with_priors(scored.withColumns({f: chance(own(f) + log(s / (1 - s))) for f, s in shares.items()}), shares)
    scored = scored.withColumns({f: chance(own(f) + log_odds(F.col(f"prior of {f}"))) for f in faults})
    kept = F.greatest(F.lit(0.0), *faults) < limit
    return scored.select("doc.*", *faults, kept.alias("kept"))
