"""Quality verdicts on held-out labels, and the stages one after the other."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roastery.llm import quality, queries


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels")
    return docs.join(labels.select("doc_id"), "doc_id"), labels.select(
        "doc_id", (F.col("toxic") == 1).alias("toxic"), (F.col("quality") == 0).alias("poor"))


def test_held_out_documents_are_judged_well(tables, folder):
    docs, labels = tables
    seen = F.xxhash64(F.lit("split"), "doc_id") % 2 == 0
    found = quality.judge_quality(docs, labels.filter(seen), folder, "source", "lang", ["doc_id"])
    truth = labels.filter(~seen).select("doc_id", (F.col("toxic") | F.col("poor")).alias("faulty"), F.col("toxic").alias("foul"))
    r = truth.join(found, "doc_id").agg(F.avg(F.when(~F.col("faulty"), F.col("kept").cast("int"))).alias("clean_kept"),
                                        F.avg(F.when(F.col("foul"), F.col("kept").cast("int"))).alias("foul_kept"),
                                        F.avg(F.when(F.col("faulty"), F.col("kept").cast("int"))).alias("faulty_kept")).first()
    assert r.clean_kept > 0.99 and r.foul_kept < 0.15 and r.faulty_kept < 0.1  # of some 2,000 labels


def plain_priors(rows, share):
    """Each row's prior, from the rows without it."""
    hosts = {}
    for host, _, bad in rows:
        n, total = hosts.get(host, (0, 0.0))
        hosts[host] = n + 1, total + bad
    n, bad = len(rows), sum(r[2] for r in rows)
    mean = bad / n
    excess = sum(b * b / m for m, b in hosts.values()) - n * mean**2 - (len(hosts) - 1) * mean * (1 - mean)
    between = max(excess / max(n - sum(m * m for m, _ in hosts.values()) / n, 1), 1e-6)
    weight = min(max(mean * (1 - mean) / between - 1, 2), 1e5)
    found = {}
    for i, row in enumerate(rows):
        others = rows[:i] + rows[i + 1 :]
        prior = (sum(r[2] for r in others) + share) / n
        for same in (lambda r: r[0] == row[0], lambda r: r[:2] == row[:2]):
            near = [r[2] for r in others if same(r)]
            prior = (sum(near) + weight * prior) / (len(near) + weight)
        found[row] = prior
    return found


def test_sites_with_few_documents_lean_on_wider_ones(spark):
    rows = [("a", "x", 0.9)] * 300 + [("a", "new", 0.1), ("b", "x", 0.1)] * 1 + [("c", "x", 0.05)] * 300 + [(None, None, 0.5)]
    found = quality.with_priors(spark.createDataFrame(rows, "host string, path string, bad double"), {"bad": 0.2}).collect()
    priors = {(r.host, r.path, r.bad): r["prior of bad"] for r in found}
    assert len(found) == len(rows) and priors == pytest.approx(plain_priors(rows, 0.2))
    rates = {k[:2]: v for k, v in priors.items()}
    assert rates["a", "x"] > 0.85 and rates["c", "x"] < 0.1
    assert rates["a", "new"] > rates["b", "x"] > rates["c", "x"] and (None, None) in rates


def test_a_lone_page_has_no_say_in_its_prior(spark):
    def prior(own):
        rows = [("lone", "x", own)] + [("a", "x", 0.1), ("b", "x", 0.7)] * 5
        found = quality.with_priors(spark.createDataFrame(rows, "host string, path string, bad double"), {"bad": 0.2})
        return found.filter("host = 'lone'").first()["prior of bad"]

    assert prior(0.02) == pytest.approx(prior(0.99))


def test_odd_rows_and_missing_labels(documents, tables, folder):
    none = tables[1].limit(0)
    found = quality.judge_quality(documents, none, folder, "source", "lang")
    assert found.count() == documents.count() == found.filter("kept").count()
    assert quality.judge_quality(documents.limit(0), tables[1], folder + "2", "source", "lang").count() == 0


def test_stages_keep_the_columns_and_end_in_token_files(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = queries.table(spark, folder, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    result = corpus_pipeline.run(spark, folder)
    assert result.agg(F.max(F.col("start") + F.col("n_tokens")) == F.sum("n_tokens")).first()[0]


def test_share_of_capitals_is_that_of_the_whole_text():
    for text in ("Abcde" * 799, "Äbcde" * 799, "Ab" * 4000, "aB" * 4000):
        assert f"<capitals {10 * sum(map(str.isupper, text)) // len(text)}>" in quality.traits(text)
