"""The corpus jobs over a folder of tables, each with its production settings.

``folder`` holds ``documents.parquet``, ``pages.parquet``,
``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm import (
    benchmark_search, compression, mixing, nearest_vectors, periodic_runs, quality, secrets, simhash, spelling, substrings, surrogates,
    token_files, warc,
)
from roastery.session import scratch_path

END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents as token files and list where each one lies, as read back from them."""
    return encoded(table(spark, folder, "documents"), tokenizer_folder)


def encoded(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(docs.sparkSession, "token-files")
    return token_files.read_token_files(token_files.write_token_files(docs, folder, tokenizer, END_ID))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mixing.mix_sources(table(spark, folder, "documents"), scratch_path(spark, "mix"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that also stand in a benchmark item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_search.find_contamination(docs, table(spark, folder, "benchmark")).drop("text", "items")


def compression_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are neither too repetitive nor too random to learn from."""
    return compression.judge_compression(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, told apart from widely copied examples.

    A source is an owner; its documents of one language are a repository.
    """
    docs = table(spark, folder, "documents")
    repository = F.concat_ws("/", F.coalesce("source", F.lit("")), "lang")
    return secrets.find_secrets(docs.withColumns({"owner": F.col("source"), "repository": repository}),
                                scratch_path(spark, "secrets"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates that it belongs to."""
    return simhash.link_near_duplicates(table(spark, folder, "documents"), scratch_path(spark, "near-duplicates"), ["doc_id"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic or of poor quality, and whether to keep it."""
    docs = table(spark, folder, "documents")
    return judged(docs, table(spark, folder, "labels"), ["doc_id"])


def judged(docs: DataFrame, labels: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Documents with quality verdicts; a source is a host, and its documents of one language are a path."""
    faults = {"toxic": F.col("toxic") == 1, "poor": F.col("quality") == 0}
    labels = labels.select("doc_id", *[c.alias(n) for n, c in faults.items()])
    return quality.judge_quality(docs, labels, scratch_path(docs.sparkSession, "quality"), "source", "lang", carried)


def documents_with_surrogates(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """All documents with personal data replaced; whoever knows ``secret`` can compute the surrogates."""
    return surrogates.replace_personal_data(table(spark, folder, "documents"), secret, scratch_path(spark, "surrogates"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list the pages as read back record by record."""
    work = scratch_path(spark, "archives")
    files = warc.write_archives(table(spark, folder, "pages"), f"{work}/streams")
    return warc.read_records(warc.normalise_archives(files, f"{work}/records"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of those it keeps."""
    found = substrings.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth one, by exact inner products of whole numbers."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of at least five letters that occurs three times or more, with the common spelling that it leads to."""
    return spelling.group_variants(spelling.vocabulary(docs), scratch_path(docs.sparkSession, "spelling"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself: its most repetitive run, and digests of all runs and of the words left without them."""
    longer = lambda best, run: best.isNull() | (run.length * best.period > best.length * run.period)
    top = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                      lambda best, run: F.when(longer(best, run), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).withColumn("top", top)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.*",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
