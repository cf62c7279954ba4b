"""From raw documents to token files for training a language model.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so that a lost executor or a restart costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.llm import benchmark_search, mixing, queries, simhash
from roastery.llm.text import stored
from roastery.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither toxic nor of poor quality."""
    return queries.judged(docs, queries.table(spark, folder, "labels")).filter("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, scratch_path(spark, "near-duplicates"))


def keep_documents_without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = benchmark_search.find_contamination(docs, queries.table(spark, folder, "benchmark"))
    return found.filter("NOT contaminated").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs, scratch_path(spark, "mix"))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return queries.encoded(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_documents_without_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents table of ``folder`` through all stages."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), scratch_path(spark, name.replace(" ", "-")))
    return docs
