"""Customers whose names are all but equal, for people to review."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.session import initial_partitions


def plain(names: pa.Array) -> pa.Array:
    """Names without case, accents and superfluous blanks."""
    def one(name: str) -> str:
        apart = unicodedata.normalize("NFD", name.casefold())
        return " ".join("".join(c for c in apart if unicodedata.category(c) != "Mn").split())

    return pa.array([None if n is None else one(n) for n in names.to_pylist()], pa.string())


def likely_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers of one city whose plain names differ by one character at most.

    ``customers`` has one row for each customer_id.  Two names that differ in
    one character are equal without it.  So every customer is listed under a
    hash of the whole name and one for each character left out, and customers
    meet only where these are equal; no two others are ever compared.

    This list is many times longer than the customers, so it holds nothing but
    hashes and ids, and is shuffled once to be joined with itself.  Names are
    looked up for the few pairs that it yields, which settles whether they
    differ by one character or by two.  The joins are by sorting, so no list is
    sent whole to the driver.  Order: edits, customer_a, customer_b.
    """
    def batch(names: pa.Array) -> pa.Array:
        return plain(names)

    def batch_of_pairs(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([plain(a), plain(b)], ["a", "b"])

    named = customers.where("customer_name IS NOT NULL AND city_id IS NOT NULL").select("customer_id", "customer_name", "city_id")
    hashed = lambda name: F.xxhash64("city_id", name)
    without = lambda i: hashed(F.concat(F.left("plain", i - 1), F.substr("plain", i + 1)))
    # Where a letter is doubled, leaving out either one gives the same name; the first stands for both.
    first = lambda i: (i == 1) | (F.substr("plain", i, F.lit(1)) != F.substr("plain", i - 1, F.lit(1)))
    letters = F.when(F.length("plain") > 0, F.sequence(F.lit(1), F.length("plain"))).otherwise(F.array().cast("array<int>"))
    hashes = F.concat(F.array(hashed("plain")), F.transform(F.filter(letters, first), without))
    listed = (named.select("customer_id", "city_id", F.arrow_udf(batch, "string")("customer_name").alias("plain"))
              .select("customer_id", F.posexplode(hashes).alias("place", "hash"))
              .select("hash", "customer_id", (F.col("place") == 0).alias("whole"))
              # Its rows are so short that partitions joined up by their bytes would hold too many of them to sort.
              .repartition(initial_partitions(customers.sparkSession), "hash"))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.withColumnsRenamed({c: f"{c}_{name}" for c in df.columns if c != "hash"})

    # Equal names meet under all their hashes; only their whole names count.
    edits = F.when(F.col("whole_a") & F.col("whole_b"), 0).otherwise(1)
    pairs = side(listed, "a").join(side(listed, "b").hint("merge"), "hash").where("customer_id_a < customer_id_b").select("customer_id_a", "customer_id_b", edits.alias("edits"))
    both = F.arrow_udf(batch_of_pairs, "a string, b string")("customer_name_a", "customer_name_b")
    # Cities are compared along with the names. As a further key they would have the names shuffled anew for the second join.
    differ = F.when(F.col("city_id_a") == F.col("city_id_b"), F.levenshtein("plain.a", "plain.b", 1))
    return (pairs.join(side(named, "a").hint("merge"), "customer_id_a").join(side(named, "b").hint("merge"), "customer_id_b")
            .withColumn("plain", both).where(differ == F.col("edits"))
            .select(F.col("customer_id_a").alias("customer_a"), F.col("customer_id_b").alias("customer_b"), F.col("customer_name_a").alias("name_a"),
                    F.col("customer_name_b").alias("name_b"), F.col("city_id_a").alias("city_id"), "edits")
            .orderBy("edits", "customer_a", "customer_b"))
