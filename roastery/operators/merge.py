"""Merging customers who registered more than once.

Rows of the typed customers table with matching names (see
``functions.names``) and equal city ids are one person; the lowest id
survives.  Rows with a NULL name or city never merge.  Groups are found with
an aggregate and joined back, so a very large group is combined map side and
split by adaptive skew handling rather than held in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions import name_key
from roastery.schemas import CUSTOMER_COLUMNS, SALES_COLUMNS


def _mergeable(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("customer_name").isNotNull() & F.col("city_id").isNotNull())


def duplicate_members(customers: DataFrame) -> DataFrame:
    """Every mergeable customer row in a group of two or more, with the
    group's surviving id as ``keep_id``."""
    named = _mergeable(customers).withColumn("name_key", name_key("customer_name"))
    groups = (
        named.groupBy("name_key", "city_id")
        .agg(F.min("customer_id").alias("keep_id"), F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .drop("cnt")
    )
    return named.join(groups, ["name_key", "city_id"], "inner").drop("name_key")


def merge_plan(customers: DataFrame) -> DataFrame:
    """For each retired id, its survivor and the retired row's own name and city.

    Order: keep_id, old_id.
    """
    return (
        duplicate_members(customers)
        .where(F.col("customer_id") != F.col("keep_id"))
        .select(F.col("customer_id").alias("old_id"), "keep_id", "customer_name", "city_id")
        .orderBy("keep_id", "old_id")
    )


def merge_map(customers: DataFrame) -> DataFrame:
    """The two id columns of the merge plan: (old_id, keep_id).

    Callers store it once (``sources.tables.store``) so that repointing sales
    and deleting customers use the same pairs.
    """
    return (
        duplicate_members(customers)
        .where(F.col("customer_id") != F.col("keep_id"))
        .select(F.col("customer_id").alias("old_id"), "keep_id")
    )


def merge_impact(current_sales: DataFrame, plan: DataFrame) -> DataFrame:
    """Current sales each retired id would hand over to its survivor.

    Sales are counted per customer id first (a partial aggregate, so the
    walk-in account's many rows are combined map side) and then joined to
    the plan.  Order: keep_id, old_id.
    """
    per_customer = current_sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("affected_sales_rows"))
    return (
        plan.select("keep_id", "old_id")
        .join(per_customer, F.col("old_id") == F.col("customer_id"), "left")
        .select("keep_id", "old_id", F.coalesce("affected_sales_rows", F.lit(0)).cast("bigint").alias("affected_sales_rows"))
        .orderBy("keep_id", "old_id")
    )


def remap_sales_customers(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Point each sale of a retired customer at the survivor; other rows unchanged."""
    m = mapping.select("old_id", "keep_id")
    return (
        sales.join(m, sales["customer_id"] == m["old_id"], "left")
        .withColumn("customer_id", F.coalesce(F.col("keep_id"), F.col("customer_id")))
        .select(SALES_COLUMNS)
    )


def drop_merged_customers(customers: DataFrame, mapping: DataFrame) -> DataFrame:
    """The customers table without the retired ids."""
    m = mapping.select(F.col("old_id").alias("customer_id"))
    return customers.join(m, "customer_id", "left_anti").select(CUSTOMER_COLUMNS)


def customer_lookup(customers: DataFrame) -> DataFrame:
    """For each id of the typed customers table, the surviving customer.

    Columns: source_id (the id a sale may carry), customer_id, customer_name
    and city_id of the survivor.  Joining sales to this table repoints them
    and attaches the customer in one pass over the fact table.

    One grouped aggregate finds each duplicate group's survivor (the
    smallest id, with its own name) and one join hands it to the members;
    rows outside a group of two or more, and rows that cannot merge, name
    themselves.  ``merge_pairs`` and ``surviving_customers`` read the merge
    mapping and the merged customers table off this result, so all three
    agree by construction.
    """
    named = customers.withColumn("name_key", name_key("customer_name"))
    groups = (
        _mergeable(named)
        .groupBy("name_key", "city_id")
        .agg(F.min(F.struct("customer_id", "customer_name")).alias("keep"), F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select("name_key", "city_id", F.col("keep.customer_id").alias("keep_id"),
                F.col("keep.customer_name").alias("keep_name"))
    )
    merged = F.col("keep_id").isNotNull()
    # Both sides come out of aggregates, so no size check runs them twice:
    # adaptive execution broadcasts the groups when their shuffle output is
    # measured small and otherwise keeps the shuffled join.
    return named.join(groups, ["name_key", "city_id"], "left").select(
        F.col("customer_id").alias("source_id"),
        F.when(merged, F.col("keep_id")).otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(merged, F.col("keep_name")).otherwise(F.col("customer_name")).alias("customer_name"),
        "city_id",
    )


def merge_pairs(lookup: DataFrame) -> DataFrame:
    """The merge mapping (old_id, keep_id) read off ``customer_lookup``."""
    return lookup.where(F.col("source_id") != F.col("customer_id")).select(
        F.col("source_id").alias("old_id"), F.col("customer_id").alias("keep_id"))


def surviving_customers(lookup: DataFrame) -> DataFrame:
    """The customers table after the merge, read off ``customer_lookup``:
    the rows that name themselves."""
    return lookup.where(F.col("source_id") == F.col("customer_id")).select(CUSTOMER_COLUMNS)


def duplicates_after_merge(merged_customers: DataFrame) -> DataFrame:
    """Same-name, same-city groups left after the merge; empty when it worked."""
    return (
        _mergeable(merged_customers)
        .groupBy(name_key("customer_name").alias("name_key"), "city_id")
        .agg(F.min("customer_name").alias("customer_name"), F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select("customer_name", "city_id", "cnt")
    )


def missing_customer_refs(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: the number of sales whose customer id matches no customer."""
    ids = customers.select("customer_id").distinct()
    return sales.select("customer_id").join(ids, "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("missing_customer_refs")
    )


def customers_per_city_after_merge(customers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Customers per city before and after the merge, and how many retired.

    One pass over the customers table: each row is flagged as retired or not
    and counted.  Order: city_id, NULL first.
    """
    m = mapping.select(F.col("old_id").alias("customer_id"), F.lit(1).alias("retired_flag"))
    flagged = customers.join(m, "customer_id", "left")
    return (
        flagged.groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("customers_before"),
            F.count(F.when(F.col("retired_flag").isNull(), 1)).alias("customers_after"),
        )
        .withColumn("retired", F.col("customers_before") - F.col("customers_after"))
        .orderBy(F.col("city_id").asc_nulls_first())
    )
