"""Audits of the raw and typed tables: NULL profiles, duplicate keys and
the declared constraints.

Every audit is one scan and at most one shuffle on the audited key, with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions import name_key
from roastery.schemas import MAX_NAME_LENGTH


def null_counts(df: DataFrame, columns: list[str], prefix: str = "null_") -> DataFrame:
    """One row: per column, the number of NULLs.  A sum over no rows is NULL."""
    return df.agg(*[F.sum(F.col(c).isNull().cast("bigint")).alias(f"{prefix}{c}") for c in columns])


def null_profile_customers(customers: DataFrame) -> DataFrame:
    return null_counts(customers, ["customer_id", "customer_name", "city_id"])


def null_profile_products(products: DataFrame) -> DataFrame:
    return null_counts(products, ["product_id", "product_name", "price"])


def null_profile_sales(sales: DataFrame) -> DataFrame:
    return null_counts(
        sales, ["sale_id", "sale_date", "product_id", "quantity", "customer_id", "total_amount", "rating"]
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values on two or more rows, with their row count ``cnt``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers, ["customer_id"])


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    return duplicate_keys(products, ["product_id"])


def duplicate_sale_ids(sales: DataFrame) -> DataFrame:
    return duplicate_keys(sales, ["sale_id"])


def _name_groups(df: DataFrame, name: str, other: str) -> DataFrame:
    return df.groupBy(name_key(name).alias("name_key"), other)


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Same name (case and accents folded) in the same city under several ids.

    NULL names of one city form one group; a NULL city groups like a value.
    Order: cnt desc, customer_name, city_id, NULLs first.
    """
    return (
        _name_groups(customers, "customer_name", "city_id")
        .agg(F.min("customer_name").alias("customer_name"), F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select("customer_name", "city_id", "cnt")
        .orderBy(F.col("cnt").desc(), F.col("customer_name").asc_nulls_first(), F.col("city_id").asc_nulls_first())
    )


def duplicate_products(products: DataFrame) -> DataFrame:
    """Same name (case and accents folded) at the same price under several ids.

    Order: cnt desc, product_name, price, NULLs first.
    """
    return (
        _name_groups(products, "product_name", "price")
        .agg(F.min("product_name").alias("product_name"), F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select("product_name", "price", "cnt")
        .orderBy(F.col("cnt").desc(), F.col("product_name").asc_nulls_first(), F.col("price").asc_nulls_first())
    )


SALE_LOOKALIKE_KEYS = ["sale_date", "customer_id", "product_id", "quantity", "total_amount"]


def duplicate_sales(current_sales: DataFrame) -> DataFrame:
    """Distinct sales equal in everything but id and rating; NULL equals NULL.

    Order: cnt desc, then the five keys, NULLs first.
    """
    return duplicate_keys(current_sales, SALE_LOOKALIKE_KEYS).orderBy(
        F.col("cnt").desc(), *[F.col(k).asc_nulls_first() for k in SALE_LOOKALIKE_KEYS]
    )


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Duplicate customer groups with their member ids, ascending, joined by commas.

    Grouped as ``duplicate_customers``.  The id list is the report itself,
    so each group's ids are gathered; partial aggregation still combines
    them map side.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("customer_id")), lambda x: x.cast("string")), ",")
    return (
        _name_groups(customers, "customer_name", "city_id")
        .agg(F.min("customer_name").alias("customer_name"), ids.alias("ids_in_group"),
             F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select("customer_name", "city_id", "ids_in_group", "cnt")
        .orderBy(F.col("cnt").desc(), F.col("customer_name").asc_nulls_first(), F.col("city_id").asc_nulls_first())
    )


def duplicate_customer_rows(customers: DataFrame) -> DataFrame:
    """Every row of every mergeable duplicate group, survivor included.

    Order: customer_name, city_id, customer_id.
    """
    from roastery.operators.merge import duplicate_members

    return (
        duplicate_members(customers)
        .select("customer_id", "customer_name", "city_id")
        .orderBy("customer_name", "city_id", "customer_id")
    )


def _rule_rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame with one column per rule into (table, rule, violations) rows."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def _unique_violations(col: str) -> Column:
    return F.count(col) - F.count_distinct(col)


def constraint_violations(raw_customers: DataFrame, raw_products: DataFrame, sales: DataFrame) -> DataFrame:
    """One count per declared rule of the three tables, zeros included.

    Rules: not_null per column, max_length of names (over 255 code points),
    unique primary keys (non-null rows minus distinct values) and the two
    foreign keys of the sales table, counted over every row.
    """
    def too_long(c: str) -> Column:
        return F.count(F.when(F.char_length(c) > MAX_NAME_LENGTH, 1))

    def nulls(c: str) -> Column:
        return F.count(F.when(F.col(c).isNull(), 1))

    cust_rules = ["not_null:customer_id", "not_null:customer_name", "not_null:city_id",
                  "max_length:customer_name", "unique:customer_id"]
    cust = raw_customers.agg(
        nulls("customer_id").alias(cust_rules[0]), nulls("customer_name").alias(cust_rules[1]),
        nulls("city_id").alias(cust_rules[2]), too_long("customer_name").alias(cust_rules[3]),
        _unique_violations("customer_id").alias(cust_rules[4]),
    )
    prod_rules = ["not_null:product_id", "not_null:product_name", "not_null:price",
                  "max_length:product_name", "unique:product_id"]
    prod = raw_products.agg(
        nulls("product_id").alias(prod_rules[0]), nulls("product_name").alias(prod_rules[1]),
        nulls("price").alias(prod_rules[2]), too_long("product_name").alias(prod_rules[3]),
        _unique_violations("product_id").alias(prod_rules[4]),
    )
    sale_cols = ["sale_id", "sale_date", "product_id", "quantity", "customer_id", "total_amount"]
    sale_rules = [f"not_null:{c}" for c in sale_cols] + ["unique:sale_id", "foreign_key:customer_id",
                                                         "foreign_key:product_id"]
    customer_ids = raw_customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("known_customer"), F.lit(True).alias("customer_found")).distinct()
    product_ids = raw_products.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("known_product")).distinct().withColumn("product_found", F.lit(True))
    checked = (
        sales.join(customer_ids, sales["customer_id"] == customer_ids["known_customer"], "left")
        .join(product_ids, sales["product_id"] == product_ids["known_product"], "left")
    )
    sale = checked.agg(
        *[nulls(c).alias(f"not_null:{c}") for c in sale_cols],
        _unique_violations("sale_id").alias("unique:sale_id"),
        F.count(F.when(F.col("customer_found").isNull(), 1)).alias("foreign_key:customer_id"),
        F.count(F.when(F.col("product_found").isNull(), 1)).alias("foreign_key:product_id"),
    )
    parts = [
        _rule_rows("customer_roster", cust, cust_rules),
        _rule_rows("product_catalog", prod, prod_rules),
        _rule_rows("sale_records", sale, sale_rules),
    ]
    return reduce(DataFrame.unionByName, parts)
