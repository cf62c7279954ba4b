"""Typed loads of the raw feeds.

The typed tables keep the declared primary keys: one row per customer id and
per product id.  The sales load keeps every delivered row; choosing the
current version of each sale is ``operators.current.upsert_current_sales``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery import schemas
from roastery.functions import parse_sale_date


def load_sales(raw_sales: DataFrame) -> DataFrame:
    """One typed row per delivered sale row; sale_date parsed from month/day/year."""
    return raw_sales.select(
        F.col("sale_id").cast("bigint"),
        parse_sale_date("sale_date").alias("sale_date"),
        F.col("product_id").cast("bigint"),
        F.col("quantity").cast("int"),
        F.col("customer_id").cast("bigint"),
        F.col("total_amount").cast(schemas.MONEY),
        F.col("rating").cast("int"),
        F.col("source_file"),
        F.col("ingested_at"),
    )


def _one_row_per_key(df: DataFrame, key: str, name: str, second: str) -> DataFrame:
    """Keep, per key, the row with the smallest name (NULL last), then the
    smallest second column (NULL last).

    ``min`` over a struct compares fields left to right; the leading NULL
    flags put NULL values after all others.  The aggregate combines rows map
    side, so a key repeated on many rows never gathers them in one task.
    """
    best = F.min(F.struct(
        F.col(name).isNull().alias("n0"), F.col(name).alias("n"),
        F.col(second).isNull().alias("s0"), F.col(second).alias("s"),
    )).alias("best")
    return df.groupBy(key).agg(best).select(
        key, F.col("best.n").alias(name), F.col("best.s").alias(second)
    )


def load_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer id, as the primary key requires.

    Where an id has several rows the smallest name in binary order wins
    (NULL last), then the smallest city id (NULL last).  Values are copied
    unchanged: no trimming, case change or merging of people.
    """
    return _one_row_per_key(raw_customers, "customer_id", "customer_name", "city_id").select(
        F.col("customer_id").cast("bigint"), F.col("customer_name"), F.col("city_id").cast("int")
    )


def load_products(raw_products: DataFrame) -> DataFrame:
    """One row per product id: smallest name (NULL last), then smallest price."""
    return _one_row_per_key(raw_products, "product_id", "product_name", "price").select(
        F.col("product_id").cast("bigint"), F.col("product_name"), F.col("price").cast(schemas.PRICE)
    )


def load_cities(raw_cities: DataFrame) -> DataFrame:
    """The city directory with its declared types, values unchanged."""
    return raw_cities.select([F.col(f.name).cast(f.dataType) for f in schemas.CITIES.fields])
