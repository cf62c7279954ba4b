"""The raw input tables, read from one folder of Parquet files.

Each table is read with its declared schema, so a file with a changed or
missing column fails at once instead of flowing on with inferred types, and
column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roastery import schemas


@dataclass(frozen=True)
class RawTables:
    """The raw feeds of the retailer; exports come without cities and the manifest."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    cities: DataFrame | None = None
    batches: DataFrame | None = None


def read_parquet_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read ``sale_records``, ``customer_roster``, ``product_catalog``,
    ``city_directory`` and ``feed_batches`` from ``folder``."""
    root = folder.rstrip("/")
    return RawTables(
        sales=read_parquet_table(spark, f"{root}/sale_records.parquet", schemas.RAW_SALES),
        customers=read_parquet_table(spark, f"{root}/customer_roster.parquet", schemas.CUSTOMERS),
        products=read_parquet_table(spark, f"{root}/product_catalog.parquet", schemas.PRODUCTS),
        cities=read_parquet_table(spark, f"{root}/city_directory.parquet", schemas.CITIES),
        batches=read_parquet_table(spark, f"{root}/feed_batches.parquet", schemas.FEED_BATCHES),
    )
