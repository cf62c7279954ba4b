"""A small hand-worked set of raw tables.

Customers, products and sales are made up for the tests; each row has a
purpose, noted beside it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from roastery import schemas
from roastery.sources.raw import RawTables

T0 = dt.datetime(2024, 7, 1, 3, 0, 0)

CUSTOMERS = [
    (1, "Ann Lee", 1),
    (2, "Bo Tan", 1),
    (9, "Ann Lee", 1),     # same person as 1
    (10, "ann lée", 1),    # same person again: case and accent differ
    (11, "Ann Lee", 2),    # same name, other city: another person
    (12, "Cy Roy", 2),
]

PRODUCTS = [
    (1, "Tea", Decimal("10.00")),
    (2, "Mug", Decimal("2.50")),
    (3, "Tea", Decimal("12.00")),  # second product named Tea
]


def sale(sale_id, date, product, qty, customer, amount, rating, file="day1.csv", at=T0):
    return (sale_id, date, product, qty, customer, None if amount is None else Decimal(amount), rating, file, at)


SALES = [
    sale(1, "1/5/2024", 1, 2, 1, "20.00", 5),          # unpadded date
    sale(2, "01/20/2024", 2, 4, 9, "11.00", 4),        # retired customer, wrong amount
    sale(3, "2/1/2024", 3, 2, 2, "24.00", None),       # second product named Tea
    sale(4, "4/9/2024", 1, 1, 11, "10.00", 3),         # March has no sales
    sale(5, "4/9/2024", 1, 1, 11, "10.00", None),      # looks like sale 4, and stays
    sale(6, "5/2/2024", 2, 0, 11, "0.00", None),       # month with zero revenue
    sale(7, "6/2/2024", 2, 2, 11, "5.00", 2),          # growth from zero
]

CITIES = [
    (1, "Alpha", 1000, 500, 1),
    (2, "Beta", 2000, None, 2),
    (3, "Gamma", 3000, 700, 3),  # no sales
]

BATCHES = [("day1.csv", T0, 7, "hub-01")]


def raw_tables(spark: SparkSession, sales=None, customers=None, products=None, cities=None, batches=None) -> RawTables:
    return RawTables(
        sales=spark.createDataFrame(SALES if sales is None else sales, schemas.RAW_SALES),
        customers=spark.createDataFrame(CUSTOMERS if customers is None else customers, schemas.CUSTOMERS),
        products=spark.createDataFrame(PRODUCTS if products is None else products, schemas.PRODUCTS),
        cities=spark.createDataFrame(CITIES if cities is None else cities, schemas.CITIES),
        batches=spark.createDataFrame(BATCHES if batches is None else batches, schemas.FEED_BATCHES),
    )


def written_tables(spark: SparkSession, folder: str) -> str:
    """The hand-worked tables as the Parquet files that jobs read; returns ``folder``."""
    raw = raw_tables(spark)
    for name, table in {"sale_records": raw.sales, "customer_roster": raw.customers, "product_catalog": raw.products,
                        "city_directory": raw.cities, "feed_batches": raw.batches}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder
