"""Schemas of the raw feeds and of the typed tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(10, 2)
TOTAL = T.DecimalType(22, 2)      # sum of DECIMAL(12,2)
RATIO = T.DecimalType(23, 2)      # a rounded quotient
EXPECTED = T.DecimalType(21, 2)   # price times quantity
DIFF = T.DecimalType(22, 2)       # amount minus expected

# Longest name the typed tables accept (VARCHAR(255)), in code points.
MAX_NAME_LENGTH = 255

RAW_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_amount", MONEY),
    T.StructField("rating", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_amount", MONEY),
    T.StructField("rating", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("city_id", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", PRICE),
])

CITIES = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("estimated_rent", T.IntegerType()),
    T.StructField("city_rank", T.IntegerType()),
])

FEED_BATCHES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("sender", T.StringType()),
])

OUTLETS = T.StructType([
    T.StructField("outlet_id", T.LongType()),
    T.StructField("outlet_name", T.StringType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
])

SALE_OUTLETS = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("outlet_id", T.LongType()),
])

SHOP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SALES_COLUMNS = [f.name for f in SALES.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

REPORT_COLUMNS = [
    "sale_id", "sale_date", "customer_id", "customer_name", "city_id", "product_id",
    "product_name", "product_price", "quantity", "expected_total", "total_amount", "rating",
]

CITY_SUMMARY = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("unique_customers", T.LongType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_units_sold", T.LongType()),
    T.StructField("total_revenue", TOTAL),
    T.StructField("avg_order_value", RATIO),
    T.StructField("avg_rating", RATIO),
])
