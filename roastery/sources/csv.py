"""Readers of the exported CSV files.

The exports are comma-separated with double-quoted fields, one header line
and possibly CRLF line ends.  Fields bind by position to the declared
schema, never by inference.  A doubled quote inside a field is an escaped
quote, ``\\N`` is NULL, and a value that does not fit its type becomes NULL
instead of failing the load, so the constraint audit can report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery import schemas
from roastery.functions.dates import US_DATE_FORMAT, US_DATE_PATTERN, parse_sale_date
from roastery.sources.raw import RawTables

EXPORTED_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _reader(spark: SparkSession, schema: T.StructType):
    return (
        spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
        .option("nullValue", "\\N").option("mode", "PERMISSIVE")
    )


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer rows (customer_id, customer_name, city_id) from CSV files."""
    return _reader(spark, schemas.CUSTOMERS).csv(path)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Product rows (product_id, product_name, price); a quoted price becomes a decimal."""
    return _reader(spark, schemas.PRODUCTS).csv(path)


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """City rows; quoted population and rent become numbers."""
    return _reader(spark, schemas.CITIES).csv(path)


def read_exported_tables(spark: SparkSession, customers: str, products: str, sales: str, line_end: str = "\r\n") -> RawTables:
    """The raw tables from full CSV exports, the delivered sales with their file and arrival time.

    Names may hold line breaks, so each file is read by one task; large
    tables are best exported to many files.  An empty quoted text stays
    empty, and text that is exactly ``\\N`` is NULL.
    """
    def table(path: str, schema: T.StructType) -> DataFrame:
        exact = _reader(spark, schema).option("multiLine", True).option("lineSep", line_end).option("emptyValue", "")
        return exact.option("timestampFormat", EXPORTED_TIME).csv(path)

    return RawTables(table(sales, schemas.RAW_SALES), table(customers, schemas.CUSTOMERS), table(products, schemas.PRODUCTS))


SALES_CSV = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_amount", schemas.MONEY),
    T.StructField("rating", T.IntegerType()),
])


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw sale rows from exported CSV files, in the feed's raw layout.

    ``source_file`` is the name of the file that carried the row and
    ``ingested_at`` its modification time, both from the reader's file
    metadata.  ``sale_date`` stays text; ``typed_sales_csv`` parses it.
    An empty rating is NULL, never 0.
    """
    df = _reader(spark, SALES_CSV).csv(path)
    return df.select(
        *[F.col(f.name) for f in SALES_CSV.fields],
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    )


def typed_sales_csv(spark: SparkSession, path: str, date_format: str = US_DATE_FORMAT,
                    date_pattern: str = US_DATE_PATTERN) -> DataFrame:
    """Sale rows from CSV with the month/day/year text converted to a DATE."""
    raw = read_sales_csv(spark, path)
    return raw.withColumn("sale_date", parse_sale_date("sale_date", date_format, date_pattern)).select(
        schemas.SALES_COLUMNS)
