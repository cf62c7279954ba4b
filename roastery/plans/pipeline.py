"""The stages of the sales pipeline, in their required order.

Audits see the raw tables.  Then the current version of each sale is
chosen, duplicate customers are merged, amounts are repaired, and the
reports read the resulting clean sales.  Reporting on raw data would
overstate buyers and revenue.

Each stage is a lazy DataFrame, so a report reads only the columns and
stages it needs.  The customer lookup (each customer id with its survivor)
is reused by several stages, and the merge mapping and the merged customers
are read off it; with a working folder it is written once and read back
(cutting lineage).  The fact table is scanned once per report: it is
shuffled by sale id to choose current versions, and joined to the catalogue
and the customer lookup, which Spark broadcasts when their bytes allow it;
otherwise adaptive execution splits the hot keys of a shuffled join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import current, merge, reconcile
from roastery.schemas import REPORT_COLUMNS, SALES_COLUMNS
from roastery.sources import loads
from roastery.sources.raw import RawTables, read_raw_tables
from roastery.sources.tables import store


def enrich_sales(sales: DataFrame, lookup: DataFrame, products: DataFrame) -> DataFrame:
    """Current sales repointed to surviving customers, with the customer and
    the catalogue product attached and amounts repaired.

    ``lookup`` is ``merge.customer_lookup``.  Adds has_customer, has_product,
    customer_name, city_id, product_name, product_price, expected_total and
    amount_before; keeps one row per sale.
    """
    people = lookup.select(
        F.col("source_id"), F.col("customer_id").alias("survivor_id"), "customer_name", "city_id",
        F.lit(True).alias("has_customer"))
    joined = (
        sales.join(people, sales["customer_id"] == people["source_id"], "left")
        .withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
        .withColumn("has_customer", F.coalesce("has_customer", F.lit(False)))
        .drop("source_id", "survivor_id")
    )
    return reconcile.price_sales(joined, products)


def report_rows(enriched: DataFrame, *extra: str) -> DataFrame:
    """The reporting view's rows out of ``enrich_sales`` output, with the columns ``extra``."""
    return enriched.where(F.col("has_customer") & F.col("has_product")).select(*REPORT_COLUMNS, *extra)


class SalesPipeline:
    """Lazily built stages over one set of raw tables.

    ``work_dir``, when given, is a folder where reused small tables are
    stored; each pipeline writes into its own fresh sub-folder.
    """

    def __init__(self, raw: RawTables, work_dir: str | None = None, current_sales: DataFrame | None = None):
        self.raw = raw
        self.work_dir = work_dir.rstrip("/") if work_dir else None
        self._current_override = current_sales

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, work_dir: str | None = None) -> "SalesPipeline":
        return cls(read_raw_tables(spark, folder), work_dir)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self.work_dir is None:
            return df
        return store(df, f"{self.work_dir}/{name}")

    # typed loads
    @cached_property
    def sales(self) -> DataFrame:
        return loads.load_sales(self.raw.sales)

    @cached_property
    def customers(self) -> DataFrame:
        return loads.load_customers(self.raw.customers)

    @cached_property
    def products(self) -> DataFrame:
        return loads.load_products(self.raw.products)

    @cached_property
    def cities(self) -> DataFrame:
        return loads.load_cities(self.raw.cities)

    # current versions
    @cached_property
    def current(self) -> DataFrame:
        if self._current_override is not None:
            return self._current_override.select(SALES_COLUMNS)
        return current.upsert_current_sales(self.sales)

    # customer merge
    @cached_property
    def merge_plan(self) -> DataFrame:
        return merge.merge_plan(self.customers)

    @cached_property
    def lookup(self) -> DataFrame:
        """Each customer id with its survivor; stored once per pipeline."""
        return self._keep(merge.customer_lookup(self.customers), "customer_lookup")

    @cached_property
    def mapping(self) -> DataFrame:
        return merge.merge_pairs(self.lookup)

    @cached_property
    def merged_customers(self) -> DataFrame:
        return merge.surviving_customers(self.lookup)

    @cached_property
    def remapped(self) -> DataFrame:
        return merge.remap_sales_customers(self.current, self.mapping)

    # one pass over current sales: repoint, attach customer and product, repair
    @cached_property
    def enriched(self) -> DataFrame:
        return enrich_sales(self.current, self.lookup, self.products)

    @cached_property
    def clean(self) -> DataFrame:
        """Current sales with customers merged and amounts repaired."""
        return self.enriched.select(SALES_COLUMNS)

    @cached_property
    def report_with_before(self) -> DataFrame:
        return report_rows(self.enriched, "amount_before")

    @cached_property
    def report(self) -> DataFrame:
        """The reporting view: one row per clean sale with a known customer and product."""
        return self.report_with_before.select(REPORT_COLUMNS)
