"""Reconciling sale amounts with catalogue prices.

The catalogue price is authoritative: a sale's amount should be price times
quantity, compared exactly.  Sales are joined to the catalogue once
(``price_sales``); the mismatch audit, the sample, the repair and the
per-city impact all read that one join.  The catalogue is small
enough for Spark to broadcast, so the fact table isn't shuffled for this step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.schemas import MONEY, SALES_COLUMNS


def price_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with their catalogue product attached (left join, one row per sale).

    Adds product_name, product_price, has_product, expected_total (price
    times quantity, DECIMAL(21,2)), mismatch (amount differs, all operands
    present), amount_before (the delivered amount) and replaces total_amount
    by the repaired amount.
    """
    catalogue = products.select(
            F.col("product_id").alias("catalogue_id"), "product_name",
            F.col("price").alias("product_price"), F.lit(True).alias("has_product"),
        )
    joined = sales.join(catalogue, sales["product_id"] == catalogue["catalogue_id"], "left").drop("catalogue_id")
    expected = F.col("product_price") * F.col("quantity")
    mismatch = F.coalesce(F.col("total_amount") != expected, F.lit(False))
    return (
        joined.withColumn("has_product", F.coalesce("has_product", F.lit(False)))
        .withColumn("expected_total", expected)
        .withColumn("mismatch", mismatch)
        .withColumn("amount_before", F.col("total_amount"))
        # ANSI cast: an amount too large for DECIMAL(12,2) fails the job
        # instead of being stored as NULL.
        .withColumn("total_amount", F.when(F.col("mismatch"), expected.cast(MONEY)).otherwise(F.col("total_amount")))
    )


def amount_mismatch_count(sales: DataFrame, products: DataFrame, alias: str = "mismatches") -> DataFrame:
    """One row: sales of a catalogue product whose amount differs from price times quantity."""
    return price_sales(sales, products).agg(F.count(F.when(F.col("mismatch"), 1)).alias(alias))


def amount_mismatch_sample(sales: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` worst mismatches by absolute difference, ties by sale_id.

    ``orderBy`` followed by ``limit`` plans as a top-k, so no full sort.
    """
    return (
        price_sales(sales, products)
        .where("mismatch")
        .select(
            "sale_id", "product_id", "product_name", "quantity", "product_price",
            F.col("amount_before").alias("total_amount"), "expected_total",
            (F.col("amount_before") - F.col("expected_total")).alias("diff"),
        )
        .orderBy(F.abs("diff").desc(), F.col("sale_id").asc())
        .limit(n)
    )


def repair_amounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with mismatched amounts replaced by price times quantity.

    Unknown products, NULL prices, quantities and amounts stay as they are;
    applying the repair twice changes nothing.
    """
    return price_sales(sales, products).select(SALES_COLUMNS)


def mismatches_after_repair(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The mismatch count over repaired sales; 0 when the repair worked."""
    return amount_mismatch_count(repair_amounts(sales, products), products, alias="mismatches_after_fix")


def repair_impact_by_city(report_with_before: DataFrame) -> DataFrame:
    """Per city, revenue before and after the repair and how many rows changed.

    Expects reporting rows with the delivered amount as ``amount_before``.
    Order: city_id, NULL first.
    """
    return (
        report_with_before.groupBy("city_id")
        .agg(
            F.sum("amount_before").alias("revenue_before"),
            F.sum("total_amount").alias("revenue_after"),
            F.count(F.when(~F.col("total_amount").eqNullSafe(F.col("amount_before")), 1)).alias("repaired_rows"),
        )
        .withColumn("difference", F.col("revenue_after") - F.col("revenue_before"))
        .select("city_id", "revenue_before", "revenue_after", "difference", "repaired_rows")
        .orderBy(F.col("city_id").asc_nulls_first())
    )
