"""Tables for dashboards: measures for every total, and how order values spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions import ratio
from roastery.operators.reports import SKETCH_BITS
from roastery.schemas import MONEY, TOTAL

PERCENTILE_STEPS = 1000  # a percentile's rank is right to one part in so many

CUBE = {"month": "all_months", "city_id": "all_cities", "product_id": "all_products"}


def month_of(date: str) -> Column:
    return F.date_format(date, "yyyy-MM")


def sales_cells(report: DataFrame) -> DataFrame:
    """Sums for each month, city and product with sales, and a sketch of their buyers.

    Sums and sketches add up, so every total can be taken from these rows
    without reading the sales again.
    """
    return report.groupBy(month_of("sale_date").alias("month"), "city_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers"),
        F.sum("quantity").alias("items_sold"), F.sum("total_amount").alias("revenue"),
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("ratings"))


def sales_cube(cells: DataFrame) -> DataFrame:
    """The sales measures for every combination of month, city and product, and for all totals over them.

    ``cells`` is the stored result of ``sales_cells``.  The columns all_months,
    all_cities and all_products tell totals from sales without a month or
    city.
    """
    totals = cells.cube(*CUBE).agg(
        *[(F.grouping(c) == 1).alias(total) for c, total in CUBE.items()],
        F.sum("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers"),
        *[F.sum(c).alias(c) for c in ("items_sold", "revenue", "rating_sum", "ratings")])
    return totals.where("orders > 0").select(
        *CUBE, *CUBE.values(), "orders", F.hll_sketch_estimate("buyers").alias("unique_customers"), "items_sold",
        F.col("revenue").cast(TOTAL), ratio("revenue", "orders").alias("aov"), ratio("rating_sum", "ratings").alias("avg_rating"))


def order_value_percentiles(report: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)) -> DataFrame:
    """The order values below which given shares of a city's orders lie, month by month.

    Each task sums up its sales in a quantile summary of bounded size, so no
    group is ever sorted whole.  Order: city_id with NULL first, month, percent.
    """
    asked = sorted(set(percents))
    values = F.percentile_approx("total_amount", [p / 100 for p in asked], PERCENTILE_STEPS)
    groups = (report.where("sale_date IS NOT NULL AND total_amount IS NOT NULL").groupBy("city_id", month_of("sale_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), values.alias("values")))
    return (groups.select("city_id", "month", F.inline(F.arrays_zip(F.array(*map(F.lit, asked)).alias("percent"), F.col("values").alias("order_value"))), "orders")
            .select("city_id", "month", "percent", "orders", F.col("order_value").cast(MONEY))
            .orderBy(F.col("city_id").asc_nulls_first(), "month", "percent"))
