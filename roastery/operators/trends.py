"""Monthly trends.

Months without sales have no row and are not filled; the growth and moving
average windows count rows, not calendar months.  Windows run only after
the sales are reduced to one row per month, so their single partition holds
a few dozen rows whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions import ratio
from roastery.operators.reports import estimated_buyers
from roastery.schemas import TOTAL


def _months(report: DataFrame) -> DataFrame:
    return report.where(F.col("sale_date").isNotNull()).withColumn("month", F.date_format("sale_date", "yyyy-MM"))


def monthly_trend(report: DataFrame) -> DataFrame:
    """Orders, revenue, order value and rating per YYYY-MM month with sales."""
    return (
        _months(report).groupBy("month")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_revenue"),
             F.count("total_amount").alias("amounts"), F.sum("rating").alias("rating_sum"),
             F.count("rating").alias("rating_count"))
        .select("month", F.col("total_orders").cast("bigint"), F.col("total_revenue").cast(TOTAL),
                ratio("total_revenue", "amounts").alias("avg_order_value"),
                ratio("rating_sum", "rating_count").alias("avg_rating"))
        .orderBy("month")
    )


def _in_order() -> Window:
    # One partition: the input is one row per month.
    return Window.orderBy("month")


def monthly_growth(trend: DataFrame) -> DataFrame:
    """Revenue and its percentage change from the previous month with sales."""
    prev = F.lag("total_revenue").over(_in_order())
    return (
        trend.select("month", F.col("total_revenue").alias("revenue"), prev.alias("prev"))
        .select("month", "revenue", ratio((F.col("revenue") - F.col("prev")) * 100, F.col("prev"))
                .alias("revenue_growth_percent"))
        .orderBy("month")
    )


def monthly_moving_average(trend: DataFrame) -> DataFrame:
    """Revenue and the mean of it and up to two rows before it."""
    frame = _in_order().rowsBetween(-2, 0)
    return (
        trend.select("month", F.col("total_revenue").alias("revenue"),
                     F.sum("total_revenue").over(frame).alias("s"), F.count("total_revenue").over(frame).alias("c"))
        .select("month", "revenue", ratio("s", "c").alias("moving_avg_3m"))
        .orderBy("month")
    )


def approx_monthly_buyers(report: DataFrame) -> DataFrame:
    """Exact orders and estimated distinct buyers per month."""
    return (
        _months(report).groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"),
             estimated_buyers().alias("approx_unique_customers"))
        .orderBy("month")
    )


def monthly_city_revenue(report: DataFrame) -> DataFrame:
    """Orders, revenue and order value per month and city, with each city's
    share of the month's revenue in percent.

    The share's window runs after the sales are reduced to one row per
    month and city, so a month's partition holds one row per city.
    Order: month, city_id NULL first.
    """
    per_month = (
        _months(report).groupBy("month", "city_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"),
             F.count("total_amount").alias("amounts"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return (
        per_month.select("month", "city_id", F.col("orders").cast("bigint"), F.col("revenue").cast(TOTAL),
                         ratio("revenue", "amounts").alias("avg_order_value"),
                         ratio(F.col("revenue") * 100, month_total).alias("share_of_month_percent"))
        .orderBy("month", F.col("city_id").asc_nulls_first())
    )
