"""The reports as named views over the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import reports
from roastery.plans.publish import read_published

VIEWS_OVERVIEW = """
SELECT 'v_sales_report' AS view_name, count(*) AS row_count, count(DISTINCT struct(city_id)) AS cities,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(32,2)) AS revenue
FROM v_sales_report
UNION ALL
SELECT 'v_sales_summary', count(*), count(DISTINCT struct(city_id)), coalesce(sum(total_orders), 0),
       CAST(sum(total_revenue) AS DECIMAL(32,2))
FROM v_sales_summary
ORDER BY view_name
"""


def define_report_views(spark: SparkSession, root: str, products: DataFrame) -> None:
    """Define ``v_sales_report`` and ``v_sales_summary`` over one published version, replacing earlier ones.

    The published sales are clean already, so a report reads them as they
    are, without choosing current versions again.
    """
    sales, customers = read_published(spark, root)
    report = reports.sales_report(sales, customers, products)
    report.createOrReplaceTempView("v_sales_report")
    reports.city_summary(reports.city_kpis(report)).createOrReplaceTempView("v_sales_summary")
