"""From exported CSV files to the exported city summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import reports
from roastery.plans.pipeline import SalesPipeline
from roastery.session import apply_scale_settings, scratch_path
from roastery.sources.csv import read_exported_tables
from roastery.sources.export import read_summary_csv, write_summary_csv


def csv_to_summary(spark: SparkSession, customers: str, products: str, sales: str, summary: str) -> DataFrame:
    """Load, merge, repair and report on the CSV files of three tables.

    Writes the city summary to the CSV file ``summary`` and returns it as
    read back, highest revenue first.
    """
    apply_scale_settings(spark, [customers, sales])
    tables = read_exported_tables(spark, customers, products, sales)
    report = SalesPipeline(tables, scratch_path(spark, "from_csv")).report
    write_summary_csv(reports.city_summary(reports.city_kpis(report)), summary)
    return read_summary_csv(spark, summary)
