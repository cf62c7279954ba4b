"""Every job against its independent DuckDB statement."""

import os

import pytest

from compare import differences, duckdb_connection, duckdb_rows, spark_rows
from roastery import jobs
from roastery.operators.duckdb_statements import STATEMENTS

ORDERED = {
    "duplicate_customers", "duplicate_products", "duplicate_sales", "duplicate_customer_groups",
    "duplicate_customer_rows", "merge_plan", "merge_impact", "customers_per_city_after_merge",
    "customers_without_sales", "amount_mismatch_sample", "repair_impact_by_city", "report_preview",
    "city_kpis", "city_comparison", "city_summary", "export_summary_csv", "top_cities", "city_market_profile",
    "product_demand", "top_products_by_units", "top_products_by_revenue", "best_selling_products",
    "top_rated_products", "city_product_demand", "top_product_per_city", "top_city_products", "top_customers",
    "monthly_trend", "monthly_growth", "monthly_moving_average", "repeat_buyers_by_city", "monthly_city_revenue",
    "rating_distribution_by_product", "rent_per_buyer_by_city", "late_delivery_audit",
    "cohort_retention", "products_bought_together", "outlet_performance", "like_for_like_growth", "city_action_plan",
    "month_close_restatement", "next_product_offers", "trailing_quarter_spend", "sale_history", "published_version_changes",
    "product_promotion_plan", "outlet_opening_effect",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, folder, name):
    con = duckdb_connection(folder)
    dcols, drows = duckdb_rows(con, STATEMENTS[name])
    scols, srows = spark_rows(getattr(jobs, name)(spark, folder))
    assert scols == dcols
    assert differences(drows, srows) == []
    if name in ORDERED:
        assert srows == drows
