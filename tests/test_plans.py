"""Physical plan checks: built-in expressions only, pruned scans, windows
only over aggregated rows, and the catalogue joined by broadcast."""

import pytest

from roastery import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORT_JOBS = ["city_kpis", "top_cities", "monthly_growth", "top_products_by_units", "top_customers",
               "city_product_demand", "feed_rejects", "constraint_violations", "merge_plan"]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def formatted(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name, columns", [
    ("duplicate_sale_ids", "struct<sale_id:bigint>"),
    ("feed_file_reconciliation", "struct<source_file:string,ingested_at:timestamp>"),
    ("null_profile_customers", "struct<customer_id:bigint,customer_name:string,city_id:int>"),
])
def test_scan_reads_only_needed_columns(spark, data_dir, name, columns):
    text = formatted(spark, getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert f"ReadSchema: {columns}" in text, text


def test_catalogue_is_broadcast(spark, data_dir):
    text = plan_text(jobs.city_kpis(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_single_partition_windows_run_after_aggregation(spark, data_dir):
    text = plan_text(jobs.monthly_moving_average(spark, f"{data_dir}/sf0.001"))
    window_at = text.find("Window")
    assert window_at >= 0
    assert "HashAggregate" in text[window_at:]  # the window's input is aggregated months
