"""Runnable jobs: each takes a session and the folder of raw tables.

A job builds the pipeline over the folder's ``sale_records``,
``customer_roster``, ``product_catalog``, ``city_directory`` and
``feed_batches`` and returns the DataFrame of one report or audit.  Jobs that
write tables (loads, the upsert, the export, publishing and the quarantine)
write under the session's ``spark.checkpoint.dir``, each run in a fresh
sub-folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import audits, buyers, current, dashboards, feed, history, lookalikes, merge, outlets, planning, reconcile, reports, trends, visits
from roastery.plans import publish as publishing
from roastery.plans import views, withdraw
from roastery.plans.pipeline import SalesPipeline, enrich_sales, report_rows
from roastery.schemas import CITIES, CUSTOMERS, OUTLETS, PRODUCTS, SALE_OUTLETS, SALES, SHOP_EVENTS
from roastery.session import apply_scale_settings, scratch_path
from roastery.sources import export, loads, tables
from roastery.sources.raw import read_parquet_table, read_raw_tables
from roastery.sources.tables import read_table, store, write_table


SALES_TABLE_COLUMNS = ["sale_id", "sale_date", "product_id", "quantity", "customer_id", "total_amount", "rating"]


def _growing_tables(folder: str) -> list[str]:
    return [f"{folder.rstrip('/')}/{name}.parquet" for name in ("sale_records", "customer_roster")]


def pipeline(spark: SparkSession, folder: str) -> SalesPipeline:
    apply_scale_settings(spark, _growing_tables(folder))
    return SalesPipeline.from_folder(spark, folder, scratch_path(spark, "pipeline"))


def _written(spark: SparkSession, df: DataFrame, name: str, schema) -> DataFrame:
    path = scratch_path(spark, name)
    write_table(df, path)
    return read_table(spark, path, schema)


# --- loads ----------------------------------------------------------------

def load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales table, written and read back."""
    return _written(spark, loads.load_sales(read_raw_tables(spark, folder).sales), "sales", SALES)


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, loads.load_customers(read_raw_tables(spark, folder).customers), "customers", CUSTOMERS)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, loads.load_products(read_raw_tables(spark, folder).products), "products", PRODUCTS)


def load_cities(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, loads.load_cities(read_raw_tables(spark, folder).cities), "cities", CITIES)


def upsert_current_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The current sales table: one row per sale id, written and read back."""
    p = pipeline(spark, folder)
    return _written(spark, current.upsert_current_sales(p.sales), "current_sales", SALES)


# --- audits ---------------------------------------------------------------

def null_profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.null_profile_customers(read_raw_tables(spark, folder).customers)


def null_profile_products(spark: SparkSession, folder: str) -> DataFrame:
    return audits.null_profile_products(read_raw_tables(spark, folder).products)


def null_profile_sales(spark: SparkSession, folder: str) -> DataFrame:
    return audits.null_profile_sales(pipeline(spark, folder).sales)


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_customer_ids(read_raw_tables(spark, folder).customers)


def duplicate_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_product_ids(read_raw_tables(spark, folder).products)


def duplicate_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_sale_ids(read_raw_tables(spark, folder).sales)


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_customers(pipeline(spark, folder).customers)


def duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_products(pipeline(spark, folder).products)


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_sales(pipeline(spark, folder).current)


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_customer_groups(pipeline(spark, folder).customers)


def duplicate_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_customer_rows(pipeline(spark, folder).customers)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    apply_scale_settings(spark, _growing_tables(folder))
    raw = read_raw_tables(spark, folder)
    return audits.constraint_violations(raw.customers, raw.products, loads.load_sales(raw.sales))


# --- merge ----------------------------------------------------------------

def merge_plan(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).merge_plan


def merge_map(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mapping (written once, read back)."""
    p = pipeline(spark, folder)
    mapping = p.mapping
    if p.work_dir is None:
        mapping = store(mapping, scratch_path(spark, "merge_map"))
    return mapping


def merge_impact(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return merge.merge_impact(p.current, p.merge_plan)


def remap_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).remapped


def drop_merged_customers(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).merged_customers


def duplicates_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    return merge.duplicates_after_merge(pipeline(spark, folder).merged_customers)


def missing_customer_refs(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return merge.missing_customer_refs(p.remapped, p.merged_customers)


def customers_per_city_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return merge.customers_per_city_after_merge(p.customers, p.mapping)


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reports.customers_without_sales(p.merged_customers, p.report)


# --- amounts --------------------------------------------------------------

def amount_mismatch_count(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reconcile.amount_mismatch_count(p.remapped, p.products)


def amount_mismatch_sample(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    p = pipeline(spark, folder)
    return reconcile.amount_mismatch_sample(p.remapped, p.products, n=n)


def repair_amounts(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reconcile.repair_amounts(p.remapped, p.products)


def mismatches_after_repair(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reconcile.mismatches_after_repair(p.remapped, p.products)


def repair_impact_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.repair_impact_by_city(pipeline(spark, folder).report_with_before)


# --- publishing and export ------------------------------------------------

def _published(spark: SparkSession, p: SalesPipeline) -> str:
    root = scratch_path(spark, "published")
    result = publishing.publish_clean_tables(p, root, run_id="1")
    if not result.published:
        raise RuntimeError(f"post-checks failed, nothing published: {result.checks}")
    return root


def publish_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish merged customers and clean sales; return the published sales."""
    return publishing.clean_sales_of(spark, _published(spark, pipeline(spark, folder)))


def report_views(spark: SparkSession, folder: str, statement: str = views.VIEWS_OVERVIEW) -> DataFrame:
    """Publish, define the report views over the published version, and answer ``statement`` over them."""
    p = pipeline(spark, folder)
    views.define_report_views(spark, _published(spark, p), p.products)
    return spark.sql(statement)


def create_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Fill the tables customers, products and sales of a database, by default a new one; list their columns."""
    p = pipeline(spark, folder)
    filled = {"customers": p.customers, "products": p.products, "sales": p.current.select(SALES_TABLE_COLUMNS)}
    return tables.create_tables(spark, filled, database or f"retail_{uuid4().hex[:12]}")


def export_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the city summary CSV and return the file read back."""
    path = scratch_path(spark, "city_summary") + ".csv"
    export.write_summary_csv(city_summary(spark, folder), path)
    return export.read_summary_csv(spark, path)


# --- reports --------------------------------------------------------------

def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline(spark, folder).report


def report_row_check(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reports.report_row_check(p.sales, p.report)


def report_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Find the earliest rows by date and id alone, then build only these in full."""
    p = pipeline(spark, folder)
    first = store(reports.report_preview(p.report.select("sale_date", "sale_id"), n=n), scratch_path(spark, "earliest_sales"))
    rows = p.sales.join(first, p.sales["sale_id"].eqNullSafe(first["sale_id"]), "left_semi")
    return reports.report_preview(report_rows(enrich_sales(current.upsert_current_sales(rows), p.lookup, p.products)), n=n)


def report_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_date_range(pipeline(spark, folder).report)


def city_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_kpis(pipeline(spark, folder).report)


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_kpis(pipeline(spark, folder).report)


def city_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_comparison(reports.city_kpis(pipeline(spark, folder).report))


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_summary(reports.city_kpis(pipeline(spark, folder).report))


def top_cities(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return reports.top_cities(city_summary(spark, folder), n=n)


def city_market_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reports.city_market_profile(reports.city_kpis(p.report), p.cities)


def rent_per_buyer_by_city(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline(spark, folder)
    return reports.rent_per_buyer_by_city(reports.city_kpis(p.report), p.cities)


def approx_city_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_city_buyers(pipeline(spark, folder).report)


def repeat_buyers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_buyers_by_city(pipeline(spark, folder).report)


def product_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_demand(pipeline(spark, folder).report)


def top_products_by_units(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return reports.top_products_by_units(pipeline(spark, folder).report, n=n)


def top_products_by_revenue(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return reports.top_products_by_revenue(pipeline(spark, folder).report, n=n)


def best_selling_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return reports.best_selling_products(pipeline(spark, folder).report, n=n)


def top_rated_products(spark: SparkSession, folder: str, n: int = 5, min_ratings: int = 5) -> DataFrame:
    return reports.top_rated_products(pipeline(spark, folder).report, n=n, min_ratings=min_ratings)


def city_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_product_demand(pipeline(spark, folder).report)


def top_product_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_product_per_city(reports.city_product_demand(pipeline(spark, folder).report))


def top_city_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.top_city_products(reports.city_product_demand(pipeline(spark, folder).report), n=n)


def rating_distribution_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_distribution_by_product(pipeline(spark, folder).report)


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.top_customers(pipeline(spark, folder).report, n=n)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_trend(pipeline(spark, folder).report)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_growth(trends.monthly_trend(pipeline(spark, folder).report))


def monthly_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_moving_average(trends.monthly_trend(pipeline(spark, folder).report))


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_monthly_buyers(pipeline(spark, folder).report)


def monthly_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_city_revenue(pipeline(spark, folder).report)


# --- buyers, outlets and planning -------------------------------------------

def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    found = buyers.buyers(pipeline(spark, folder).report)
    return buyers.customer_value_scores(store(found, scratch_path(spark, "buyers")))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.cohort_retention(pipeline(spark, folder).report)


def _baskets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    each = store(buyers.customer_baskets(pipeline(spark, folder).report), scratch_path(spark, "customer_baskets"))
    return each, store(buyers.baskets(each), scratch_path(spark, "baskets"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.products_bought_together(_baskets(spark, folder)[1])


def next_product_offers(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    each, distinct = _baskets(spark, folder)
    pairs = store(buyers.products_bought_together(distinct), scratch_path(spark, "product_pairs"))
    return buyers.next_product_offers(each, distinct, pairs, n)


def trailing_quarter_spend(spark: SparkSession, folder: str, span: int = 90) -> DataFrame:
    return buyers.trailing_spend(pipeline(spark, folder).report, span)


def repeat_purchase_forecast(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    days = buyers.purchase_days(pipeline(spark, folder).report)
    return buyers.repeat_purchase_forecast(store(days, scratch_path(spark, "purchase_days")), day)


def likely_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return lookalikes.likely_duplicate_customers(pipeline(spark, folder).merged_customers)


def _outlet_sales(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    listed = read_parquet_table(spark, f"{folder}/outlet_directory.parquet", OUTLETS)
    tills = read_parquet_table(spark, f"{folder}/sale_outlets.parquet", SALE_OUTLETS)
    return outlets.sales_of_outlets(pipeline(spark, folder).report, tills, listed), listed


def outlet_performance(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.outlet_performance(*_outlet_sales(spark, folder))


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    return outlets.like_for_like_growth(*_outlet_sales(spark, folder))


def outlet_opening_effect(spark: SparkSession, folder: str, span: int = 90) -> DataFrame:
    sales, listed = _outlet_sales(spark, folder)
    return outlets.outlet_opening_effect(store(outlets.outlet_days(sales), scratch_path(spark, "outlet_days")), listed, span)


def city_action_plan(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    months = planning.city_buyer_months(pipeline(spark, folder).report)
    return planning.city_action_plan(store(months, scratch_path(spark, "city_months")), n)


def demand_forecast(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    units = planning.city_product_months(pipeline(spark, folder).report)
    return planning.demand_forecast(store(units, scratch_path(spark, "city_product_months")), month)


def product_promotion_plan(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    units = planning.city_name_units(pipeline(spark, folder).report)
    return planning.product_promotion_plan(store(units, scratch_path(spark, "city_name_units")), n)


def month_close_restatement(spark: SparkSession, folder: str, grace_days: int = planning.GRACE_DAYS) -> DataFrame:
    p = pipeline(spark, folder)
    rows = enrich_sales(planning.sales_now_and_at_close(p.sales, grace_days), p.lookup, p.products)
    return planning.month_close_restatement(rows.where("has_customer AND has_product"))


# --- dashboards and history ---------------------------------------------------

def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    cells = dashboards.sales_cells(pipeline(spark, folder).report)
    return dashboards.sales_cube(store(cells, scratch_path(spark, "sales_cells")))


def order_value_percentiles(spark: SparkSession, folder: str, percents: Sequence[int] = (10, 25, 50, 75, 90)) -> DataFrame:
    return dashboards.order_value_percentiles(pipeline(spark, folder).report, percents)


def sale_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table, written and read back."""
    return store(history.sale_history(pipeline(spark, folder).sales), scratch_path(spark, "sale_history"))


def published_version_changes(spark: SparkSession, folder: str, older: DataFrame | None = None, newer: DataFrame | None = None) -> DataFrame:
    """Compare two versions of the clean sales, by default today's with the one of 90 days before the latest delivery."""
    p = pipeline(spark, folder)
    if newer is None:
        newer = store(p.clean.select(SALES_TABLE_COLUMNS), scratch_path(spark, "newer_sales"))
    if older is None:
        latest = p.raw.sales.agg(F.max("ingested_at")).scalar()
        early = p.sales.where(F.col("ingested_at") < latest - F.expr("INTERVAL '2160' HOUR"))
        older = store(enrich_sales(current.upsert_current_sales(early), p.lookup, p.products).select(SALES_TABLE_COLUMNS), scratch_path(spark, "older_sales"))
    return history.version_changes(older, newer)


# --- feed -----------------------------------------------------------------

def feed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_tables(spark, folder)
    return feed.feed_file_reconciliation(raw.batches, raw.sales)


def late_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_tables(spark, folder)
    return feed.late_delivery_audit(loads.load_sales(raw.sales), raw.batches)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows, written to a quarantine table and read back."""
    p = pipeline(spark, folder)
    rejects = feed.feed_rejects(p.sales, p.customers, p.products)
    path = scratch_path(spark, "quarantine")
    write_table(rejects, path)
    return spark.read.parquet(path)


def withdraw_bad_files(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """Withdraw ``files``, by default those with a wrong row count, and return the current sales without them."""
    apply_scale_settings(spark, _growing_tables(folder))
    raw = read_raw_tables(spark, folder)
    if files is None:
        names = withdraw.mismatched_files(raw.batches, raw.sales)
    else:
        names = spark.createDataFrame([(f,) for f in files], "source_file string")
    root = scratch_path(spark, "withdrawn")
    withdraw.withdraw_files(raw.sales, names, root, run_id="1")
    return withdraw.read_current_sales(spark, root)


# --- web shop -------------------------------------------------------------

def last_error_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    events = f"{folder}/events.parquet"
    apply_scale_settings(spark, [events])
    return visits.last_error_before_purchase(read_parquet_table(spark, events, SHOP_EVENTS))
