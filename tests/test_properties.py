"""Properties of the merge, the repair and the reports."""

from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import raw_tables
from roastery.operators import merge, reconcile, reports
from roastery.plans.pipeline import SalesPipeline
from roastery.sources.raw import read_raw_tables


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_and_repair_are_idempotent(spark):
    pipe = SalesPipeline(raw_tables(spark))
    once = merge.remap_sales_customers(pipe.current, pipe.mapping)
    twice = merge.remap_sales_customers(once, pipe.mapping)
    assert multiset(once) == multiset(twice)
    repaired = reconcile.repair_amounts(once, pipe.products)
    assert multiset(repaired) == multiset(reconcile.repair_amounts(repaired, pipe.products))


def test_merge_keeps_sales_units_and_city_revenue(spark, data_dir):
    pipe = SalesPipeline(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    before = pipe.current.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("total_amount")).first()
    after = pipe.remapped.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("total_amount")).first()
    assert tuple(before) == tuple(after)


def test_city_totals_add_up_to_overall(spark, data_dir):
    pipe = SalesPipeline(read_raw_tables(spark, f"{data_dir}/sf0.001"))
    cities = reports.city_kpis(pipe.report).agg(F.sum("orders"), F.sum("items_sold"), F.sum("revenue")).first()
    overall = reports.overall_kpis(pipe.report).select("orders", "items_sold", "revenue").first()
    assert (cities[0], cities[1], cities[2]) == tuple(overall)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    shuffled = raw.__class__(raw.sales.repartition(7, "customer_id"), raw.customers.repartition(3),
                             raw.products.repartition(5), raw.cities, raw.batches)
    a = reports.city_kpis(SalesPipeline(raw).report)
    b = reports.city_kpis(SalesPipeline(shuffled).report)
    assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()]


def test_empty_tables_give_one_overall_row(spark):
    pipe = SalesPipeline(raw_tables(spark, sales=[]))
    assert [tuple(r) for r in reports.overall_kpis(pipe.report).collect()] == [(0, 0, None, None, None, None)]
    assert pipe.report.count() == 0


def test_null_names_group_for_audit_but_never_merge(spark):
    customers = [(1, None, 1), (2, None, 1), (3, "Ed", 1)]
    pipe = SalesPipeline(raw_tables(spark, customers=customers, sales=[]))
    from roastery.operators import audits

    assert [tuple(r) for r in audits.duplicate_customers(pipe.customers).collect()] == [(None, 1, 2)]
    assert pipe.merge_plan.count() == 0


def test_repair_keeps_unknown_products_and_null_amounts(spark):
    from fixtures import sale

    sales = [sale(1, "1/1/2024", 99, 2, 1, "5.00", 1), sale(2, "1/1/2024", 1, 2, 1, None, 1)]
    pipe = SalesPipeline(raw_tables(spark, sales=sales))
    got = {r.sale_id: r.total_amount for r in pipe.clean.collect()}
    assert got == {1: Decimal("5.00"), 2: None}
    assert reconcile.amount_mismatch_count(pipe.remapped, pipe.products).first()[0] == 0


def test_checks_fail_on_broken_data(spark):
    """The post-checks report problems when the merge or repair was skipped."""
    pipe = SalesPipeline(raw_tables(spark))
    assert merge.duplicates_after_merge(pipe.customers).count() == 1
    assert reconcile.amount_mismatch_count(pipe.current, pipe.products).first()[0] == 1
