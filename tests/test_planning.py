"""Buyer, outlet and planning reports over the hand-worked tables."""

from decimal import Decimal as D

import pytest

from fixtures import SALES, raw_tables, sale
from roastery.operators import buyers, planning
from roastery.plans import withdraw
from roastery.plans.pipeline import SalesPipeline
from roastery.plans.withdraw import read_current_sales, withdraw_files
from roastery.sources.tables import store, write_table


@pytest.fixture()
def report(spark):
    return SalesPipeline(raw_tables(spark)).report


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_scores_compare_each_buyer_with_all(report):
    # Buyers: 1 (2 sales, 30.00, January), 2 (1, 24.00, February), 11 (4, 25.00, June).
    scored = {r[0]: r[4:] for r in rows(buyers.customer_value_scores(buyers.buyers(report)))}
    assert scored == {1: (1, 2, 4), 2: (2, 1, 1), 11: (4, 4, 2)}


def test_cohorts_count_calendar_months(report):
    assert [r[:4] for r in rows(buyers.cohort_retention(report))] == [
        ("2024-01", 0, 1, 1), ("2024-02", 0, 1, 1), ("2024-04", 0, 1, 1), ("2024-04", 1, 1, 1), ("2024-04", 2, 1, 1)]


def test_offers_leave_out_what_a_customer_has(report):
    # Customers 1 and 11 both have products 1 and 2; customer 2 has only 3, which nobody pairs.
    each = buyers.customer_baskets(report).cache()
    distinct = buyers.baskets(each).cache()
    pairs = buyers.products_bought_together(distinct).cache()
    assert rows(pairs) == [(1, 2, 2, 2, 2, D("1.5000"))]
    assert rows(buyers.next_product_offers(each, distinct, pairs)) == []


def test_offers_never_send_all_baskets_to_the_driver(spark, report, scratch):
    each = store(buyers.customer_baskets(report), f"{scratch}/each")
    distinct = store(buyers.baskets(each), f"{scratch}/distinct")
    pairs = store(buyers.products_bought_together(distinct), f"{scratch}/pairs")
    plan = buyers.next_product_offers(each, distinct, pairs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_forecast_is_last_years_mean_and_ignores_the_month_itself(report):
    months = planning.city_product_months(report)
    got = {r[:2]: r[2] for r in rows(planning.demand_forecast(months, "2024-05"))}
    assert got == {(1, 1): 0.5, (1, 2): 1.0, (1, 3): 0.5, (2, 1): 0.5}  # four months of sales before May
    assert len(rows(planning.demand_forecast(months))) == 5


def test_withdrawn_correction_returns_to_the_earlier_version(spark, scratch):
    corrected = [*SALES, sale(1, "1/5/2024", 1, 3, 1, "30.00", 5, file="fix.csv"), sale(8, "6/3/2024", 1, 1, 1, "10.00", 5, file="fix.csv")]
    raw = raw_tables(spark, sales=corrected)
    names = spark.createDataFrame([("fix.csv",), ("fix.csv",), ("unknown.csv",)], "source_file string")
    withdraw_files(raw.sales, names, scratch, "1")
    current = {r.sale_id: r.quantity for r in read_current_sales(spark, scratch).collect()}
    assert current == {s[0]: s[3] for s in SALES}
    assert spark.read.parquet(f"{scratch}/v-1/quarantine").count() == 2


def test_withdrawal_does_not_shuffle_sales_to_find_their_files(spark, scratch, monkeypatch):
    plans = []

    def seen(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_table(df, path)

    monkeypatch.setattr(withdraw, "write_table", seen)
    # One name, out of a table too large to broadcast.
    names = spark.range(1 << 24).where("id = 3").selectExpr("concat('day', id - 2, '.csv') AS source_file")
    withdraw_files(raw_tables(spark).sales, names, scratch, "1")
    assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)
    assert read_current_sales(spark, scratch).count() == 0
