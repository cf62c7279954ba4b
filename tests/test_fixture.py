"""Reports over the hand-worked tables, with their expected rows in order."""

from decimal import Decimal as D

import pytest

from fixtures import raw_tables
from roastery.operators import audits, merge, reconcile, reports, trends
from roastery.plans.pipeline import SalesPipeline


@pytest.fixture()
def pipe(spark):
    return SalesPipeline(raw_tables(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_duplicate_sales_finds_lookalikes(pipe):
    got = rows(audits.duplicate_sales(pipe.current))
    assert len(got) == 1 and got[0][-1] == 2 and got[0][2] == 1


def test_duplicate_customer_groups_lists_ids(pipe):
    assert rows(audits.duplicate_customer_groups(pipe.customers)) == [("Ann Lee", 1, "1,9,10", 3)]


def test_merge_plan_and_impact(pipe):
    assert rows(pipe.merge_plan) == [(9, 1, "Ann Lee", 1), (10, 1, "ann lée", 1)]
    assert rows(merge.merge_impact(pipe.current, pipe.merge_plan)) == [(1, 9, 1), (1, 10, 0)]


def test_drop_merged_customers(pipe):
    assert sorted(r[0] for r in rows(pipe.merged_customers)) == [1, 2, 11, 12]
    assert rows(merge.duplicates_after_merge(pipe.merged_customers)) == []


def test_mismatch_sample_and_repair(pipe):
    sample = rows(reconcile.amount_mismatch_sample(pipe.remapped, pipe.products))
    assert [(r[0], r[6], r[7]) for r in sample] == [(2, D("10.00"), D("1.00"))]
    repaired = {r.sale_id: r.total_amount for r in pipe.clean.collect()}
    assert repaired[2] == D("10.00")
    assert rows(reconcile.mismatches_after_repair(pipe.remapped, pipe.products)) == [(0,)]


def test_city_summary(pipe):
    summary = rows(reports.city_summary(reports.city_kpis(pipe.report)))
    assert summary == [
        (1, 2, 3, 8, D("54.00"), D("18.00"), D("4.50")),
        (2, 1, 4, 4, D("25.00"), D("6.25"), D("2.50")),
    ]


def test_top_cities_scores(pipe):
    got = rows(reports.top_cities(reports.city_summary(reports.city_kpis(pipe.report))))
    assert [(r[0], r[-1]) for r in got] == [(1, 4), (2, 5)]


def test_top_product_per_city_breaks_ties_by_name(pipe):
    got = rows(reports.top_product_per_city(reports.city_product_demand(pipe.report)))
    assert got == [(1, "Mug", 4), (2, "Mug", 2)]


def test_top_rated_products(pipe):
    assert rows(reports.top_rated_products(pipe.report)) == []
    assert rows(reports.top_rated_products(pipe.report, min_ratings=2)) == [("Tea", 2, D("4.00")), ("Mug", 2, D("3.00"))]


def test_monthly_series(pipe):
    trend = trends.monthly_trend(pipe.report)
    assert [r.total_revenue for r in trend.collect()] == [D("30.00"), D("24.00"), D("20.00"), D("0.00"), D("5.00")]
    growth = [r.revenue_growth_percent for r in trends.monthly_growth(trend).collect()]
    assert growth == [None, D("-20.00"), D("-16.67"), D("-100.00"), None]
    moving = [r.moving_avg_3m for r in trends.monthly_moving_average(trend).collect()]
    assert moving == [D("30.00"), D("27.00"), D("24.67"), D("14.67"), D("8.33")]


def test_city_market_profile_keeps_cities_without_sales(pipe):
    got = rows(reports.city_market_profile(reports.city_kpis(pipe.report), pipe.cities))
    assert got[-1] == (3, "Gamma", 3000, 700, None, 0, None)
    assert got[0][-1] == D("0.05")


def test_report_row_check(pipe):
    assert rows(reports.report_row_check(pipe.sales, pipe.report)) == [(7, 7)]


def test_customers_without_sales(pipe):
    assert rows(reports.customers_without_sales(pipe.merged_customers, pipe.report)) == [(12, "Cy Roy", 2)]


def test_repeat_buyers_by_city(pipe):
    # City 1: customer 1 (two orders after 9 merges into it) and customer 2 (one).
    # City 2: customer 11 with four orders.
    assert rows(reports.repeat_buyers_by_city(pipe.report)) == [
        (1, 2, 1, 1, D("50.00"), D("1.50")),
        (2, 1, 0, 1, D("100.00"), D("4.00")),
    ]


def test_monthly_city_revenue(pipe):
    # May's only sale is free, so its share of a zero month is NULL.
    assert rows(trends.monthly_city_revenue(pipe.report)) == [
        ("2024-01", 1, 2, D("30.00"), D("15.00"), D("100.00")),
        ("2024-02", 1, 1, D("24.00"), D("24.00"), D("100.00")),
        ("2024-04", 2, 2, D("20.00"), D("10.00"), D("100.00")),
        ("2024-05", 2, 1, D("0.00"), D("0.00"), None),
        ("2024-06", 2, 1, D("5.00"), D("5.00"), D("100.00")),
    ]


def test_rating_distribution_by_product(pipe):
    # Mug: sales 2, 6 and 7 rated 4, unrated and 2.  Tea (ids 1 and 3 share
    # the name): sales 1, 3, 4 and 5 rated 5, unrated, 3 and unrated.
    third = D("33.33")
    assert rows(reports.rating_distribution_by_product(pipe.report)) == [
        ("Mug", None, 1, third), ("Mug", 2, 1, third), ("Mug", 4, 1, third),
        ("Tea", None, 2, D("50.00")), ("Tea", 3, 1, D("25.00")), ("Tea", 5, 1, D("25.00")),
    ]


def test_rent_per_buyer_by_city(pipe):
    # Alpha: rent 500 over buyers 1 and 2; Beta has no rent; Gamma has no sales.
    got = rows(reports.rent_per_buyer_by_city(reports.city_kpis(pipe.report), pipe.cities))
    assert got == [
        (1, "Alpha", 500, 2, D("18.00"), D("250.00")),
        (2, "Beta", None, 1, D("6.25"), None),
        (3, "Gamma", 700, 0, None, None),
    ]


def test_row_check_shows_multiplied_rows(pipe):
    """A customer id that occurs twice multiplies its sales; the check must tell."""
    doubled = pipe.merged_customers.union(pipe.merged_customers)
    report = reports.sales_report(pipe.clean, doubled, pipe.products)
    assert rows(reports.report_row_check(pipe.sales, report)) == [(7, 14)]
