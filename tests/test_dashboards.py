"""Cube, percentiles, history, look-alikes and forecasts against plain versions."""

import os
import unicodedata
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from compare import differences, duckdb_connection, duckdb_rows, spark_rows
from fixtures import written_tables
from roastery import jobs
from roastery.operators import buyers, history, lookalikes
from roastery.operators.duckdb_statements import CITY_BUYERS, CUBE_WITH_ALL_BUYERS, MONTHLY_BUYERS
from roastery.sources.tables import store


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def near(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_cube_adds_up_and_estimates_buyers(spark, small):
    names, expected = duckdb_rows(duckdb_connection(small), CUBE_WITH_ALL_BUYERS)
    columns, found = spark_rows(jobs.sales_cube(spark, small))
    at = columns.index("unique_customers")
    assert columns == names and differences([r[:at] + r[at + 1 :] for r in expected], [r[:at] + r[at + 1 :] for r in found]) == []
    exact = {r[:6]: int(r[at]) for r in expected}
    assert len(exact) == len(found) and all(near(int(r[at]), exact[r[:6]]) for r in found)


@pytest.mark.parametrize("job,statement", [("approx_city_buyers", CITY_BUYERS), ("approx_monthly_buyers", MONTHLY_BUYERS)])
def test_estimated_buyers_are_within_five_percent(spark, small, job, statement):
    exact = {r[0]: (int(r[1]), int(r[2])) for r in duckdb_rows(duckdb_connection(small), statement)[1]}
    found = {r[0]: (int(r[1]), int(r[2])) for r in spark_rows(getattr(jobs, job)(spark, small))[1]}
    assert found.keys() == exact.keys() and len(found) > 20
    assert all(found[k][0] == exact[k][0] and near(found[k][1], exact[k][1]) for k in exact)


def test_percentiles_lie_where_they_should(spark, small):
    groups = defaultdict(list)
    report = jobs.sales_report(spark, small).where("sale_date IS NOT NULL AND total_amount IS NOT NULL")
    for city, day, amount in report.select("city_id", "sale_date", "total_amount").collect():
        groups[city, day.strftime("%Y-%m")].append(amount)
    found = jobs.order_value_percentiles(spark, small).collect()
    assert len(found) == 5 * len(groups)
    for r in found:
        amounts = groups[r.city_id, r.month]
        assert r.orders == len(amounts) and r.order_value in amounts
        assert 100 * sum(a < r.order_value for a in amounts) <= (r.percent + 1) * len(amounts)
        assert 100 * sum(a <= r.order_value for a in amounts) >= (r.percent - 1) * len(amounts)
    assert [(r.city_id or -1, r.month, r.percent) for r in found] == sorted((r.city_id or -1, r.month, r.percent) for r in found)


def test_changes_turn_the_older_table_into_the_newer(spark):
    schema = "sale_id long, sale_date date, product_id long, quantity int, customer_id long, total_amount decimal(12,2), rating int"
    day = date(2024, 1, 1)
    older = [(i, day, 1, 1, i % 7, None, 5) for i in range(0, 3000, 3)]
    newer = [r for r in older if r[0] % 1000] + [(1, day, 1, 1, 1, None, None)]
    newer[5] = (*newer[5][:5], None, None)
    newer[9] = (newer[9][0], None, 2, *newer[9][3:])
    old, new = (spark.createDataFrame(rows, schema) for rows in (older, newer))
    found = history.version_changes(old, new, range_width=50).collect()
    table = {r[0]: r for r in older}
    for r in found:
        if r.change == "removed":
            del table[r.sale_id]
        else:
            assert (r.change == "added") == (r.sale_id not in table)
            table[r.sale_id] = (r.sale_id, *r[3:])
    assert table == {r[0]: r for r in newer} and len(found) == 4
    assert {tuple(r.changed_columns) for r in found} == {(), ("rating",), ("sale_date", "product_id")}
    assert history.version_changes(new, new).count() == 0


def test_sales_of_both_versions_are_shuffled_only_to_be_compared(spark):
    sales = spark.range(10).selectExpr("id AS sale_id", *[f"id AS {c}" for c in history.VALUES])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = history.version_changes(sales, sales)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)


def test_unchanged_sales_before_the_first_change_are_not_read_again(spark, scratch):
    columns = ["id AS sale_id", *[f"id AS {c}" for c in history.VALUES]]
    older, newer = (store(spark.range(n).selectExpr(*columns), f"{scratch}/{n}") for n in (90, 95))
    changes = history.version_changes(older, newer, range_width=10)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(sale_id,ScalarSubquery") == 2
    assert [(r.sale_id, r.change) for r in changes.collect()] == [(i, "added") for i in range(90, 95)]


def test_versions_are_joined_once_before_changes_are_sorted(spark):
    sales = spark.range(10).selectExpr("id AS sale_id", *[f"id AS {c}" for c in history.VALUES])
    plan = history.version_changes(sales, sales)._jdf.queryExecution().executedPlan().toString()
    between = plan[plan.index("rangepartitioning(sale_id"):plan.index("FullOuter")]
    assert between.count("Exchange hashpartitioning(sale_id") == 1


def test_changes_of_empty_tables_and_odd_ids(spark):
    columns = ["sale_id", *[f"1 AS {c}" for c in history.VALUES]]
    ids = spark.createDataFrame([(None,), (-(2**63),), (-1,), (2**63 - 1,)], "sale_id long").selectExpr(*columns)
    none = ids.where("false")
    for older, newer, change in ((none, ids, "added"), (ids, none, "removed")):
        assert [(r.sale_id, r.change) for r in history.version_changes(older, newer).collect()] == [(i, change) for i in (-(2**63), -1, 2**63 - 1)]
    assert history.version_changes(none, none).count() == history.version_changes(ids, ids).count() == 0


def test_preview_sorts_dates_and_ids_alone(spark, scratch, monkeypatch):
    plans = []

    def seen(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, path)

    folder = written_tables(spark, scratch)
    monkeypatch.setattr(jobs, "store", seen)
    assert [r.sale_id for r in jobs.report_preview(spark, folder, n=2).collect()] == [1, 2]
    assert len(plans) == 1 and "customer_name" not in plans[0]


def edits(a, b):
    """0 or 1, or 2 for more."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) < 2 and a[i + (len(a) == len(b)) :] == b[i + 1 :] else 2


def test_lookalikes_equal_comparing_all_names_of_a_city(spark, data_dir):
    names = ["Zoe Lind", "Zoe Lind ", "zoé  lind", "Zoe Lindt", "Zeo Lind", "Anna", "Ana", "An\u0303a", "", " ", "x", "한글", "한그", "Straße", "strasse",
             "long " * 900, "long " * 900 + "r", "Ann", "nna", None, "Zoe\u2003Lind", "𝒜nna"]
    made_up = [(900_000 + i, n, 1 + i % 2 if i > 15 else 1) for i, n in enumerate(names)] + [(950_000, "Ana", None)]
    customers = jobs.load_customers(spark, os.path.join(data_dir, "sf0.001")).union(spark.createDataFrame(made_up, "a long, b string, c int"))

    def plain(name):
        return " ".join("".join(c for c in unicodedata.normalize("NFD", name.casefold()) if unicodedata.category(c) != "Mn").split())

    cities = defaultdict(list)
    for r in customers.collect():
        if r.customer_name is not None and r.city_id is not None:
            cities[r.city_id].append((r.customer_id, r.customer_name, plain(r.customer_name)))
    expected = []
    for city, people in cities.items():
        people.sort()
        for i, (a, name_a, x) in enumerate(people):
            expected += [(edits(x, y), a, b, name_a, name_b, city) for b, name_b, y in people[i + 1 :] if abs(len(x) - len(y)) < 2 and edits(x, y) < 2]
    found = lookalikes.likely_duplicate_customers(customers).collect()
    assert [(r.edits, r.customer_a, r.customer_b, r.name_a, r.name_b, r.city_id) for r in found] == sorted(expected) and len(expected) > 20


def test_lookalikes_never_send_lists_of_names_to_the_driver(spark, scratch):
    people = [(1, "Zoe Lind", 1), (2, "Zoe Lindt", 1)]  # made up
    customers = store(spark.createDataFrame(people, "customer_id long, customer_name string, city_id int"), scratch)
    found = lookalikes.likely_duplicate_customers(customers)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 1 and "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lookalikes_are_found_once_among_all_short_names(spark):
    names = ["".join(letters) for n in range(5) for letters in product("ab", repeat=n)]
    people = [*enumerate(names), *((100 + i, f" {name}") for i, name in enumerate(names[:8]))]
    unknown = [(200, None, 1), (201, "ab", None), (202, "ab", None), (203, "ab", 2)]
    customers = spark.createDataFrame([*((i, name, 1) for i, name in people), *unknown], "customer_id long, customer_name string, city_id int")
    found = lookalikes.likely_duplicate_customers(customers).collect()
    expected = [(edits(x.strip(), y.strip()), a, b) for (a, x), (b, y) in combinations(people, 2) if edits(x.strip(), y.strip()) < 2]
    assert [(r.edits, r.customer_a, r.customer_b) for r in found] == sorted(expected)


def test_lookalikes_shuffle_the_list_of_shortened_names_once(spark):
    customers = spark.range(9).selectExpr("id AS customer_id", "concat('Ana', id) AS customer_name", "int(id % 2) AS city_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows at once what is used again
    try:
        plan = lookalikes.likely_duplicate_customers(customers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Generate ") == 1 and plan.count("ReusedExchange ") == 2  # the list and the names


def test_forecast_holds_against_what_happened_and_sees_no_future(spark, small):
    days = jobs.sales_report(spark, small).transform(buyers.purchase_days).cache()
    day = days.agg(F.max("sale_date")).first()[0] - timedelta(89)
    found = {r.customer_id: r.return_probability for r in buyers.repeat_purchase_forecast(days).collect()}
    back = {r.customer_id for r in days.where(F.col("sale_date") >= F.lit(day)).collect()}
    assert found.keys() == {r.customer_id for r in days.where(F.col("sale_date") < F.lit(day)).collect()}
    share = len(back & found.keys()) / len(found)
    error = sum((p - (c in back)) ** 2 for c, p in found.items()) / len(found)
    assert error <= 0.85 * share * (1 - share) and sum(found.values()) == pytest.approx(share * len(found), rel=0.15)
    early = buyers.repeat_purchase_forecast(days.where(F.col("sale_date") < F.lit(day)), day).collect()
    assert {r.customer_id: r.return_probability for r in early} == pytest.approx(found)
    assert buyers.repeat_purchase_forecast(days.limit(0)).count() == 0
    first = buyers.repeat_purchase_forecast(days, date(2023, 2, 1)).collect()
    assert first and all(0 <= r.return_probability <= 1 for r in first)


def test_offers_are_the_same_in_any_number_of_blocks(spark, data_dir):
    each, distinct = jobs._baskets(spark, os.path.join(data_dir, "sf0.001"))
    pairs = buyers.products_bought_together(distinct).cache()
    whole, parts = (buyers.next_product_offers(each, distinct, pairs, table_cells=cells).collect() for cells in (1 << 22, 100_000))
    assert whole == parts and whole
