"""The reporting view and the city, product and customer reports.

All reports read the reporting view: one row per clean sale joined to its
surviving customer and its catalogue product.  Measures are aggregated with
partial (map-side) aggregation, so the walk-in account and best-selling
products, which hold large shares of the rows, are combined before any
shuffle.  Reports by product name aggregate by product id first and regroup
the small result under the name collation, so the collated comparison never
runs over the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions import name_key, ratio
from roastery.schemas import REPORT_COLUMNS, TOTAL

# Approximate distinct counts use HyperLogLog++ with this relative standard
# deviation: three deviations stay within 5% of the exact count.
SKETCH_BITS = 14  # distinct buyers are estimated to within about 1%


# --- the reporting view ---------------------------------------------------

def sales_report(clean_sales: DataFrame, merged_customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per clean sale whose customer and product exist, with both
    dimensions and expected_total = price times quantity."""
    catalogue = products.select(
        "product_id", "product_name", F.col("price").alias("product_price"))
    people = merged_customers.select("customer_id", "customer_name", "city_id")
    return (
        clean_sales.join(people, "customer_id", "inner")
        .join(catalogue, "product_id", "inner")
        .withColumn("expected_total", F.col("product_price") * F.col("quantity"))
        .select(REPORT_COLUMNS)
    )


def report_row_check(feed: DataFrame, report: DataFrame) -> DataFrame:
    """One row: the distinct sales of the feed, counted before any join, and the reporting rows."""
    sales = feed.agg(F.count_distinct("sale_id").alias("sales_rows"), F.lit(0).cast("bigint").alias("view_rows"))
    rows = report.agg(F.lit(0).cast("bigint").alias("sales_rows"), F.count(F.lit(1)).alias("view_rows"))
    return sales.union(rows).agg(F.sum("sales_rows").alias("sales_rows"), F.sum("view_rows").alias("view_rows"))


def report_preview(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest reporting rows (NULL dates first), ties by sale_id."""
    return report.orderBy(F.col("sale_date").asc_nulls_first(), F.col("sale_id").asc()).limit(n)


def report_date_range(report: DataFrame) -> DataFrame:
    return report.agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"))


# --- measures -------------------------------------------------------------

def _sums() -> list[Column]:
    """Additive parts of the measures; ratios are taken after aggregation."""
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("items_sold"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("amounts"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_count"),
    ]


def kpis(report: DataFrame, keys: list[str]) -> DataFrame:
    """Orders, buyers, units, revenue, order value and rating per ``keys``."""
    agg = report.groupBy(*keys).agg(*_sums(), F.count_distinct("customer_id").alias("unique_customers"))
    return agg.select(
        *keys,
        F.col("orders").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        F.col("items_sold").cast("bigint"),
        F.col("revenue").cast(TOTAL),
        ratio("revenue", "orders").alias("aov"),
        ratio("rating_sum", "rating_count").alias("avg_rating"),
    )


def city_kpis(report: DataFrame) -> DataFrame:
    """Measures per city; NULL and unlisted cities are groups too.

    Order: revenue desc, city_id.
    """
    return kpis(report, ["city_id"]).orderBy(F.col("revenue").desc(), F.col("city_id").asc())


def overall_kpis(report: DataFrame) -> DataFrame:
    """The same measures over all reporting rows; always one row."""
    return kpis(report, [])


def city_comparison(city: DataFrame) -> DataFrame:
    """City id, revenue, buyers, rating and order value from ``city_kpis``."""
    return city.select("city_id", "revenue", "unique_customers", "avg_rating", "aov").orderBy(
        F.col("revenue").desc(), F.col("city_id").asc())


def city_summary(city: DataFrame) -> DataFrame:
    """``city_kpis`` under the export's column names, highest revenue first."""
    return city.select(
        "city_id", "unique_customers",
        F.col("orders").alias("total_orders"),
        F.col("items_sold").alias("total_units_sold"),
        F.col("revenue").alias("total_revenue"),
        F.col("aov").alias("avg_order_value"),
        "avg_rating",
    ).orderBy(F.col("total_revenue").desc(), F.col("city_id").asc())


def top_cities(summary: DataFrame, n: int = 3) -> DataFrame:
    """Cities ranked on revenue, buyers and orders, the ranks added up.

    Equal values share the lowest rank and leave a gap; a NULL revenue ranks
    last.  The windows run over one row per city.  Order: combined_score,
    then city_id (NULL first).
    """
    everyone = Window  # one partition: the input is one row per city
    scored = (
        summary.withColumn("rev_rank", F.rank().over(everyone.orderBy(F.col("total_revenue").desc_nulls_last())))
        .withColumn("cust_rank", F.rank().over(everyone.orderBy(F.col("unique_customers").desc_nulls_last())))
        .withColumn("order_rank", F.rank().over(everyone.orderBy(F.col("total_orders").desc_nulls_last())))
        .withColumn("combined_score", F.col("rev_rank") + F.col("cust_rank") + F.col("order_rank"))
    )
    return scored.select(
        "city_id", "total_revenue", "unique_customers", "total_orders",
        *[F.col(c).cast("int") for c in ("rev_rank", "cust_rank", "order_rank", "combined_score")],
    ).orderBy(F.col("combined_score").asc(), F.col("city_id").asc_nulls_first()).limit(n)


def city_market_profile(city: DataFrame, cities: DataFrame) -> DataFrame:
    """Each listed city's population and rent beside its revenue and buyers.

    Order: revenue desc with NULL last, then city_id.
    """
    sales = city.select("city_id", "revenue", "unique_customers")
    return (
        cities.join(sales, "city_id", "left")
        .select(
            "city_id", "city_name", "population", "estimated_rent", "revenue",
            F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
            ratio("revenue", "population").alias("revenue_per_resident"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("city_id").asc())
    )


def rent_per_buyer_by_city(city: DataFrame, cities: DataFrame) -> DataFrame:
    """Each listed city's estimated rent per buyer beside its order value.

    ``city`` is ``city_kpis``; both inputs hold one row per city, so the
    join is between two small tables.  A city without buyers or without a
    rent gets a NULL rent per buyer.  Order: rent_per_buyer with NULL last,
    then city_id.
    """
    sales = city.select("city_id", "unique_customers", "aov")
    return (
        cities.join(sales, "city_id", "left")
        .select(
            "city_id", "city_name", "estimated_rent",
            F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
            "aov", ratio("estimated_rent", "unique_customers").alias("rent_per_buyer"),
        )
        .orderBy(F.col("rent_per_buyer").asc_nulls_last(), F.col("city_id").asc())
    )


def estimated_buyers() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)))


def approx_city_buyers(report: DataFrame) -> DataFrame:
    """Exact orders and estimated distinct buyers per city.

    One aggregation with HyperLogLog sketches merged across partitions
    instead of the exact distinct count's extra shuffle on (city, customer).
    Order: orders desc, city_id.
    """
    return (
        report.groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("orders"),
             estimated_buyers().alias("approx_unique_customers"))
        .orderBy(F.col("orders").desc(), F.col("city_id").asc())
    )


# --- products -------------------------------------------------------------

def _by_product_id(report: DataFrame, keys: list[str], rated_only: bool = False) -> DataFrame:
    rows = report.where(F.col("rating").isNotNull()) if rated_only else report
    return rows.groupBy(*keys, "product_id", "product_name").agg(*_sums())


def _by_product_name(report: DataFrame, keys: list[str] = (), rated_only: bool = False) -> DataFrame:
    """Measures per matching product name (NULL names one group), with the
    group's smallest spelling as ``product_name``."""
    keys = list(keys)
    per_id = _by_product_id(report, keys, rated_only)
    return per_id.groupBy(*keys, name_key("product_name").alias("name_key")).agg(
        F.min("product_name").alias("product_name"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("items_sold").cast("bigint").alias("units"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_count").cast("bigint").alias("rating_count"),
    ).drop("name_key")


def product_demand(report: DataFrame) -> DataFrame:
    """Orders, units, revenue and rating per product id.

    Order: units_sold desc, product_id.
    """
    return (
        _by_product_id(report, [])
        .select(
            "product_id", "product_name",
            F.col("orders").cast("bigint"),
            F.col("items_sold").cast("bigint").alias("units_sold"),
            F.col("revenue").cast(TOTAL),
            ratio("rating_sum", "rating_count").alias("avg_rating"),
        )
        .orderBy(F.col("units_sold").desc(), F.col("product_id").asc())
    )


def top_products_by_units(report: DataFrame, n: int = 5) -> DataFrame:
    return (
        _by_product_name(report)
        .select("product_name", F.col("units").alias("units_sold"))
        .orderBy(F.col("units_sold").desc_nulls_last(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def top_products_by_revenue(report: DataFrame, n: int = 5) -> DataFrame:
    return (
        _by_product_name(report)
        .select("product_name", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def best_selling_products(report: DataFrame, n: int = 5) -> DataFrame:
    return (
        _by_product_name(report)
        .select("product_name", "revenue", F.col("units").alias("total_units"),
                ratio("rating_sum", "rating_count").alias("avg_rating"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def top_rated_products(report: DataFrame, n: int = 5, min_ratings: int = 5) -> DataFrame:
    """Best rated names among those with at least ``min_ratings`` ratings.

    Ordered by the rounded average, ties by name (NULL first).
    """
    return (
        _by_product_name(report, rated_only=True)
        .where(F.col("rating_count") >= min_ratings)
        .select("product_name", "rating_count", ratio("rating_sum", "rating_count").alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def city_product_demand(report: DataFrame) -> DataFrame:
    """Units and revenue per city and product name pair that has sales.

    Order: city_id, units_sold desc, product_name.
    """
    return (
        _by_product_name(report, ["city_id"])
        .select("city_id", "product_name", F.col("units").alias("units_sold"), "revenue")
        .orderBy(F.col("city_id").asc_nulls_first(), F.col("units_sold").desc(),
                 F.col("product_name").asc_nulls_first())
    )


def top_product_per_city(pairs: DataFrame) -> DataFrame:
    """The single best-selling name per city, ties to the smallest name.

    ``pairs`` is ``city_product_demand``: one row per city and name, far
    smaller than the sales, so the per-city window is cheap.
    """
    best = Window.partitionBy("city_id").orderBy(F.col("units_sold").desc(), F.col("product_name").asc_nulls_first())
    return (
        pairs.withColumn("rn", F.row_number().over(best))
        .where(F.col("rn") == 1)
        .select("city_id", "product_name", "units_sold")
        .orderBy(F.col("city_id").asc_nulls_first())
    )


def top_city_products(pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` city and name pairs with the most revenue, across all cities."""
    return (
        pairs.select("city_id", "product_name", F.col("units_sold").alias("total_units"),
                     F.col("revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city_id").asc_nulls_first(),
                 F.col("product_name").asc_nulls_first())
        .limit(n)
    )


# --- customers ------------------------------------------------------------

def top_customers(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders after the merge, ties by customer_id."""
    return (
        report.groupBy("customer_id", "customer_name")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_spent"),
             F.count("total_amount").alias("amounts"))
        .select("customer_id", "customer_name", F.col("total_orders").cast("bigint"),
                F.col("total_spent").cast(TOTAL), ratio("total_spent", "amounts").alias("avg_order_value"))
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc())
        .limit(n)
    )


def customers_without_sales(merged_customers: DataFrame, report: DataFrame) -> DataFrame:
    """Merged customers with no reporting row.

    The buyers are reduced to distinct ids first, so the anti join never
    receives the walk-in account's rows in one partition.  Order: city_id,
    customer_id.
    """
    buyers = report.select("customer_id").distinct()
    return (
        merged_customers.join(buyers, "customer_id", "left_anti")
        .select("customer_id", "customer_name", "city_id")
        .orderBy(F.col("city_id").asc_nulls_first(), F.col("customer_id").asc())
    )


def repeat_buyers_by_city(report: DataFrame) -> DataFrame:
    """Per city, buyers with one order and buyers who came back.

    Orders are counted per (city, customer) first, with map-side partial
    aggregation, so the walk-in account's many rows are combined before the
    shuffle; the second aggregate sees one row per buyer.  Columns: buyers,
    one_time_buyers, repeat_buyers, repeat_share_percent (repeat buyers per
    hundred buyers) and orders_per_buyer.  Order: city_id, NULL first.
    """
    per_buyer = report.groupBy("city_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_buyer.groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("buyers"),
             F.count(F.when(F.col("n") == 1, 1)).alias("one_time_buyers"),
             F.count(F.when(F.col("n") > 1, 1)).alias("repeat_buyers"),
             F.sum("n").alias("orders"))
        .select("city_id", F.col("buyers").cast("bigint"), F.col("one_time_buyers").cast("bigint"),
                F.col("repeat_buyers").cast("bigint"),
                ratio(F.col("repeat_buyers") * 100, "buyers").alias("repeat_share_percent"),
                ratio("orders", "buyers").alias("orders_per_buyer"))
        .orderBy(F.col("city_id").asc_nulls_first())
    )


def rating_distribution_by_product(report: DataFrame) -> DataFrame:
    """Sales per rating value for each product name, unrated sales (NULL
    rating) included, with each value's share of the name's sales in percent.

    Sales are counted per product id, name and rating first, on plain
    columns; only that small result is regrouped under the name collation.
    The window runs over one row per (name, rating), so a partition holds a
    name's distinct ratings.  Every row of a name shows the name group's
    smallest spelling.  Order: product_name, rating, NULL first.
    """
    per_id = report.groupBy("product_id", "product_name", "rating").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_id.groupBy(name_key("product_name").alias("name_key"), "rating").agg(
        F.sum("n").alias("sales"), F.min("product_name").alias("spelling"))
    group = Window.partitionBy("name_key")
    return (
        per_name.select(
            F.min("spelling").over(group).alias("product_name"), "rating",
            F.col("sales").cast("bigint"),
            ratio(F.col("sales") * 100, F.sum("sales").over(group)).alias("share_percent"))
        .orderBy(F.col("product_name").asc_nulls_first(), F.col("rating").asc_nulls_first())
    )
