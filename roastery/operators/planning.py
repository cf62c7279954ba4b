"""Reports for planning: actions per city, restated months and expected demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions import name_key, ratio
from roastery.operators.current import version_struct
from roastery.operators.reports import top_cities
from roastery.schemas import RATIO, SALES_COLUMNS, TOTAL

GRACE_DAYS = 10
FORECAST_MONTHS = 12
PROMOTION_PLAN = "product_name string, city_id int, units_sold bigint, expected_units decimal(23,2), missing_units decimal(23,2)"


def city_buyer_months(report: DataFrame) -> DataFrame:
    """Orders and revenue per city, customer and month, from which ``city_action_plan`` reads all it needs."""
    return report.groupBy("city_id", "customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))


def city_action_plan(months: DataFrame, n: int = 3) -> DataFrame:
    """One action per city: expand in the ``n`` best, boost marketing where the
    latest three months beat the three before, else run a loyalty programme.

    ``months`` is the stored result of ``city_buyer_months``.  Order: city_id, NULL first.
    """
    latest = months.agg(F.max("month")).scalar()
    age = F.months_between(latest, "month")

    def revenue(first: int, last: int):
        inside = F.sum(F.when(age.between(first, last), F.col("revenue")))
        return F.coalesce(inside, F.lit(0)).cast(TOTAL)

    cities = months.groupBy("city_id").agg(
        F.sum("revenue").alias("total_revenue"), F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("orders").alias("total_orders"), revenue(0, 2).alias("quarter_revenue"), revenue(3, 5).alias("previous_revenue"))
    best = top_cities(cities, n).select(F.col("city_id").alias("best_city"), F.lit(True).alias("best"))
    action = (F.when(F.col("best"), "expand")
              .when(F.col("quarter_revenue") > F.col("previous_revenue"), "boost_marketing").otherwise("loyalty_program"))
    return (cities.join(best, F.col("city_id").eqNullSafe(F.col("best_city")), "left")
            .select("city_id", action.alias("action"), "quarter_revenue", "previous_revenue",
                    ratio((F.col("quarter_revenue") - F.col("previous_revenue")) * 100, "previous_revenue").alias("growth_percent"))
            .orderBy(F.col("city_id").asc_nulls_first()))


def _month(date):
    return F.year(date) * 12 + F.month(date)


def sales_now_and_at_close(sales: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Current sales, and sales as they were known when their month's books closed.

    Books close ``grace_days`` days after the month ends.  The column at_close
    tells the two apart.  Of the versions of a sale that arrive between two
    closes only the last can count, so a sale keeps one version per month at
    most, however often it was delivered.
    """
    seen = _month(F.col("ingested_at") - F.make_dt_interval(F.lit(grace_days)))
    versions = (sales.groupBy("sale_id", seen.alias("seen")).agg(F.max(version_struct()).alias("version"))
                .groupBy("sale_id").agg(F.collect_list(F.struct("seen", "version")).alias("versions")))
    months = F.array_distinct(F.transform("versions", lambda v: _month(v.version.sale_date)))

    def known_at(month):
        known = F.filter("versions", lambda v: v.seen <= month)
        return F.array_max(F.transform(known, lambda v: v.version))

    at_close = F.filter(F.transform(F.filter(months, lambda m: m.isNotNull()), lambda m: F.struct(m.alias("month"), known_at(m).alias("version"))),
                        lambda c: _month(c.version.sale_date) == c.month)
    now = F.array_max(F.transform("versions", lambda v: v.version))
    both = F.concat(F.array(F.struct(F.lit(False).alias("at_close"), now.alias("version"))),
                    F.transform(at_close, lambda c: F.struct(F.lit(True).alias("at_close"), c.version.alias("version"))))
    return versions.select("sale_id", F.inline(both)).select("sale_id", "version.*", "at_close").select(*SALES_COLUMNS, "at_close")


def month_close_restatement(report: DataFrame) -> DataFrame:
    """Orders and revenue of each month at its close and now.

    ``report`` holds the reporting rows of ``sales_now_and_at_close`` with
    at_close.  Order: month.
    """
    def side(at_close: bool, name: str):
        rows = F.col("at_close") == at_close
        return [F.count(F.when(rows, 1)).alias(f"orders_{name}"),
                F.sum(F.when(rows, F.col("total_amount"))).cast(TOTAL).alias(f"revenue_{name}")]

    zero = F.lit(0).cast(TOTAL)
    change = F.coalesce("revenue_now", zero) - F.coalesce("revenue_at_close", zero)
    return (report.where("sale_date IS NOT NULL").groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
            .agg(*side(True, "at_close"), *side(False, "now"))
            .select("*", change.alias("revenue_change")).orderBy("month"))


def city_product_months(report: DataFrame) -> DataFrame:
    """Units per city, product and month with dated sales."""
    return (report.where("sale_date IS NOT NULL").groupBy("city_id", "product_id", F.trunc("sale_date", "month").alias("month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))


def demand_forecast(months: DataFrame, month: str | None = None) -> DataFrame:
    """Units that each city will buy of each product in ``month`` (YYYY-MM), by default the latest with sales.

    The forecast is the mean of the twelve months before, or of as many as
    there are: most pairs sell a few units a month, so one month alone says
    little, and a whole year holds every season once.  Only earlier sales
    count.  ``months`` is the stored result of ``city_product_months``.
    """
    target = F.lit(f"{month}-01").cast("date") if month else months.agg(F.max("month")).scalar()
    before = months.where(F.col("month") < target)
    age = F.months_between(target, "month")
    span = F.least(F.lit(FORECAST_MONTHS), before.agg(F.max(age)).scalar())
    recent = F.sum(F.when(age <= FORECAST_MONTHS, F.col("units")).otherwise(0))
    return before.groupBy("city_id", "product_id").agg(recent.alias("units")).select(
        "city_id", "product_id", F.greatest(F.col("units") / span, F.lit(0.0)).alias("forecast_units"))


def city_name_units(report: DataFrame) -> DataFrame:
    """Units of each product name in each city, from which ``product_promotion_plan`` reads all it needs."""
    per_id = report.groupBy("city_id", "product_id", "product_name").agg(F.sum("quantity").alias("units"))
    return per_id.groupBy("city_id", name_key("product_name").alias("name_key")).agg(
        F.min("product_name").alias("product_name"), F.sum("units").alias("units"))


def product_promotion_plan(units: DataFrame, n: int = 5) -> DataFrame:
    """The cities where the ``n`` products with the most units sell less than their share.

    ``units`` is the stored result of ``city_name_units``.  A city's share of
    a product is the city's share of all units.  Order: missing_units
    descending, product_name, city_id, NULLs first.
    """
    wide = "decimal(38,0)"
    best = (units.groupBy("name_key").agg(F.min("product_name").alias("name"), F.sum("units").alias("everywhere"))
            .orderBy(F.col("everywhere").desc_nulls_last(), F.col("name").asc_nulls_first()).limit(n).collect())
    if not best:
        return units.sparkSession.createDataFrame([], PROMOTION_PLAN)
    in_city = [F.struct(F.lit(p.name).cast("string").alias("product_name"), F.lit(p.everywhere or 0).cast(wide).alias("everywhere"),
                        F.coalesce(F.sum(F.when(F.col("name_key").eqNullSafe(F.lit(p.name_key)), F.col("units"))), F.lit(0)).alias("units_sold")) for p in best]
    cities = units.groupBy("city_id").agg(F.coalesce(F.sum("units"), F.lit(0)).cast(wide).alias("bought"), F.array(*in_city).alias("products"))
    every = units.agg(F.coalesce(F.sum("units"), F.lit(0)).cast(wide)).scalar()
    share = (F.col("bought") * F.col("everywhere")).cast(wide)
    expected = ratio(share, every)
    return (cities.select("city_id", "bought", F.inline("products"))
            .where((F.col("units_sold").cast(wide) * every).cast(wide) < share)
            .select("product_name", "city_id", "units_sold", expected.alias("expected_units"),
                    (expected - F.col("units_sold")).cast(RATIO).alias("missing_units"))
            .orderBy(F.col("missing_units").desc(), F.col("product_name").asc_nulls_first(), F.col("city_id").asc_nulls_first()))
