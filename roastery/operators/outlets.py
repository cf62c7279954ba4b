"""Sales by outlet: each outlet's place in its city, and growth without new openings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions import ratio
from roastery.operators.reports import kpis
from roastery.schemas import TOTAL


def sales_of_outlets(report: DataFrame, sale_outlets: DataFrame, outlets: DataFrame) -> DataFrame:
    """Reporting rows with their outlet_id, NULL where the sale has no listed outlet.

    Repeated rows of ``sale_outlets`` are combined before the join.
    """
    tills = sale_outlets.groupBy("sale_id").agg(F.max("outlet_id").alias("till_outlet"))
    listed = outlets.select("outlet_id").distinct()
    return (report.join(tills, "sale_id", "left")
            .join(listed, F.col("till_outlet") == F.col("outlet_id"), "left").drop("till_outlet"))


def outlet_performance(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Measures of every outlet, its share of its city's revenue and its rank there.

    ``sales`` is ``sales_of_outlets``.  Sales of no outlet have a row of their
    own, without share and rank.  Order: city_id, city_rank, outlet_id, NULLs last.
    """
    spark = outlets.sparkSession
    none = spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in outlets.dtypes])
    measured = kpis(sales, ["outlet_id"]).withColumnRenamed("outlet_id", "measured_id")
    city = Window.partitionBy("city_id", F.col("outlet_id").isNull())
    listed = F.col("outlet_id").isNotNull()
    return (outlets.unionByName(none)
            .join(measured, F.col("outlet_id").eqNullSafe(F.col("measured_id")), "left")
            .select("outlet_id", "outlet_name", "city_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "unique_customers")],
                    "items_sold", "revenue", "avg_rating",
                    F.when(listed, ratio(F.col("revenue") * 100, F.sum("revenue").over(city))).alias("city_share_percent"),
                    F.when(listed, F.rank().over(city.orderBy(F.col("revenue").desc_nulls_last()))).cast("int").alias("city_rank"))
            .orderBy(*[F.col(c).asc_nulls_last() for c in ("city_id", "city_rank", "outlet_id")]))


def like_for_like_growth(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Monthly revenue, and its growth in outlets that were open a year before.

    ``sales`` is ``sales_of_outlets``.  Sales are reduced to one row per outlet
    and month; each such row then counts in its own month and, as the year-ago
    side, in the same month of the next year.  Order: month.
    """
    monthly = (sales.where("outlet_id IS NOT NULL AND sale_date IS NOT NULL")
               .groupBy("outlet_id", F.trunc("sale_date", "month").alias("sold")).agg(F.sum("total_amount").alias("revenue"))
               .join(outlets.select("outlet_id", "opened_on"), "outlet_id"))
    sides = F.inline(F.array(
        F.struct(F.col("sold").alias("month"), F.lit(True).alias("now")),
        F.struct(F.add_months("sold", 12).alias("month"), F.lit(False).alias("now"))))
    established = F.col("opened_on") <= F.add_months("month", -12)

    def total(rows):
        return F.sum(F.when(rows, F.col("revenue"))).cast(TOTAL)

    return (monthly.select("revenue", "opened_on", sides).groupBy("month")
            .agg(total(F.col("now")).alias("revenue"), total(F.col("now") & established).alias("established_revenue"),
                 total(~F.col("now") & established).alias("year_ago_revenue"), F.bool_or("now").alias("has_sales"))
            .where("has_sales")
            .select(F.date_format("month", "yyyy-MM").alias("month"), "revenue", "established_revenue", "year_ago_revenue",
                    ratio((F.col("established_revenue") - F.col("year_ago_revenue")) * 100, "year_ago_revenue")
                    .alias("like_for_like_percent"))
            .orderBy("month"))


def outlet_days(sales: DataFrame) -> DataFrame:
    """Revenue of each outlet and day with sales, from which ``outlet_opening_effect`` reads all it needs."""
    return (sales.where("outlet_id IS NOT NULL AND sale_date IS NOT NULL").groupBy("outlet_id", "sale_date")
            .agg(F.sum("total_amount").alias("revenue")))


def outlet_opening_effect(days: DataFrame, outlets: DataFrame, span: int = 90) -> DataFrame:
    """What each new outlet sold in its first ``span`` days, and how its neighbours' revenue changed against other cities'.

    ``days`` is the stored result of ``outlet_days``.  Every opening is spread
    over the days around it, which meet each outlet's revenue of that day.
    Neighbours and the outlets that they are compared with had opened before
    those days.  Openings without all of these days on record have no row.
    Order: outlet_id.
    """
    known = days.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    before, until = F.date_sub("opened_on", span), F.date_add("opened_on", span - 1)
    openings = (outlets.select("outlet_id", "city_id", "opened_on")
                .where((before >= known.select("first").scalar()) & (until <= known.select("last").scalar())))
    around = openings.select("outlet_id", "city_id", "opened_on", F.explode(F.sequence(before, until)).alias("sale_date"))
    sellers = days.join(outlets.select("outlet_id", F.col("city_id").alias("seller_city"), F.col("opened_on").alias("seller_opened")), "outlet_id")
    met = around.join(sellers.withColumnRenamed("outlet_id", "seller"), "sale_date")
    own = F.col("seller") == F.col("outlet_id")
    after = F.col("sale_date") >= F.col("opened_on")
    near = F.col("seller_city") == F.col("city_id")
    settled = ~own & (F.col("seller_opened") <= before)
    sums = {"own_revenue": own & after, "neighbours_before": settled & near & ~after, "neighbours_after": settled & near & after,
            "others_before": settled & ~near & ~after, "others_after": settled & ~near & after}
    found = met.groupBy("outlet_id").agg(*[F.sum(F.when(rows, F.col("revenue"))).alias(name) for name, rows in sums.items()])
    found = openings.join(found, "outlet_id", "left").select(
        "outlet_id", "city_id", "opened_on", *[F.coalesce(name, F.lit(0)).cast(TOTAL).alias(name) for name in sums])
    growth = lambda who: ratio((F.col(f"{who}_after") - F.col(f"{who}_before")) * 100, f"{who}_before")
    return (found.withColumns({"neighbours_percent": growth("neighbours"), "others_percent": growth("others")})
            .withColumn("effect_percent", (F.col("neighbours_percent") - F.col("others_percent")).cast("decimal(24,2)"))
            .drop("others_before", "others_after").orderBy("outlet_id"))
