"""What buyers are worth, whether they return, and which products they share."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions import quotient, ratio
from roastery.schemas import TOTAL

SCORES = 5
TABLE_CELLS = 1 << 22  # of likenesses that are sent to all executors at once: 32 MB
BASKETS_AT_ONCE = 2000
QUARTER = 90  # days
PAST_QUARTERS = 2  # that a forecast learns from
SMALL_CELL = 20  # customers that the share of all counts for


def buyers(report: DataFrame) -> DataFrame:
    """One row per buyer: last_purchase, total_orders and total_spent."""
    return report.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"), F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(TOTAL).alias("total_spent"))


def _score(buyers: DataFrame, value: Column) -> Column:
    """1 for the lowest fifth of buyers by ``value`` up to 5 for the highest; equal values score alike.

    Buyers are counted per value, then added up in two steps: within each
    hundred of values and over the hundreds.  So no task sorts all buyers,
    and only the least value of each score is kept to score them by.
    """
    counts = buyers.groupBy(value.cast(TOTAL).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("hundred", F.floor(F.col("value") / 100))
    smaller = Window.orderBy(F.col("hundred").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    hundreds = counts.groupBy("hundred").agg(F.sum("n").alias("inside")).select(
        F.col("hundred").alias("of"), F.coalesce(F.sum("inside").over(smaller), F.lit(0)).alias("lower"),
        F.sum("inside").over(Window.partitionBy()).alias("buyers"))
    within = Window.partitionBy("hundred").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("lower") + F.coalesce(F.sum("n").over(within), F.lit(0))
    scored = counts.join(hundreds, F.col("hundred").eqNullSafe(F.col("of"))).select("value", below.alias("below"), "buyers")
    limits = [scored.where(SCORES * F.col("below") >= k * F.col("buyers")).agg(F.min("value")).scalar() for k in range(1, SCORES)]
    return sum((F.when(value >= limit, 1).otherwise(0) for limit in limits), F.lit(1)).cast("int")


def customer_value_scores(buyers: DataFrame) -> DataFrame:
    """Every buyer with scores from 1 to 5 for recency, frequency and spend.

    ``buyers`` is the stored result of ``buyers``, since each score reads
    it.  A missing value counts as smaller than any other.
    """
    return buyers.select(
        "*",
        _score(buyers, F.unix_date("last_purchase")).alias("recency_score"),
        _score(buyers, F.col("total_orders")).alias("frequency_score"),
        _score(buyers, F.col("total_spent")).alias("spend_score"))


def cohort_retention(report: DataFrame) -> DataFrame:
    """How many of the customers won in each month buy in later months.

    Sales are reduced to one row per customer and month first, so the window
    that finds a customer's first month holds a row per month at most.
    Order: cohort, months_since.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    active = (report.where("sale_date IS NOT NULL").groupBy("customer_id", month.alias("month"))
              .agg(F.sum("total_amount").alias("revenue"))
              .withColumn("first", F.min("month").over(Window.partitionBy("customer_id"))))
    per_month = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(TOTAL).alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return (per_month.withColumn("cohort_size", size)
            .select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
                    "months_since", "cohort_size", "active_customers",
                    ratio(F.col("active_customers") * 100, "cohort_size").alias("retention_percent"), "revenue")
            .orderBy("cohort", "months_since"))


def customer_baskets(report: DataFrame) -> DataFrame:
    """The set of products that each customer has bought; it is no longer than the catalogue."""
    return report.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))


def baskets(customer_baskets: DataFrame) -> DataFrame:
    """The distinct baskets, each with its number of customers and a basket_id, the least of their ids."""
    return customer_baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("customers"), F.min("customer_id").alias("basket_id"))


def _spread(baskets: DataFrame) -> DataFrame:
    """Baskets over all shuffle partitions: they are few bytes, but each yields many pairs."""
    return baskets.repartition(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "basket_id")


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that the same customers bought, with their lift.

    ``baskets`` is the stored result of ``baskets``.  Pairs are summed before
    they are shuffled; there are at most half the catalogue's size squared.
    Order: buyers_both descending, product_a, product_b.
    """
    places = _spread(baskets).select("basket", "customers", F.posexplode("basket").alias("place", "product_a"))
    pairs = (places.select("product_a", "customers", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("customers").alias("buyers_both")))
    each = places.groupBy(F.col("product_a").alias("product")).agg(F.sum("customers").alias("buyers"))
    everyone = baskets.agg(F.sum("customers")).scalar()
    wide = F.col("buyers_both").cast("decimal(38,0)") * everyone
    return (pairs.join(each.select(F.col("product").alias("product_a"), F.col("buyers").alias("buyers_a")), "product_a")
            .join(each.select(F.col("product").alias("product_b"), F.col("buyers").alias("buyers_b")), "product_b")
            .select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both",
                    quotient(wide, F.col("buyers_a").cast("decimal(38,0)") * F.col("buyers_b"), 4).alias("lift"))
            .orderBy(F.col("buyers_both").desc(), "product_a", "product_b"))


def next_product_offers(customer_baskets: DataFrame, baskets: DataFrame, pairs: DataFrame, n: int = 5,
                        table_cells: int = TABLE_CELLS) -> DataFrame:
    """The ``n`` products to offer each customer next: those most like what the customer has bought.

    ``pairs`` is the stored result of ``products_bought_together``.  Two
    products are alike by the share of their buyers who bought both.
    Customers with equal baskets get equal offers, so each basket is scored
    once.  The likeness is summed in whole millionths.

    Baskets are multiplied with the table of likenesses in blocks of offered
    products, each of ``table_cells`` cells at most, and only the best ``n`` of
    a block leave their task.  Baskets and offers grow with the customers, so
    they are joined by sorting, never sent whole to the driver.  Order:
    customer_id, offer_rank.
    """
    both = F.col("buyers_both")
    likeness = (quotient(both, F.col("buyers_a") + F.col("buyers_b") - both, 6) * 1_000_000).cast("long")
    sides = F.array(F.struct(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id")),
                    F.struct(F.col("product_b").alias("bought"), F.col("product_a").alias("product_id")))
    alike = pairs.select(likeness.alias("likeness"), F.inline(sides)).where("likeness > 0")
    products = alike.select("product_id").distinct().count()
    blocks = max(1, -(-products * products // table_cells))
    scored = reduce(DataFrame.union, (
        _best_of_block(_spread(baskets), alike.where(F.pmod(F.xxhash64("product_id"), F.lit(blocks)) == block), n) for block in range(blocks)))
    best = Window.partitionBy("basket_id").orderBy(F.col("score").desc(), "product_id")
    offers = scored.withColumn("offer_rank", F.row_number().over(best)).where(F.col("offer_rank") <= n)
    return (customer_baskets.join(baskets.select("basket", "basket_id").hint("merge"), "basket").join(offers.hint("merge"), "basket_id")
            .select("customer_id", "offer_rank", "product_id", (F.col("score").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)").alias("score"))
            .orderBy("customer_id", "offer_rank"))


def _best_of_block(baskets: DataFrame, alike: DataFrame, n: int) -> DataFrame:
    """The ``n`` products of ``alike`` (bought, product_id, likeness) with the highest scores for each basket."""
    rows = alike.select("bought", "product_id", "likeness").toArrow()
    bought, from_ = np.unique(rows["bought"].to_numpy(), return_inverse=True)
    products, to = np.unique(rows["product_id"].to_numpy(), return_inverse=True)
    table = np.zeros((len(bought), len(products)))
    table[from_, to] = rows["likeness"].to_numpy()
    held = baskets.sparkSession.sparkContext.broadcast((bought, products, table))

    def places(listed: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``wanted`` are listed, and where."""
        at = np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)
        found = np.flatnonzero(listed[at] == wanted)
        return found, at[found]

    def offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bought, products, table = held.value
        if not len(products):
            return
        for batch in batches:
            for first in range(0, batch.num_rows, BASKETS_AT_ONCE):
                some = batch.slice(first, BASKETS_AT_ONCE)
                items = some["basket"].flatten().to_numpy()
                row = np.repeat(np.arange(some.num_rows), some["basket"].value_lengths().to_numpy())
                has = np.zeros((some.num_rows, len(bought)))
                known, at = places(bought, items)
                has[row[known], at] = 1
                scores = (has @ table).astype(np.int64)  # whole numbers far below 2^53, so the sums are exact
                owned, at = places(products, items)
                scores[row[owned], at] = 0
                # Of equal scores the smaller product_id comes first.
                order = scores * len(products) - np.arange(len(products))
                best = np.argpartition(-order, min(n, len(products)) - 1, axis=1)[:, :n]
                which, place = np.nonzero(np.take_along_axis(scores, best, axis=1))
                chosen = best[which, place]
                yield pa.RecordBatch.from_arrays(
                    [some["basket_id"].take(pa.array(which)), pa.array(products[chosen]), pa.array(scores[which, chosen])],
                    ["basket_id", "product_id", "score"])

    return baskets.select("basket_id", "basket").mapInArrow(offers, "basket_id long, product_id long, score long")


def trailing_spend(report: DataFrame, span: int = 90) -> DataFrame:
    """What each customer spent in the ``span`` days up to every purchase day, and in the span before.

    Sales are summed per customer and day first, so a window holds one row
    for each day at most, also for the shared walk-in account.  Order:
    customer_id, sale_date.
    """
    days = (report.where("sale_date IS NOT NULL").groupBy("customer_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent")))
    calendar = Window.partitionBy("customer_id").orderBy(F.unix_date("sale_date"))

    def spent(first: int, last: int) -> Column:
        return F.coalesce(F.sum("spent").over(calendar.rangeBetween(first, last)), F.lit(0)).cast(TOTAL)

    return (days.select("customer_id", "sale_date", F.sum("orders").over(calendar.rangeBetween(1 - span, 0)).alias("trailing_orders"),
                        spent(1 - span, 0).alias("trailing_spent"), spent(1 - 2 * span, -span).alias("previous_spent"))
            .withColumn("spent_change", (F.col("trailing_spent") - F.col("previous_spent")).cast("decimal(23,2)"))
            .orderBy("customer_id", "sale_date"))


def purchase_days(report: DataFrame) -> DataFrame:
    """The days on which each customer bought something."""
    return report.where("sale_date IS NOT NULL").select("customer_id", "sale_date").distinct()


def repeat_purchase_forecast(days: DataFrame, day: date | None = None) -> DataFrame:
    """How likely each earlier customer buys again in the 90 days that begin with ``day``.

    ``days`` is the stored result of ``purchase_days``.  Customers are put in
    cells by how often they have bought and how long ago they last did.  A
    cell's forecast is the share of its customers who returned in the last
    two quarters before ``day``; small cells lean towards the share of all.
    Only days before ``day`` are looked at.
    """
    if day is None:
        latest = days.agg(F.max("sale_date")).first()[0] or date.today()
        day = latest - timedelta(QUARTER - 1)
    starts = [day - timedelta(QUARTER * k) for k in range(PAST_QUARTERS + 1)]
    bought = F.col("sale_date")

    def seen_from(start: date) -> Column:
        early = F.when(bought < F.lit(start), bought)
        back = bought.between(F.lit(start), F.lit(start + timedelta(QUARTER - 1)))
        return F.struct(F.count(early).alias("times"), F.date_diff(F.lit(start), F.max(early)).alias("ago"), F.bool_or(back).alias("returned"))

    steps = lambda c: F.floor(F.log2(F.col(c) + 1))
    customers = days.where(bought < F.lit(day)).groupBy("customer_id").agg(F.array(*map(seen_from, starts)).alias("seen"))
    rows = customers.select("customer_id", F.posexplode("seen").alias("quarter", "seen")).select("customer_id", "quarter", "seen.*").where("times > 0")
    rows = rows.select("customer_id", "quarter", "returned", steps("times").alias("times"), steps("ago").alias("ago"))
    past = rows.where("quarter > 0")
    usual = F.coalesce(past.agg(F.avg(F.col("returned").cast("double"))).scalar(), F.lit(0.5))
    cells = past.groupBy("times", "ago").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("back"))
    n, back = (F.coalesce(c, F.lit(0)) for c in ("n", "back"))
    return (rows.where("quarter = 0").select("customer_id", "times", "ago").join(cells, ["times", "ago"], "left")
            .select("customer_id", ((back + SMALL_CELL * usual) / (n + SMALL_CELL)).alias("return_probability")))
