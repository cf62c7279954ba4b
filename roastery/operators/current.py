"""The current version of each sale.

Sales are delivered more than once: exact copies inside a file, re-sent
files and corrections.  The current table keeps one row per sale id, the
version with the latest ``ingested_at``; ties go to the greatest
``source_file`` and then to the greatest values of the other columns, NULL
lowest.  The rule is a maximum, so applying a file twice or in any order
gives the same table, which makes incremental upserts idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.schemas import SALES_COLUMNS

# Order in which versions of one sale are compared, most significant first.
VERSION_ORDER = [
    "ingested_at", "source_file", "quantity", "total_amount", "rating",
    "product_id", "customer_id", "sale_date",
]


def version_struct() -> Column:
    """A struct that compares versions of a sale; every column is included,
    so the maximum names one row."""
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def upsert_current_sales(sales: DataFrame) -> DataFrame:
    """One row per sale id: the latest version of the typed sales rows.

    A grouped ``max`` over the version struct: partial aggregation collapses
    copies of a sale before the shuffle, so a sale id repeated on many rows
    never gathers them in one task.
    """
    best = sales.groupBy("sale_id").agg(F.max(version_struct()).alias("v"))
    return best.select("sale_id", *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER]).select(SALES_COLUMNS)


def upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge typed sale rows ``updates`` into ``current`` by sale id."""
    return upsert_current_sales(current.select(SALES_COLUMNS).unionByName(updates.select(SALES_COLUMNS)))
