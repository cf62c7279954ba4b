"""Streaming jobs over a landing folder of small delivered files built here."""

import datetime as dt
import glob
import os
import shutil

import pytest

from fixtures import raw_tables, sale
from roastery import schemas
from roastery.operators import current
from roastery.plans.pipeline import SalesPipeline

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 2, 1, 2, 0, 0)

# Made-up deliveries: a first file, a re-sent copy, a correction, a late row and a file with an exact copy.
DELIVERIES = [
    ("f1.csv", [sale(1, "1/5/2024", 1, 2, 1, "20.00", 5), sale(2, "01/20/2024", 2, 4, 9, "11.00", 4),
                sale(3, "2/1/2024", 3, 2, 2, "24.00", None)]),
    ("f1_resend.csv", [sale(2, "01/20/2024", 2, 4, 9, "11.00", 4)]),
    ("f2.csv", [sale(3, "2/1/2024", 3, 3, 2, "36.00", 4), sale(4, "4/9/2024", 1, 1, 11, "10.00", 3),
                sale(5, "4/9/2024", 1, 1, 11, "10.00", None)]),
    ("f3.csv", [sale(6, "5/2/2024", 2, 0, 11, "0.00", None), sale(7, "6/2/2024", 2, 2, 11, "5.00", 2),
                sale(7, "6/2/2024", 2, 2, 11, "5.00", 2), sale(8, "1/3/2024", 2, 1, 12, None, 1),
                sale(9, "2/30/2024", 1, 1, 99, "10.00", 1)]),
]


def delivered_rows():
    rows = []
    for i, (name, items) in enumerate(DELIVERIES):
        at = T0 + i * DAY
        rows += [r[:7] + (name, at) for r in items]
    return rows


def land(spark, landing, parts, which):
    os.makedirs(landing, exist_ok=True)
    for i in which:
        name, items = DELIVERIES[i]
        at = T0 + i * DAY
        df = spark.createDataFrame([r[:7] + (name, at) for r in items], schemas.RAW_SALES)
        out = os.path.join(parts, name)
        df.coalesce(1).write.mode("overwrite").parquet(out)
        target = os.path.join(landing, f"{i:03d}-{name}.parquet")
        shutil.move(glob.glob(os.path.join(out, "*.parquet"))[0], target)
        os.utime(target, (at.timestamp(), at.timestamp()))


def batch_tables(spark):
    return raw_tables(spark, sales=delivered_rows())


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_independent(spark):
    rows = delivered_rows()
    a = current.upsert_current_sales(SalesPipeline(raw_tables(spark, sales=rows)).sales)
    b = current.upsert_current_sales(SalesPipeline(raw_tables(spark, sales=rows[::-1])).sales)
    assert multiset(a) == multiset(b)
