"""Exact ratios, date parsing and name matching."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastery.functions import name_key, parse_sale_date, ratio


def exact(a: Decimal, b: int):
    if b == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return (a / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


cents = st.integers(min_value=-(10**20), max_value=10**20).map(lambda c: Decimal(c) / 100)
counts = st.one_of(st.just(0), st.integers(min_value=-1000, max_value=10**12))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40))
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame([(str(a), b) for a, b in pairs], "a string, b long").select(
        F.col("a").cast("decimal(22,2)").alias("a"), "b")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [exact(a, b) for a, b in pairs]


def test_ratio_known_cases(spark):
    df = spark.createDataFrame([("100.00", 20001), ("201", 200), ("-0.05", 10), ("1", 0), (None, 3)], "a string, b long")
    got = [r[0] for r in df.select(ratio(F.col("a").cast("decimal(22,2)"), F.col("b"))).collect()]
    assert got == [Decimal("0.00"), Decimal("1.01"), Decimal("-0.01"), None, None]


def test_parse_sale_date(spark):
    texts = ["1/5/2024", "01/05/2024", "12/31/2025", "2/30/2024", "13/5/2024", "2024-03-04", "", "\\N", None,
             " 1/5/2024", "1/5/2024 ", "1/5/24", "1/5/02024", "1/5/0000", "2/29/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_sale_date("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2025, 12, 31), None, None, None, None, None,
                   None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_names_match_across_case_and_accents_but_not_blanks(spark):
    df = spark.createDataFrame([("Zoe",), ("zoé",), ("ZOE",), ("Zoe ",), ("Zoë",), (None,)], "n string")
    groups = df.groupBy(name_key("n").alias("k")).agg(F.min("n").alias("m"), F.count(F.lit(1)).alias("c"))
    got = sorted((r.m, r.c) for r in groups.collect() if r.m is not None)
    assert got == [("ZOE", 4), ("Zoe ", 1)]


def test_names_that_only_look_alike_stay_apart(spark):
    """Names made up for the test: pairs that match, and pairs that don't."""
    same = [("STRASSE", "stra\u00dfe"), ("\u00c5sa", "a\u030asa"), ("\ufb01n", "FIN"), ("\u0391\u03a3", "\u03b1\u03c2")]
    other = [("\u00c6sa", "Aesa"), ("M\u00f8ller", "Moller"), ("a\u00b2", "a2"), ("\uff41", "a"), ("a\u00a0b", "a b"), ("a\u200bb", "ab")]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(same + other)], "i int, a string, b string")
    got = df.orderBy("i").select(name_key("a") == name_key("b")).collect()
    assert [r[0] for r in got] == [True] * len(same) + [False] * len(other)
